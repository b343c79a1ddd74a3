from __future__ import annotations

import os

import pytest
from pyspark.sql.udf import UserDefinedFunction


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder with the tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def without_python(monkeypatch):
    """Fail the test if it creates a Python UDF."""
    monkeypatch.setattr(
        UserDefinedFunction, "__init__", lambda *_, **__: pytest.fail("a UDF")
    )
