"""Tests for the output of the pseudonymized export. The person and the salt are synthetic."""

from hashlib import sha256
from pathlib import Path

import pytest

from prorrata import Books, Store
from prorrata.plans.privacy import pseudonymized_export
from prorrata.privacy.exports import PrivacyPolicy
from tests.compare import collect_sorted_tuples

SALT = "made-up-salt"


def hashed(value):
    return sha256(f"{SALT}{value}".encode()).hexdigest()


@pytest.fixture
def folder(tables):
    return tables(
        persona=[(10, "Ana", "Paz", " A@x.test", "", None, 1)],
        unidad_funcional=[(1, 2, 3, "PB", "A", 100, 10)],
        consorcio=[(2, "Sol", "Calle 1", "99")],
        gasto=[(4, 5, 0, "7.5", "LIMPIEZA")],
    )


def test_export_hashes_sensitive_columns_without_leaking_salt(spark, folder, output):
    policy_overrides = {
        "consorcio": PrivacyPolicy(hashed=["cuit", "domicilio"], dropped=["nombre"])
    }
    pseudonymized_export(spark, folder, output, SALT, policy_overrides)
    store = Store(spark, output)
    assert collect_sorted_tuples(store.read("persona")) == [
        (hashed(10), hashed(" A@x.test"), hashed(""), None, 1)
    ]
    assert collect_sorted_tuples(store.read("unidad_funcional")) == [
        (1, 2, 3, "PB", "A", 100, hashed(10))
    ]
    assert collect_sorted_tuples(store.read("consorcio")) == [
        (2, hashed("Calle 1"), hashed(99))
    ]
    assert collect_sorted_tuples(store.read("gasto")) == [
        (4, 5, 0, hashed("7.50"), "LIMPIEZA", None, None)
    ]
    file_contents = (
        file.read_bytes() for file in Path(output).rglob("*") if file.is_file()
    )
    assert not any(SALT.encode() in contents for contents in file_contents)


def test_export_rejects_unknown_column_before_writing(spark, folder, output):
    with pytest.raises(ValueError, match="e_mail"):
        pseudonymized_export(
            spark, folder, output, SALT, {"persona": PrivacyPolicy(["e_mail"])}
        )
    assert not Path(output).exists()


def test_export_rejects_output_dir_containing_source_tables(
    spark, tables, output, tmp_path
):
    data_dir = tables(consorcio=[(1, "Sol")])
    Store(spark, output).save(
        "consorcio", Books.open(spark, data_dir).table("consorcio")
    )
    for books_dir in (data_dir, f"file://{data_dir}/", output):
        with pytest.raises(ValueError, match="another folder"):
            pseudonymized_export(spark, data_dir, books_dir)
    for _ in range(2):
        pseudonymized_export(spark, data_dir, str(tmp_path / "export"))
