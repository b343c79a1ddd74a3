"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from tempfile import TemporaryDirectory
from typing import ParamSpec
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from prorrata.session import is_local
from prorrata.sources import filesystem

P = ParamSpec("P")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = _get_local_temp_dir().name
    return f"{root.rstrip('/')}/prorrata-{sc.applicationId}/{prefix}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, using the `spark` session if given.

    This truncates the lineage and gives later steps column pruning and accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path, mode="errorifexists")
    if cleanup := _cleanup_stack.get():
        cleanup.callback(_delete_scratch_table, spark, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def keeps_only_result(build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate tables."""

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_context = copy_context()
        with temporary_tables():
            return outer_context.run(materialize, build(*args, **kwargs))

    return wrapper


def _delete_scratch_table(spark: SparkSession, path: str) -> None:
    fs, folder = filesystem.resolve_hadoop_path(spark, path)
    fs.delete(folder, True)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="prorrata-", ignore_cleanup_errors=True)
