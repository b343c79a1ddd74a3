"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Mirrors the setting above when this library sets it, to distinguish that from a user override.
AUTO_SIZED_PARTITIONS_KEY = "prorrata.initialPartitionNum"

# Joins on a unit, building, holder or bank key rely on adaptive query execution (AQE) to split
# skewed partitions, even when that adds a shuffle downstream.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Spark sizes tasks by compressed bytes. Rows of ids, dates and amounts expand 10x or more in a
# hash table or a sort, so at the default sizes a single task would hold gigabytes in memory.
NARROW_ROW_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
# The shuffle size of these rows is about twice their stored size.
STORED_BYTES_PER_PARTITION = 8 * 2**20

# By default, Spark keeps a completed write's shuffle files until they are garbage collected.
LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

SESSION_SETTINGS = {
    **SKEW_SETTINGS,
    # Use a shuffled hash join to avoid sorting when partitions are this small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs run many short queries; these settings reduce per-query planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

_partition_sizing_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("prorrata")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def configure_for_skew(spark: SparkSession) -> None:
    """Apply the skew join settings, preserving any user overrides."""
    _apply_default_settings(spark, SKEW_SETTINGS)


def configure_for_narrow_rows(spark: SparkSession) -> None:
    """Apply the partition sizes for narrow rows, preserving any user overrides."""
    _apply_default_settings(spark, NARROW_ROW_SETTINGS)


def configure_for_table_size(spark: SparkSession, stored_bytes: int) -> None:
    """Raise the initial shuffle partition count to fit the table, unless the user has set it.

    AQE coalesces small partitions in an aggregation but never splits large ones. With a fixed
    partition count, each task's hash table would grow with the table.
    """
    required_partitions = stored_bytes // STORED_BYTES_PER_PARTITION
    with _partition_sizing_lock:
        initial_partitions = spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        can_auto_size = initial_partitions == spark.conf.get(
            AUTO_SIZED_PARTITIONS_KEY, None
        )
        if can_auto_size and required_partitions > int(
            initial_partitions or get_shuffle_partitions(spark)
        ):
            for key in (INITIAL_PARTITIONS_KEY, AUTO_SIZED_PARTITIONS_KEY):
                spark.conf.set(key, str(required_partitions))


@contextmanager
def little_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that reduce disk usage, preserving any user overrides."""
    applied_keys = _apply_default_settings(spark, LOW_DISK_SETTINGS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for manually partitioned work, at most one per core in local mode."""
    partitions = get_shuffle_partitions(spark)
    return (
        min(partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else partitions
    )


@contextmanager
def fixed_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set shuffle partitions to `get_task_count`, for plans that cannot use AQE."""
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, str(get_task_count(spark)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, str(original_partitions))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run actions concurrently, waiting for all to finish before raising the first failure."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]
