"""Helpers that control partitioning and expression evaluation without affecting results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from prorrata.session import get_task_count

UNBOUNDED_PARTITIONS = 2**24


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all tasks before a transformation that multiplies the row count.

    Adaptive query execution sizes tasks by their input, so it would allocate too few.
    """
    return rows.repartition(get_task_count(rows.sparkSession), *keys)


def reset_output_partitioning(rows: DataFrame) -> DataFrame:
    """Clear the known output partitioning so the next join or window plans its own shuffle.

    Coalescing to more partitions than exist moves no data but drops the partitioning guarantee.
    """
    return rows.coalesce(UNBOUNDED_PARTITIONS)


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but evaluate expensive expressions, such as parsed fields, only once.

    The optimizer inlines projected expressions into downstream filters and join keys, recomputing
    them for every reference. The generator added here acts as an optimization barrier.
    """
    other_cols = (name for name in rows.columns if name not in columns)
    return rows.withColumns(columns).select(
        *other_cols, inline(array(struct(*columns)))
    )
