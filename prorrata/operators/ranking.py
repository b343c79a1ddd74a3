"""Top-k lists, ranks and medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, floor, get, row_number, size, sort_array

from prorrata.functions import ColumnOrName
from prorrata.operators.layout import reset_output_partitioning
from prorrata.operators.ordered import group_sum, with_window_measures, running_sum


def top_k(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top k rows per group, or overall, with a 1-based row number in `puesto`.

    Each task keeps only its local top k per group before the shuffle.
    """
    df = reset_output_partitioning(df) if per else df.orderBy(*order_by).limit(k)
    row_num = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("puesto", row_num).where(col("puesto") <= k)


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, ranked in descending order.

    `rank` is one plus the number of rows with a greater value. `rows_through` and `sum_through`
    are the count and sum of rows with at least this value; `group_rows` and `group_sum` are the
    count and sum for the whole group.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("ties"))
    weighted_value = col(value_col) * col("ties")
    cumulative = with_window_measures(
        value_counts.withColumn("_negated", -col(value_col)),
        keys,
        ["_negated"],
        rows_through=running_sum("ties"),
        sum_through=running_sum(weighted_value),
        group_rows=group_sum("ties"),
        group_sum=group_sum(weighted_value),
    )
    rank = col("rows_through") - col("ties") + 1
    return cumulative.withColumn("rank", rank).drop("_negated", "ties")


def select_median_rows(ranked_values: DataFrame) -> DataFrame:
    """Select each group's lower median row from the output of `rank_distinct_values`."""
    median_position = floor(col("group_rows") / 2) + 1
    return ranked_values.where(
        median_position.between(col("rank"), col("rows_through"))
    )


def lower_median(values: ColumnOrName) -> Column:
    """Return the lower median of a small array, or null if it is empty."""
    return get(sort_array(values), floor((size(values) - 1) / 2).cast("int"))
