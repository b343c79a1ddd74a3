"""Running values over ordered groups of any size.

A window puts each group into one task, which fails when one unit has a third of all payments or
when the group is the whole table. Here a bounded sample of rows cuts the groups into slices of
about equal size. The window runs per slice, and a small table carries each slice's total over to
the later ones. The rows themselves are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from prorrata.functions import ColumnOrName
from prorrata.operators.layout import reset_output_partitioning, with_columns_once
from prorrata.session import get_shuffle_partitions

BOUNDARIES_PER_PARTITION = 16
# Bounds both broadcasts below: there are at most this many cuts and twice as many cut slices.
MAX_BOUNDARIES = 100_000


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregate up to `frame_end`, and how the part carried over joins a slice's own."""

    aggregate: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    frame_end: int
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """The sum through this row."""
    return WindowMeasure(
        F.sum, value, Window.currentRow, lambda a, b: coalesce(a + b, a, b)
    )


def row_number() -> WindowMeasure:
    """The row's place in its group, from 1, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """The sum over the whole group."""
    return WindowMeasure(F.sum, value, Window.unboundedFollowing, coalesce)


def running_min(value: ColumnOrName) -> WindowMeasure:
    """The least value through this row."""
    return WindowMeasure(F.min, value, Window.currentRow, least)


def max_before(value: ColumnOrName) -> WindowMeasure:
    """The greatest value among the earlier rows; null in a group's first row."""
    return WindowMeasure(F.max, value, -1, greatest)


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, taken over the groups of `keys` in ascending `order`.

    `order` must be unique within a group; no keys means one group. `rows` is read three times,
    so it must be deterministic and should be a scan or a materialized table.
    """
    sliced = _slice(rows, keys, order)
    slice_keys = [*keys, "_slice"]
    within = Window.partitionBy(*slice_keys).orderBy(*order)
    # Rows that a join left partitioned by the keys would otherwise stay so, a group to a task.
    own = reset_output_partitioning(sliced).withColumns(
        {
            name: measure.aggregate(measure.value).over(
                within.rowsBetween(Window.unboundedPreceding, measure.frame_end)
            )
            for name, measure in measures.items()
        }
    )
    carried = _compute_carryover(sliced.where("_is_cut"), keys, measures)
    return own.join(broadcast(carried), slice_keys, "left").select(
        *rows.columns,
        *(
            measure.combine(col(f"_carried_{name}"), col(name)).alias(name)
            for name, measure in measures.items()
        ),
    )


def search_sorted(
    rows: DataFrame, array: str, value: str, found: str, longest: int
) -> DataFrame:
    """Add as `found` how many elements of a sorted array column are below `value`.

    This is a binary search in generated code, for arrays of up to `longest` elements.
    """
    rows = rows.withColumn(found, lit(0))
    for bit in (1 << power for power in reversed(range(longest.bit_length()))):
        step = (
            f"if(get({array}, {found} | {bit - 1}) < {value}, {found} | {bit}, {found})"
        )
        rows = rows.withColumn(found, expr(step))
    # Written out in terms of its inputs, the result would triple in size with every step.
    return with_columns_once(rows, **{found: col(found)})


def _slice(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add whether the row's group `_is_cut`, and as `_slice` the number of cuts below the row."""
    count = min(
        BOUNDARIES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
        MAX_BOUNDARIES,
    )
    # The row with the least hash in each bucket: unlike a random sample, this one comes out
    # the same however the rows are partitioned and however often a task is retried.
    sample = (
        rows.withColumn("_hash", xxhash64(*keys, *order))
        .groupBy(pmod("_hash", lit(count)))
        .agg(*(min_by(name, "_hash").alias(name) for name in (*keys, *order)))
    )
    cuts = sample.groupBy(*keys).agg(
        sort_array(collect_list(struct(*order))).alias("_cuts")
    )
    if keys:
        sliced = rows.join(broadcast(cuts), list(keys), "left")
    else:
        sliced = rows.withColumn("_cuts", cuts.scalar())
    sliced = sliced.withColumns(
        {"_place": struct(*order), "_is_cut": isnotnull("_cuts")}
    )
    return search_sorted(sliced, "_cuts", "_place", "_slice", count).drop(
        "_cuts", "_place"
    )


def _compute_carryover(
    sliced: DataFrame, keys: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """For each slice, the measures over the earlier slices, or over all for a whole-group one."""
    totals = sliced.groupBy(*keys, "_slice").agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    across = Window.partitionBy(*keys).orderBy("_slice")

    def carried(name: str, measure: WindowMeasure) -> Column:
        last_slice = (
            measure.frame_end if measure.frame_end == Window.unboundedFollowing else -1
        )
        frame = across.rowsBetween(Window.unboundedPreceding, last_slice)
        return measure.aggregate(name).over(frame).alias(f"_carried_{name}")

    return totals.select(
        *keys, "_slice", *(carried(*item) for item in measures.items())
    )
