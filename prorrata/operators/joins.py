"""Join helpers for skewed keys and large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from prorrata.operators.layout import reset_output_partitioning
from prorrata.session import get_shuffle_partitions

# Tens of megabytes per executor.
MOST_IDS_TO_BROADCAST = 2_000_000


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table aggregated by the join keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    the join's own shuffle. A side already grouped by the join keys would skip that shuffle,
    leaving the hot key in a single task.
    """
    keys = [keys] if isinstance(keys, str) else [*keys]
    return rows.join(reset_output_partitioning(lookup_df), keys, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    row_id: str = "id",
) -> DataFrame:
    """Run a salted inner, left, semi or anti join on an id, for rows that cannot be pre-aggregated.

    A key with more rows than an average partition is salted by `row_id` into buckets of that size,
    and its `lookup_df` rows are replicated for each bucket. There are fewer hot keys than
    partitions, so their list is broadcast. Null keys never match and are spread across partitions.
    `rows` is read again to count its keys, so it must be deterministic and should be a scan or a
    materialized table.
    """
    avg_size = rows.agg(count("*") / get_shuffle_partitions(rows.sparkSession)).scalar()
    salt_counts = (
        rows.groupBy(key)
        .count()
        .select(key, ceil(col("count") / avg_size).alias("_parts"))
    )
    hot_keys = broadcast(salt_counts.where("_parts > 1"))
    num_salts = coalesce("_parts", lit(1))
    row_hash = xxhash64(row_id)
    row_salt = when(isnull(key), row_hash).otherwise(pmod(row_hash, num_salts))
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted, replicated = (
        df.join(hot_keys, key, "left").withColumn("_part", salt).drop("_parts")
        for df, salt in ((rows, row_salt), (lookup_df, all_salts))
    )
    return salted.join(replicated, [key, "_part"], how).drop("_part")


def fits_broadcast(ids: DataFrame) -> bool:
    """Check whether a table of one or two id columns is small enough to broadcast. Runs a count."""
    return ids.count() <= MOST_IDS_TO_BROADCAST


def filter_by_parent_ids(
    rows: DataFrame, parents: DataFrame, id_column: str
) -> DataFrame:
    """Keep the rows whose id appears in `parents`, which is usually a small filtered table.

    Size estimates ignore filters, so the ids are counted explicitly. A small set is broadcast to
    filter `rows` at the scan; a larger one falls back to a regular join.
    """
    ids = parents.select(id_column)
    filtered = rows.join(
        broadcast(ids) if fits_broadcast(ids) else ids, id_column, "left_semi"
    )
    return filtered.select(rows.columns)


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate covering the minimum to maximum value of `column` in `rows`.

    Applied to a large table before joining it to `rows`, the predicate is pushed down to the scan
    and skips files outside the range. This prunes most files for ids and dates that grow over time.
    """
    bounds = rows.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return col(column).between(
        *(lit(bound).cast(rows.schema[column].dataType) for bound in bounds)
    )
