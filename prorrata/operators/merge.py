"""Upsert, deduplication and id generation helpers for merging incoming rows into a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    lit,
    pmod,
    raise_error,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from prorrata.session import get_shuffle_partitions

INSERT, UPDATE = "INSERT", "UPDATE"
LANES_PER_PARTITION = 4


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return `target` with the rows of `changes` updated or inserted by `key`.

    Nulls overwrite existing values. Columns missing from `changes` are preserved in existing rows
    and null in new rows. Duplicate keys in `changes` raise an error.
    """
    is_unique_key = count("*").over(Window.partitionBy(key)) == 1
    duplicate_key_error = raise_error(
        format_string(f"more than one change for {key} %s", key)
    )
    update_cols = [
        name for name in target.columns if name != key and name in changes.columns
    ]
    values = when(is_unique_key, struct(*update_cols)).otherwise(duplicate_key_error)
    incoming = changes.select(key, values.alias("_incoming"))
    row = col("_incoming")
    merged = {
        name: when(row.isNotNull(), row[name]).otherwise(col(name))
        for name in update_cols
    }
    return (
        target.join(incoming, key, "full").withColumns(merged).select(*target.columns)
    )


def merge_action(key_exists: Column) -> Column:
    """Return `UPDATE` if the key already exists, otherwise `INSERT`."""
    return when(key_exists, UPDATE).otherwise(INSERT)


def check_value_agreement(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with its `value_cols`; `agreed` is true if all rows match on them."""
    value_struct = struct(*value_cols)
    grouped = df.groupBy(*keys).agg(
        F.min(value_struct).alias("_version"),
        (F.min(value_struct) == F.max(value_struct)).alias("agreed"),
        *aggregates,
    )
    return grouped.select("*", "_version.*").drop("_version")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest record per key by `order_by`, plus any aggregates over the key's rows."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_last"), *aggregates
    )
    latest_cols = [
        f"_last.{name}"
        for name in (*order_by, *other_cols)
        if name not in grouped.columns
    ]
    return grouped.select("*", *latest_cols).drop("_last")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in `copies`."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).where(col("copies") > 1)


def fill_missing_ids(
    df: DataFrame, id_col: str, keys: Sequence[str], *existing_ids: DataFrame
) -> DataFrame:
    """Fill null ids with surrogate keys greater than any in the single-column `existing_ids`.

    Pass referencing foreign keys as well as the table's own ids, so that a new row never reuses
    the id of an orphaned reference. `keys` must uniquely identify each row. Rows are hashed by
    `keys` into buckets with interleaved id sequences, so assignment is parallel and deterministic
    across retries.
    """
    used_ids = reduce(DataFrame.union, existing_ids).toDF("used")
    max_id = used_ids.agg(zeroifnull(F.max("used"))).scalar()
    num_buckets = get_shuffle_partitions(df.sparkSession) * LANES_PER_PARTITION
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    row_num = row_number().over(
        Window.partitionBy(bucket).orderBy(isnotnull(id_col), *keys)
    )
    return df.withColumn(
        id_col, coalesce(id_col, max_id + row_num.cast("bigint") * num_buckets - bucket)
    )
