"""Shared conventions and helpers for document DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from prorrata.operators.joins import fits_broadcast
from prorrata.operators.merge import find_duplicate_keys
from prorrata.session import configure_for_skew


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id`, for operators that use it as a unique key.

    Rows with a null id are dropped. Among rows that share an id, the one with the lexicographically
    greatest text is kept. Only the id column and those duplicate rows are shuffled.
    """
    configure_for_skew(docs.sparkSession)
    docs = docs.where(isnotnull("doc_id"))
    duplicate_ids_df = find_duplicate_keys(docs, ["doc_id"])
    if duplicate_ids_df.count() == 0:
        return docs
    max_text_row = max_by(struct("*"), text_or_empty()).alias("row")
    deduplicated_df = (
        semi_join_ids(docs, duplicate_ids_df)
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return anti_join_ids(docs, duplicate_ids_df).union(deduplicated_df)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty())


def select_texts_by_unique_id(docs: DataFrame) -> DataFrame:
    """Apply `select_id_and_text`, then `deduplicate_by_id`."""
    return deduplicate_by_id(select_id_and_text(docs))


def semi_join_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is in `ids_df`.

    No text is shuffled if a count shows that the ids can be broadcast, or if the corpus is bucketed
    by id.
    """
    return _filter_by_id(docs, ids_df, "left_semi")


def anti_join_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `ids_df`, the complement of `semi_join_ids`."""
    return _filter_by_id(docs, ids_df, "left_anti")


def uniform_hash(*cols: Column) -> Column:
    """Hash the columns to a deterministic value in [0, 1), so task retries get the same result."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def _filter_by_id(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    lookup_df = ids_df.select(col("doc_id").alias("listed"))
    condition = docs["doc_id"] == lookup_df["listed"]
    return docs.join(
        broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df, condition, how
    )
