"""Sharding with jump consistent hashing, implemented with native Spark expressions.

A key's shard depends only on the key and the shard count, so no lookup table is needed. Adding a
shard moves only the rows assigned to the new shard (Lamping and Veach, "A fast, minimal memory,
consistent hash algorithm", 2014).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    raise_error,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from prorrata.operators.layout import with_columns_once
from prorrata.operators.ordered import with_window_measures, row_number

# The multiplier of the algorithm's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
LOW_32_BITS_MASK = 2**32 - 1
# A key needs about ln(num_shards) jumps. Exceeding this limit (probability < 1e-50) is an error.
MAX_JUMPS = 128


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a bigint key, matching the published algorithm."""
    if not 1 <= num_shards < 2**31:
        raise ValueError("the number of shards must be positive and fit an int")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_random(state["high"], state["low"])
        scale = lit(float(2**31)) / (shiftright(high, 1) + 1)
        next_state = make_state(
            high, low, state["target"], floor((state["target"] + 1) * scale)
        )
        return when(state["target"] < num_shards, next_state).otherwise(state)

    def extract_shard(state: Column) -> Column:
        limit_error = raise_error(lit("a key needs more jumps than MOST_JUMPS"))
        return (
            when(state["target"] < num_shards, limit_error)
            .otherwise(state["shard"])
            .cast("int")
        )

    initial = make_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(LOW_32_BITS_MASK), lit(0), lit(0)
    )
    return aggregate(
        sequence(lit(1), lit(min(num_shards, MAX_JUMPS))), initial, jump, extract_shard
    )


def document_shard(num_shards: int) -> Column:
    """Return the shard for a row's `doc_id`. Null ids are hashed as a single ordinary key."""
    return jump_hash(xxhash64(col("doc_id").cast("bigint")), num_shards)


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add `shard` and `slot`, the zero-based row number within the shard by ascending `doc_id`.

    All rows are preserved, regardless of text. Rows with the same id, including null, share a shard
    and get consecutive slots. Existing `shard` and `slot` columns are replaced, and empty input
    produces empty output. Each shard is numbered in slices, so it need not fit in a single task.
    """
    row_struct = struct("*").alias("row")
    packed = docs.drop("shard", "slot").select("doc_id", row_struct)
    sharded = with_columns_once(packed, shard=document_shard(num_shards))
    numbered = with_window_measures(sharded, ["shard"], ["doc_id"], place=row_number())
    return numbered.select("row.*", "shard", (col("place") - 1).alias("slot"))


def find_rows_to_move(
    docs: DataFrame, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that move when shards are added, with old `shard` and new `grown_shard`."""
    shard_cols = {
        "shard": document_shard(num_shards),
        "grown_shard": document_shard(new_num_shards),
    }
    return docs.withColumns(shard_cols).where("shard != grown_shard")


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    sorted_docs = assign_shards(docs, num_shards).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path, mode="errorifexists")


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute `state * LCG_MULTIPLIER + 1` mod 2^64 on 32-bit halves to avoid ANSI mode overflow."""
    # Treating the multiplier's lower half as signed keeps every product within 63 bits.
    mult_high = (LCG_MULTIPLIER + 2**31) >> 32
    mult_low = LCG_MULTIPLIER - (mult_high << 32)
    low_term = low * mult_low + 1
    cross_terms = (low * mult_high).bitwiseAND(LOW_32_BITS_MASK) + (
        high * mult_low
    ).bitwiseAND(LOW_32_BITS_MASK)
    return (shiftright(low_term, 32) + cross_terms).bitwiseAND(
        LOW_32_BITS_MASK
    ), low_term.bitwiseAND(LOW_32_BITS_MASK)
