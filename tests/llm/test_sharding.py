from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from prorrata.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.llm.plain import group_ids_by_shard


def reference_jump_hash(key, num_shards):
    shard = next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 16, 1_000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    actual = dict(keys_df.select("key", jump_hash(col("key"), shards)).collect())
    assert actual == {key: reference_jump_hash(key % 2**64, shards) for key in keys}


def test_resharding_moves_proportional_share_to_new_shard_only(spark):
    moved_rows = find_rows_to_move(spark.range(34_000).toDF("doc_id"), 16, 17).collect()
    assert {row.grown_shard for row in moved_rows} == {16}
    assert len(moved_rows) == pytest.approx(2_000, rel=0.1)
    assert len(Counter(row.shard for row in moved_rows)) == 16


def test_shards_are_balanced_and_ordered_by_id(spark, output, without_python):
    write_shards(spark.range(8_000).toDF("doc_id"), 4, output)
    for ids in group_ids_by_shard(spark.read.parquet(output).collect()).values():
        assert ids == sorted(ids) and len(ids) == pytest.approx(2_000, rel=0.1)


def test_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS * 2, clashing=True)
    sharded_df = assign_shards(docs, 3)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    ids_by_shard = group_ids_by_shard(sharded_df.collect())
    assert Counter(sum(ids_by_shard.values(), [])) == Counter(
        row[0] for row in EDGE_CASE_ROWS * 2
    )
    assert sum(len(set(ids)) for ids in ids_by_shard.values()) == len(
        {row[0] for row in EDGE_CASE_ROWS}
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 16).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
