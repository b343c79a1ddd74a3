from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from prorrata.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, documents, random_text

BENCHMARK_ITEM = random_text(Random(0), 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    rng = Random(1)
    languages = ["bb" if i % 5 == 0 else "aa" for i in range(400)]
    rows = [
        (i, random_text(rng, 80, lang), lang, f"s{i % 2}")
        for i, lang in enumerate(languages)
    ]
    rows += [
        (400, "1234 ... 5678", "aa", "s0"),
        (401, "καλημέρα σε όλους τους φίλους", None, "s0"),
        (402, rows[1][1], "aa", "s0"),
        (403, rows[2][1] + " kalo", "aa", "s1"),
        (
            404,
            f"{random_text(rng, 900)} {BENCHMARK_ITEM} {random_text(rng, 50)}",
            "aa",
            "s1",
        ),
    ]
    docs = documents(spark, rows)
    snapshots = [collect_by_id(docs)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        docs = materialize(stage(spark, docs, folder))
        snapshots.append(collect_by_id(docs))
    dropped_ids = [
        before.keys() - after.keys() for before, after in zip(snapshots, snapshots[1:])
    ]
    assert dropped_ids[:3] == [{400, 401}, {402, 403}, {404}] and not dropped_ids[4]
    lang_counts = Counter(row[1] for row in snapshots[4].values())
    assert lang_counts["bb"] >= 78 and lang_counts["aa"] == pytest.approx(
        80 * 4**0.7, rel=0.1
    )
    assert docs.columns[-2:] == ["shard", "slot"]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, folder, rows):
    docs = documents(spark, rows, clashing=True)
    docs.write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert sorted(result_df.columns) == sorted(docs.columns)
    assert collect_by_id(result_df).keys() <= {
        4,
        6,
        -(2**63),
        2**63 - 1,
    } and result_df.isEmpty() == (not rows)
