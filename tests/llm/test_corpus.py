from __future__ import annotations

import re

import pytest

from prorrata.llm.corpus import semi_join_ids, select_texts_by_unique_id, anti_join_ids
from prorrata.operators import joins
from tests.compare import get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, collect_by_id, documents


@pytest.fixture
def too_many_ids_to_broadcast(configure, monkeypatch):
    monkeypatch.setattr(joins, "MOST_IDS_TO_BROADCAST", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_semi_and_anti_joins_filter_ids_without_broadcast(
    spark, too_many_ids_to_broadcast
):
    docs = select_texts_by_unique_id(documents(spark, EDGE_CASE_ROWS))
    ids_df = spark.range(5).toDF("doc_id")
    assert "Broadcast" not in get_physical_plan(semi_join_ids(docs, ids_df))
    assert collect_by_id(semi_join_ids(docs, ids_df)) == {
        i: (EDGE_CASE_TEXTS[i],) for i in (1, 2, 3, 4)
    }
    assert collect_by_id(
        anti_join_ids(docs, ids_df)
    ).keys() == EDGE_CASE_TEXTS.keys() - {1, 2, 3, 4}


def test_non_broadcast_semi_join_does_not_shuffle_bucketed_corpus(
    spark, too_many_ids_to_broadcast, output
):
    writer = documents(spark, [(i, "text") for i in range(20)]).write.bucketBy(
        4, "doc_id"
    )
    writer.option("path", output).saveAsTable("bucketed_corpus")
    matched_df = semi_join_ids(
        select_texts_by_unique_id(spark.table("bucketed_corpus")),
        spark.range(5).toDF("doc_id"),
    )
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", get_physical_plan(matched_df)
    ) == ["listed"]
