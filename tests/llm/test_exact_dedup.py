from __future__ import annotations

from random import Random

import pytest

from prorrata.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_groups,
    find_candidate_duplicate_ids,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
)


def expected_groups(texts):
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(text, []).append(doc_id)
    return {
        i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids
    }


@pytest.mark.parametrize("false_alarms", [2**-10, 50.0])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(spark, false_alarms):
    rng = Random(1)
    text_pool = [random_text(rng, 4) for _ in range(300)] + ["Same", "same", "same "]
    texts = {
        i: "a third of all rows" if i % 3 == 0 else rng.choice(text_pool)
        for i in range(900)
    }
    groups_df = find_duplicate_groups(
        documents(spark, texts.items()), false_alarms, rows_per_party=70
    )
    assert collect_by_id(groups_df) == expected_groups(texts)


def test_duplicate_candidates_have_few_false_positives(spark):
    rows = [(i, f"text {i}") for i in range(5_000)] + [(-1, "text 7")]
    candidate_ids = {
        row.doc_id
        for row in find_candidate_duplicate_ids(
            documents(spark, rows), 2**-10, 1_000
        ).collect()
    }
    assert {-1, 7} <= candidate_ids and len(candidate_ids) < 25


def test_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    assert collect_by_id(find_duplicate_groups(docs)) == expected_groups(
        EDGE_CASE_TEXTS
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_id(deduplicated_df).keys() == EDGE_CASE_TEXTS.keys() - {1, 4}


def test_handles_empty_input(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []
