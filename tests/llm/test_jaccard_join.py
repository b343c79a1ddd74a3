from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from prorrata.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from prorrata.llm.ragged import RaggedArray
from prorrata.llm.set_skipping import SkipIndex, join_tile
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    random_words,
)
from tests.llm.plain import reference_shingles


def brute_force_clusters(sets, threshold):
    """Compare all pairs and return each set's size, component ID (min reachable ID) and degree."""
    component_ids, degrees = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a, b in combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                i: low if label == high else label for i, label in component_ids.items()
            }
    return {i: (len(sets[i]), component_ids[i], degrees[i]) for i in sets}


def make_tile(sets):
    rows = [
        {"set_id": i, "size": len(s), "shingles": sorted(s)} for i, s in sets.items()
    ]
    common_fields = {"copies": 1, "family": 0, "hosts": True, "visits": True}
    return pa.Table.from_pylist([row | common_fields for row in rows])


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "9/10", "1"])
@pytest.mark.parametrize("seed", range(5))
def test_join_tile_matches_brute_force(seed, threshold):
    rng, threshold = Random(seed), Fraction(threshold)
    base_sets = [set(rng.sample(range(60), rng.randint(1, 40))) for _ in range(5)]
    deltas = (set(rng.sample(range(60), rng.randint(0, 6))) for _ in range(150))
    sets = {i: rng.choice(base_sets) ^ delta or {0} for i, delta in enumerate(deltas)}
    expected = {
        i: row[1:] for i, row in brute_force_clusters(sets, threshold).items() if row[2]
    }
    rows = join_tile(make_tile(sets), threshold).to_pylist()
    min_id_by_root = {row["root"]: row["set_id"] for row in reversed(rows)}
    assert {
        row["set_id"]: (min_id_by_root[row["root"]], row["links"]) for row in rows
    } == expected


def test_block_scan_stops_at_first_entry_failing_position_filter():
    indexed_sets = [[50, *range(100, 119)], [1, 2, 50, *range(100, 117)]]
    index = SkipIndex(
        RaggedArray.of_lists(pa.array(indexed_sets)), np.array([20, 20]), Fraction(4, 5)
    )
    assert index.candidates(np.array([50, *range(100, 119)]), 20).tolist() == [0, 1]
    assert index.candidates(np.array([50, *range(100, 122)]), 23).tolist() == [0]


def test_overlaps_of_similar_sets_are_computed_incrementally(monkeypatch):
    lookup_counts = []
    original_overlaps = SkipIndex.overlaps

    def overlaps_spy(index, hosts, tokens):
        lookup_counts.append(len(hosts) * len(tokens))
        return original_overlaps(index, hosts, tokens)

    monkeypatch.setattr(SkipIndex, "overlaps", overlaps_spy)
    sets = {i: set(range(200)) - {i} for i in range(100)}
    assert join_tile(make_tile(sets), Fraction(4, 5))["links"].to_pylist() == [99] * 100
    assert sum(lookup_counts) <= 100 * 200


@pytest.mark.parametrize(
    "width, threshold, block_shingles", [(5, "0.8", 1_500), (2, "0.5", 10**6)]
)
def test_similarity_groups_match_brute_force(spark, width, threshold, block_shingles):
    rng, texts = Random(3), []
    boilerplate = random_words(rng, 60)
    cluster_base = random_words(rng, 150)
    chain_words = random_words(rng, 90)
    for _ in range(40):
        base = random_words(rng, rng.choice([2, 4, 5, 9, 30, 200]))
        texts += [apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(3)]
        texts.append(boilerplate + random_words(rng, rng.randint(0, 25)))
        texts += [
            apply_random_edits(rng, cluster_base, rng.randint(0, 4)) for _ in range(3)
        ]
        texts.append(chain_words := apply_random_edits(rng, chain_words, 1))
    rng.shuffle(texts)
    texts = {i * 7: rng.choice(" \n").join(text) for i, text in enumerate(texts)}
    docs = documents(spark, texts.items())
    sets = {i: reference_shingles(text, width) for i, text in texts.items()}
    groups_df = find_similarity_groups(docs, width, float(threshold), block_shingles)
    assert collect_by_id(groups_df) == brute_force_clusters(sets, Fraction(threshold))


def test_template_variants_link_directly_transitively_or_stay_separate(spark):
    texts = []
    for template, suffix_length, has_original in (
        ("a", 1, False),
        ("b", 4, True),
        ("c", 4, False),
    ):
        base = [f"{template}{n}" for n in range(24)]
        texts += [
            base + [f"{template}.{variant}"] * suffix_length for variant in (0, 0, 1, 2)
        ]
        texts += [base] * has_original
    texts = {i: " ".join(text) for i, text in enumerate(texts)}
    expected = brute_force_clusters(
        {i: reference_shingles(text) for i, text in texts.items()}, Fraction(4, 5)
    )
    assert [row[1] for row in expected.values()] == [
        0,
        0,
        0,
        0,
        4,
        4,
        4,
        4,
        4,
        9,
        9,
        11,
        12,
    ]
    assert (
        collect_by_id(find_similarity_groups(documents(spark, texts.items())))
        == expected
    )


def test_large_template_group_avoids_pairwise_comparison(spark):
    template = " ".join(random_words(Random(4), 40))
    docs = spark.range(50_000).selectExpr(
        "id AS doc_id", f"concat('{template} page ', id) AS text"
    )
    counts_df = find_similarity_groups(docs).groupBy("component_id", "n_links").count()
    assert counts_df.collect() == [(0, 49_999, 50_000)]


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    boundary_rows = [
        (20, "a b c d e f g h"),
        (21, "A b c d e f g h i"),
        (22, "a b c d e f g"),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + boundary_rows, clashing=True)
    sets = {
        i: reference_shingles(text)
        for i, text in (EDGE_CASE_TEXTS | dict(boundary_rows)).items()
    }
    assert collect_by_id(find_similarity_groups(docs)) == brute_force_clusters(
        sets, Fraction(4, 5)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_id(deduplicated_df).keys() == sets.keys() - {5, 21}


def test_handles_empty_input(spark):
    assert find_similarity_groups(documents(spark, [])).collect() == []
