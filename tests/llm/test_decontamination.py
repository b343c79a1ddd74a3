from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from prorrata.llm.containment_index import ContainmentIndex, bin_width
from prorrata.llm.decontamination import (
    find_contained_items,
    summarize_contamination,
    drop_contaminated,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    random_words,
)
from tests.llm.plain import reference_shingles


def make_contaminated_corpus(seed, docs):
    """Generate benchmark items of varying length and documents contaminated with them.

    Each document contains one item, which may be edited or split into two parts.
    """
    rng, texts = Random(seed), []
    items = [
        random_words(rng, size)
        for size in (3, 5, 6, 14, 30, 60, 200, 700)
        for _ in range(3)
    ]
    for _ in range(docs):
        item = apply_random_edits(rng, rng.choice(items), rng.choice([0, 0, 1, 2, 8]))
        split_index = rng.choice([0, len(item) // 2])
        prefix, filler = (
            random_words(rng, rng.choice([0, 10, 2_000])) for _ in range(2)
        )
        texts.append(prefix + item[:split_index] + filler + item[split_index:])
    return [" ".join(item) for item in items], [" ".join(text) for text in texts]


def brute_force_matches(items, texts, threshold):
    shingled_items = [
        (min(len(item.split()), 5), reference_shingles(item)) for item in items
    ]
    for doc_id, text in enumerate(texts):
        doc_shingles = {width: reference_shingles(text, width) for width in (3, 5)}
        for item_id, (width, item_shingles) in enumerate(shingled_items):
            if (
                containment := len(item_shingles & doc_shingles[width])
                / len(item_shingles)
            ) >= threshold:
                yield doc_id, item_id, containment


def make_benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_containment_index_matches_brute_force(threshold):
    items, texts = make_contaminated_corpus(seed=1, docs=300)
    matches = ContainmentIndex.build(pa.array(items), 5, threshold).search(
        pa.array(texts)
    )
    assert sorted(matches) == list(brute_force_matches(items, texts, threshold))


def test_bin_width_increases_with_item_size_and_decreases_with_document_size():
    assert (
        bin_width(400, 50, 20_000)
        > bin_width(16, 2, 20_000)
        > bin_width(16, 2, 2_000_000)
    )


def test_search_across_item_blocks_matches_brute_force(spark):
    items, texts = make_contaminated_corpus(seed=2, docs=40)
    docs = documents(spark, enumerate(texts))
    benchmark_df = make_benchmark(spark, list(enumerate(items)))
    matches_df = find_contained_items(docs, benchmark_df, block_bytes=8_000)
    assert sorted(map(tuple, matches_df.collect())) == list(
        brute_force_matches(items, texts, 0.8)
    )


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    phrase = "ZELEI, berung: achkt!"
    benchmark_df = make_benchmark(
        spark, [(1, None), (2, " "), (3, phrase), (3, phrase), (None, phrase)]
    )
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    uncontaminated = dict.fromkeys(EDGE_CASE_TEXTS, (False, 0, 0.0, None))
    assert collect_by_id(
        summarize_contamination(docs, benchmark_df)
    ) == uncontaminated | {6: (True, 2, 1.0, 3)}
    decontaminated_df = drop_contaminated(docs, benchmark_df)
    assert decontaminated_df.columns == docs.columns
    assert collect_by_id(decontaminated_df).keys() == EDGE_CASE_TEXTS.keys() - {6}


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        summarize_contamination(
            documents(spark, []), make_benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert (
        find_contained_items(
            documents(spark, [(1, "a b")]), make_benchmark(spark, [])
        ).collect()
        == []
    )
