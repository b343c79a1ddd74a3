from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from prorrata.llm import segments
from prorrata.llm.prefix_bpe import PrefixCounter
from prorrata.llm.segments import WIDE_SPACES, load_tokenizer_definition
from prorrata.llm.token_counts import (
    tokens_in_prefix,
    total_tokens,
    truncated_text,
    with_prefix_counts,
)
from tests.compare import get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, documents

TOKENIZER_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"  \n\n\t\r'''relvstaaa.=-0129é語😀\x1c\0",
    *WIDE_SPACES[::3],
    "<|endoftext|>",
    "<|",
    " the",
    "ing",
    "'ll",
    "aaaa",
    "====",
    "tion",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def count(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(tokenizer_dir):
    return PrefixCounter(load_tokenizer_definition(TOKENIZER_FILE))


@settings(database=None, deadline=None, max_examples=500)
@given(texts=st.lists(TEXT_STRATEGY, max_size=4))
def test_prefix_counts_match_reference_tokenizer(counter, count, texts):
    for text, prefix_counts in zip(
        texts, counter.tables(pa.array(texts, pa.string())), strict=True
    ):
        assert prefix_counts.tolist() == [
            count(text[: end + 1]) for end in range(len(text))
        ]


def test_full_segment_cache_does_not_affect_counts(counter, count, monkeypatch):
    monkeypatch.setattr(segments, "MOST_REMEMBERED", 3)
    for text in ("one two three four five", "five six one", "seven one"):
        assert counter.tables(pa.array([text]))[0][-1] == count(text)


def test_stored_prefix_counts_are_queryable_without_tokenizer(spark, count, output):
    text = "😀 An understanding of\n\n internationalization"
    with_prefix_counts(documents(spark, [(1, text)]), TOKENIZER_FILE).write.parquet(
        output
    )
    budgets, lengths = range(12), (0, 1, 9, 1_000)
    exprs = [*map(truncated_text, budgets), *map(tokens_in_prefix, lengths)]
    result_df = spark.read.parquet(output).select(exprs)
    prefixes = [text[:end] for end in range(len(text) + 1)]
    assert list(result_df.first()) == [
        *(
            max(prefix for prefix in prefixes if count(prefix) <= budget)
            for budget in budgets
        ),
        *(count(text[:length]) for length in lengths),
    ]
    assert "Python" not in get_physical_plan(result_df)


def test_handles_edge_case_rows(spark, count):
    counts_df = with_prefix_counts(
        documents(spark, EDGE_CASE_ROWS, clashing=True), TOKENIZER_FILE
    )
    actual = counts_df.select("text", total_tokens()).collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all(num_tokens == count(text or "") for text, num_tokens in actual)


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, tokenizer_dir):
    assert with_prefix_counts(documents(spark, []), TOKENIZER_FILE).collect() == []
    with pytest.raises(ValueError):
        with_prefix_counts(documents(spark, []), "word_bpe_49k.json")
