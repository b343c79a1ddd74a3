from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from prorrata.llm.words import (
    LOOSE_TOKENIZER,
    STRICT_TOKENIZER,
    hash_words,
    build_shingle_sets,
)
from tests.llm.plain import reference_shingles

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "\x1c",
    "abcdefgh",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)


@settings(database=None, deadline=None, max_examples=300)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_reference(texts, shingle_size):
    word_hashes = hash_words(STRICT_TOKENIZER.fold(pa.array(texts, pa.string())))
    hashed = [
        set(row.tolist()) for row in build_shingle_sets(word_hashes, shingle_size)
    ]
    expected = [reference_shingles(text, shingle_size) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_long_word_hash_depends_on_every_byte_and_position():
    variants = [
        "a" * position + "b" + "a" * (200 - position) for position in range(201)
    ]
    assert len(set(hash_words(STRICT_TOKENIZER.fold(pa.array(variants))).values)) == 201


def test_loose_tokenizer_ignores_case_and_punctuation():
    raw_hashes, normalized_hashes = hash_words(
        LOOSE_TOKENIZER.fold(pa.array(["«ÉTÉ», dit-il…", "été dit il"]))
    )
    assert raw_hashes.tolist() == normalized_hashes.tolist()
