"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from prorrata.llm.ragged import RaggedArray, sizes_to_bounds, concat_ranges

SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Latin-1, general and CJK punctuation and spaces.
UNICODE_PUNCTUATION = (
    r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}\x{FF0C}]"
)


@dataclass(frozen=True)
class WordTokenizer:
    """Rules for normalizing text and splitting it into words.

    Strict mode splits on ASCII whitespace and lowercases only A-Z. Loose mode also splits on
    punctuation and lowercases all Unicode letters.
    """

    loose: bool

    def fold(self, texts: pa.Array) -> RaggedArray:
        """Return each text as lowercased bytes, with every separator replaced by a space."""
        separators = string.whitespace
        if self.loose:
            texts = pc.replace_substring_regex(
                pc.utf8_lower(texts), UNICODE_PUNCTUATION, " "
            )
            separators += string.punctuation
        table = bytes.maketrans(
            (string.ascii_uppercase + separators).encode(),
            (string.ascii_lowercase + " " * len(separators)).encode(),
        )
        raw = RaggedArray.of_bytes(texts)
        return RaggedArray(
            np.frombuffer(raw.values.tobytes().translate(table), np.uint8), raw.bounds
        )


STRICT_TOKENIZER = WordTokenizer(loose=False)
LOOSE_TOKENIZER = WordTokenizer(loose=True)


def hash_words(
    normalized: RaggedArray, prefix_sizes: Sequence[int] = ()
) -> RaggedArray:
    """Hash the words of each normalized text in order, using all bytes of each word.

    Each word's hash is followed by one prefix hash per entry in `prefix_sizes` (at most 8 bytes).
    """
    in_word = normalized.values != SPACE
    prev_in_word = np.append(False, in_word)
    next_in_word = np.append(in_word, False)
    is_boundary = ~(prev_in_word & next_in_word)
    is_boundary[normalized.bounds] = True
    starts = np.flatnonzero(next_in_word & is_boundary)
    lengths = np.flatnonzero(prev_in_word & is_boundary) - starts

    padded = np.append(normalized.values, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(in_word), "<u8", padded, strides=(1,))

    def read_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return (
            uint64_windows[offsets] & PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )

    hashes = mix64(read_chunks(starts, lengths)) + lengths.astype(np.uint64)
    long_word_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, tail_counts)
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = read_chunks(
        starts[word_indices] + tail_offsets, lengths[word_indices] - tail_offsets
    )
    np.add.at(
        hashes,
        word_indices,
        mix64(tail_chunks + tail_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
    )
    clipped_lengths = (np.minimum(lengths, prefix_size) for prefix_size in prefix_sizes)
    hash_columns = [
        hashes,
        *(
            mix64(read_chunks(starts, size)) + size.astype(np.uint64)
            for size in clipped_lengths
        ),
    ]
    bounds = np.searchsorted(starts, normalized.bounds) * len(hash_columns)
    return RaggedArray(mix64(np.column_stack(hash_columns).ravel()), bounds)


def build_shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's shingles of `width` words.

    A text with fewer words yields a single shingle of all of them. A text with no words yields none.
    """
    sizes = words.sizes
    padded = np.insert(words.values, np.repeat(words.bounds[1:], width - 1), 0)
    rolling_hashes = padded.copy()
    # Zero padding does not affect the hash, so a short text hashes the same at a smaller width.
    for _ in range(width - 1):
        rolling_hashes[:-1] = padded[:-1] + rolling_hashes[1:] * GOLDEN_RATIO_64
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(words))
    return distinct_per_row(
        RaggedArray(
            mix64(rolling_hashes[concat_ranges(starts, counts)]),
            sizes_to_bounds(counts),
        )
    )


def distinct_per_row(rows: RaggedArray) -> RaggedArray:
    """Deduplicate the values in each row and sort them in ascending order."""
    rows = RaggedArray(rows.values.copy(), rows.bounds)
    for row in rows:
        row.sort()
    is_first_occurrence = np.ones(len(rows.values) + 1, bool)
    is_first_occurrence[1:-1] = rows.values[1:] != rows.values[:-1]
    is_first_occurrence[rows.bounds] = True
    return rows.where(is_first_occurrence[:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
