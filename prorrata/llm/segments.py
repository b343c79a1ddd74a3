"""Text segmentation and caching, so that each distinct word is tokenized once.

Texts are split at word ends: before whitespace, and between a letter and a punctuation mark.
The supported tokenizers never merge across these boundaries, so tokenizing a text is equivalent
to tokenizing its segments and concatenating the results. Most segments are duplicates.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from prorrata.llm.ragged import RaggedArray

# The characters with Unicode's White_Space property.
ASCII_SPACES = "\t\n\v\f\r "
WIDE_SPACES = "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
PUNCTUATION = ".,;:!?)"

# Larger than the default slice size, because cost scales with the distinct segments per slice.
SEGMENT_SLICE_BYTES = 1 << 22
# Maximum number of cached segments; about 90 MB per Python worker.
MOST_REMEMBERED = 600_000
MAX_CACHED_SEGMENT_LENGTH = 32


def load_tokenizer_definition(path: str) -> str:
    """Read a `tokenizers` JSON file. Relative paths are resolved against $TOKENIZER_DIR."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all segments and each text's offset into them, ending with the total segment count."""
    text_bytes = RaggedArray.of_bytes(texts)
    data = text_bytes.values

    def is_in(characters: str) -> np.ndarray:
        lookup_table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(data.tobytes().translate(lookup_table), bool)

    is_space = is_in(ASCII_SPACES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (~is_space[:-1] & is_space[1:]) | (
        is_in(string.ascii_letters)[:-1] & is_in(PUNCTUATION)[1:]
    )
    # Don't split a whitespace run after a multibyte space, detected by its last two bytes.
    candidates = 1 + np.flatnonzero(is_boundary[1:-1] & (data[:-1] >= 0x80))
    suffixes = data[candidates - 2].astype(np.uint16) << 8 | data[candidates - 1]
    space_suffixes = [int.from_bytes(char.encode()[-2:], "big") for char in WIDE_SPACES]
    is_boundary[candidates[np.isin(suffixes, space_suffixes)]] = False
    is_boundary[text_bytes.bounds] = True
    starts = np.flatnonzero(is_boundary)
    segments = RaggedArray(data, starts).to_binaries().view(pa.large_string())
    return segments, np.searchsorted(starts, text_bytes.bounds)


def are_unsplittable(tokens: list[str]) -> bool:
    """Return whether segmentation leaves all of a tokenizer's added tokens intact."""
    return len(split_segments(pa.array(tokens, pa.string()))[0]) == len(tokens)


class SegmentMapper:
    """Apply a cached per-segment function to texts and concatenate its `dtype` results per text."""

    def __init__(
        self, compute: Callable[[list[str]], RaggedArray], dtype: np.dtype
    ) -> None:
        self._compute, self._dtype = compute, dtype
        self._remembered: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> RaggedArray:
        segments, text_offsets = split_segments(texts)
        encoded = segments.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        results = np.fromiter(
            map(self._remembered.get, distinct), object, len(distinct)
        )
        cache_misses = np.flatnonzero(np.equal(results, None))
        results[cache_misses] = self._learn(distinct[cache_misses].tolist())
        joined = RaggedArray.of_bytes(
            pa.array(results, pa.large_binary()).take(encoded.indices)
        )
        bounds = joined.bounds[text_offsets] // self._dtype.itemsize
        return RaggedArray(joined.values.view(self._dtype), bounds)

    def _learn(self, segments: list[str]) -> np.ndarray:
        computed = self._compute(segments)
        packed = RaggedArray(
            computed.values.astype(self._dtype), computed.bounds
        ).to_binaries()
        results = packed.to_numpy(zero_copy_only=False)
        # Evict the newest entries first, since frequent words tend to be cached early.
        for _ in range(len(self._remembered) - max(MOST_REMEMBERED - len(segments), 0)):
            self._remembered.popitem()
        pairs = zip(segments[:MOST_REMEMBERED], results)
        self._remembered.update(
            pair for pair in pairs if len(pair[0]) <= MAX_CACHED_SEGMENT_LENGTH
        )
        return results
