"""Compute exact byte-level BPE token counts for every prefix of a text by dynamic programming.

Every prefix of a BPE encoding is itself a valid encoding, and a token sequence is valid if BPE
would leave each adjacent pair unchanged. Therefore exactly one of the tokens ending at a position
can follow the last token of the preceding prefix, and the count there is that prefix's count plus
one (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

from __future__ import annotations

import json
import math
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from prorrata.llm.ragged import RaggedArray, sizes_to_bounds
from prorrata.llm.segments import (
    ASCII_SPACES,
    WIDE_SPACES,
    SegmentMapper,
    are_unsplittable,
)

SPACES = frozenset(ASCII_SPACES + WIDE_SPACES)
# Contractions that the byte-level pre-tokenizer splits in two when their last letter is truncated.
LONG_CONTRACTIONS = frozenset({"'re", "'ve", "'ll"})
UNMERGED = -1
PAIR_CACHE_SIZE = 1 << 17


class PrefixCounter:
    """Compute prefix token counts for a tokenizer, given its JSON definition."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        special_tokens = _validate_and_get_added_tokens(config)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._rank = dict.fromkeys(["", *ByteLevel.alphabet()], UNMERGED)
        self._parts: dict[str, tuple[str, str]] = {}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in self._rank or right not in self._rank:
                raise ValueError("a merge joins a token that no earlier merge makes")
            if self._stay_apart(left, right):
                self._rank[left + right], self._parts[left + right] = rank, (
                    left,
                    right,
                )
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._steps = SegmentMapper(self._steps_of_segments, np.dtype(np.int16))

    def tables(self, texts: pa.Array) -> RaggedArray:
        """Return the token count of every non-empty prefix of each text, as if tokenized alone."""
        deltas = self._steps(texts)
        counts = RaggedArray(np.empty(len(deltas.values), np.int32), deltas.bounds)
        for row_deltas, row_counts in zip(deltas, counts):
            np.cumsum(row_deltas, dtype=np.int32, out=row_counts)
        return counts

    def _steps_of_segments(self, segments: list[str]) -> RaggedArray:
        """Return the change in token count at each character of each segment."""
        counts = [0]
        for segment in segments:
            *parts, tail = self._special.split(segment)
            # A special token counts as plain text until its last character completes it.
            for plain, special in zip(parts[::2], parts[1::2]):
                self._count_plain(plain + special, counts)
                counts[-1] = counts[-1 - len(special.encode())] + 1
            self._count_plain(tail, counts)
        next_bytes = np.frombuffer("".join([*segments, " "]).encode(), np.uint8)
        char_boundary_counts = np.array(counts)[next_bytes >> 6 != 0b10]
        return RaggedArray(
            np.diff(char_boundary_counts), sizes_to_bounds(list(map(len, segments)))
        )

    def _count_plain(self, text: str, counts: list[int]) -> None:
        """Append one count per byte, handling two cases where prefixes pre-tokenize differently."""
        total, prev_piece = counts[-1], ""
        for piece, (start, _) in self._pieces(text):
            piece_counts = self._count_piece(piece, total)
            total = piece_counts[-1]
            if piece in LONG_CONTRACTIONS:
                piece_counts[2] = piece_counts[0] + 2
            elif start and text[start] in SPACES and text[start - 1] in SPACES:
                # Without a following word, the last whitespace character stays part of its run.
                n_bytes = len(text[start].encode())
                base_count = counts[-1 - len(prev_piece)]
                piece_counts[n_bytes] = self._count_piece(
                    prev_piece + piece[:n_bytes], base_count
                )[-1]
            counts += piece_counts[1:]
            prev_piece = piece

    def _count_piece(self, piece: str, base_count: int) -> list[int]:
        """Return `base_count` plus the token count of each prefix, including the empty prefix."""
        vocabulary = self._rank
        is_valid_pair = self._may_follow
        last_tokens, counts, start = [""], [base_count], 0
        for end in range(1, len(piece) + 1):
            # Fast path: extend the last token. Otherwise, try every token ending at this position.
            token = piece[start:end]
            if not (token in vocabulary and is_valid_pair(last_tokens[start], token)):
                for start in range(end - 1, -1, -1):
                    token = piece[start:end]
                    if token in vocabulary and is_valid_pair(last_tokens[start], token):
                        break
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Undo both tokens' merges in reverse, checking that no cross-boundary merge precedes one."""
        rank = self._rank
        parts = self._parts
        rank_limit = math.inf
        while (
            parts.get(left + right) != (left, right) or rank[left + right] >= rank_limit
        ):
            if rank[left] > rank[right]:
                rank_limit, left = rank[left], parts[left][1]
            elif rank[right] != UNMERGED:
                # Ties go to the leftmost merge, which is the one across the boundary.
                rank_limit = rank[right] + 1
                right = parts[right][0]
            else:
                return True
        return False


def _validate_and_get_added_tokens(config: dict) -> list[str]:
    """Validate that the tokenizer uses only supported options and return its added tokens."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    strings = [token["content"] for token in added_tokens]
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = (
        config["normalizer"],
        model["type"] != "BPE" or any(map(model.get, options)),
        pre_tokenizer.get("type") != "ByteLevel" or pre_tokenizer["add_prefix_space"],
        pre_tokenizer.get("use_regex") is False,
        any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        ),
        any(SPACES.intersection(string) for string in strings)
        or not are_unsplittable(strings),
        any(
            string != other and string in other
            for string in strings
            for other in strings
        ),
    )
    if any(unsupported):
        raise ValueError("prefix counts need a plain byte-level BPE tokenizer")
    return strings
