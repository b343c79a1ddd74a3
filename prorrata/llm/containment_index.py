"""A MinHash index, partitioned by set size, that finds short items inside long documents.

MinHash estimates Jaccard similarity, which for a fixed containment decreases as the document grows
relative to the item. Items and documents are therefore partitioned by size, and each pair of
partitions uses a signature length derived from its size bounds (Zhu, Nargesian, Pu and Miller, "LSH
Ensemble", 2016). At such low similarities the optimal LSH band is a single min-hash.

Signatures use one-permutation hashing (Li, Owen and Zhang, 2012): the hash range is split into
equal bins, and each bin's minimum is one min-hash. A single sort thus yields all signature lengths.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from prorrata.llm.ragged import RaggedArray, concat_ranges
from prorrata.llm.words import LOOSE_TOKENIZER, hash_words, build_shingle_sets

# Probability of missing an item exactly at the containment threshold; it drops quickly above that.
FALSE_NEGATIVE_RATE = 1e-9
# A candidate needs one vote (a matching min-hash) per this many required shared shingles.
SHINGLES_PER_VOTE = 8


@cache
def bin_width(least_shared: int, votes: int, largest_union: int) -> int:
    """Return the largest bin width (shortest signature) at which two sets still reach `votes`.

    The sets' Jaccard similarity is at least `least_shared / largest_union`. A shared shingle counts
    as a vote if it has the minimum hash in its bin across the union of the two sets.
    """
    for bits in range(1, 64):
        load_factor = largest_union / 2**bits
        vote_prob = -math.expm1(-load_factor) / load_factor
        if (
            vote_prob >= 1
            or _binomial_lower_tail(votes, least_shared, vote_prob)
            <= FALSE_NEGATIVE_RATE
        ):
            break
    return 2 ** (64 - bits)


def compute_minhash_width_limits(shingle_sets: RaggedArray) -> np.ndarray:
    """Return a limit for each hash in the sorted sets, at least w if it is a min-hash at width w.

    A hash is the minimum of its bin if it differs from the previous hash in a bin-index bit.
    """
    width_limits = np.zeros(len(shingle_sets.values) + 1, np.uint64)
    width_limits[1:-1] = shingle_sets.values[1:] ^ shingle_sets.values[:-1]
    width_limits[shingle_sets.bounds] = np.iinfo(np.uint64).max
    return width_limits[:-1]


def size_class(sizes: np.ndarray) -> np.ndarray:
    """Return the class c of each size, such that 2^(c - 1) <= size < 2^c."""
    return np.frexp(sizes)[1]


class SizePartition:
    """Index of the min-hashes, at every signature length, of the items in one size class."""

    def __init__(
        self, shingle_sets: RaggedArray, item_indices: np.ndarray, threshold: float
    ) -> None:
        sizes = shingle_sets.sizes[item_indices]
        self.largest = int(sizes.max())
        self.least_shared = max(int(threshold * sizes.min()), 1)
        self.votes = -(-self.least_shared // SHINGLES_PER_VOTE)
        positions = concat_ranges(shingle_sets.bounds[item_indices], sizes)
        positions = positions[np.argsort(shingle_sets.values[positions])]
        self.hashes = shingle_sets.values[positions]
        self.apart = compute_minhash_width_limits(shingle_sets)[positions]
        self.items = shingle_sets.owners[positions].astype(np.int32)
        # Nearly all document hashes match no item, so prefilter with a lookup table of low bits.
        self.occupied = np.zeros(16 << len(positions).bit_length(), bool)
        self.occupied[self._low_bits(self.hashes)] = True

    def candidates(
        self, docs: RaggedArray, width_limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each candidate document and the items that reach the vote threshold."""
        union_sizes = (
            2**bits + self.largest for bits in size_class(docs.sizes).tolist()
        )
        widths = np.array(
            [bin_width(self.least_shared, self.votes, n) for n in union_sizes],
            np.uint64,
        )
        signatures = docs.where(width_limits >= np.repeat(widths, docs.sizes))
        probes = signatures.where(self.occupied[self._low_bits(signatures.values)])
        starts = np.searchsorted(self.hashes, probes.values)
        probes = probes.where(self.hashes.take(starts, mode="clip") == probes.values)
        for doc in np.flatnonzero(probes.sizes >= self.votes).tolist():
            starts = np.searchsorted(self.hashes, probes[doc])
            entries = concat_ranges(
                starts, np.searchsorted(self.hashes, probes[doc], "right") - starts
            )
            matched_items = self.items[entries[self.apart[entries] >= widths[doc]]]
            items, votes = np.unique(matched_items, return_counts=True)
            yield doc, items[votes >= self.votes]

    def _low_bits(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.occupied) - 1)


@dataclass(frozen=True)
class ContainmentIndex:
    """Normalized item texts and their size partitions, keyed by shingle width."""

    texts: RaggedArray
    partitions: dict[int, list[SizePartition]]
    threshold: float

    @classmethod
    def build(cls, items: pa.Array, width: int, threshold: float) -> ContainmentIndex:
        texts = LOOSE_TOKENIZER.fold(items)
        words = hash_words(texts)
        shingle_sets = build_shingle_sets(words, width)
        widths = np.minimum(words.sizes, width)
        classes = size_class(shingle_sets.sizes)
        partitions = defaultdict(list)
        for item_width, item_class in set(zip(widths.tolist(), classes.tolist())) - {
            (0, 0)
        }:
            item_indices = np.flatnonzero(
                (widths == item_width) & (classes == item_class)
            )
            partitions[item_width].append(
                SizePartition(shingle_sets, item_indices, threshold)
            )
        return cls(texts, dict(partitions), threshold)

    def search(self, docs: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yield (document index, item index, containment) per match, verified on exact shingles."""
        texts = LOOSE_TOKENIZER.fold(docs)
        words = hash_words(texts)
        for width, partitions in self.partitions.items():
            shingle_sets = build_shingle_sets(words, width)
            width_limits = compute_minhash_width_limits(shingle_sets)
            candidates = defaultdict(list)
            for partition in partitions:
                for doc, items in partition.candidates(shingle_sets, width_limits):
                    candidates[doc].extend(items.tolist())
            for doc, items in candidates.items():
                doc_shingles = _exact_shingles(texts[doc], width)
                for item in items:
                    item_shingles = _exact_shingles(self.texts[item], width)
                    containment = len(item_shingles & doc_shingles) / len(item_shingles)
                    if containment >= self.threshold:
                        yield doc, item, containment


def _exact_shingles(normalized_text: np.ndarray, width: int) -> set[tuple[bytes, ...]]:
    words = normalized_text.tobytes().split()
    return set(zip(*(words[start:] for start in range(width))))


def _binomial_lower_tail(successes: int, trials: int, prob: float) -> float:
    """Return P(X < successes) for X ~ Binomial(trials, prob)."""
    total, log_term = 0.0, trials * math.log1p(-prob)
    for count in range(successes):
        total += math.exp(log_term)
        log_term += math.log((trials - count) / (count + 1) * prob / (1 - prob))
    return total
