"""Exact set similarity join within one tile, using index-level and answer-level skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join",
2017. Each set is represented by its size and its tokens in global order, rarest first. Tokens
unique to one set would sort first and are omitted.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from prorrata.llm.ragged import RaggedArray, find_sorted, concat_ranges

UNKNOWN = -1


def min_jaccard_overlap(
    threshold: Fraction, size: int, other_sizes: np.ndarray
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to meet the Jaccard threshold."""
    num, denom = threshold.as_integer_ratio()
    return -(-(size + other_sizes) * num // (num + denom))


class SkipIndex:
    """An inverted index over the prefixes of the build-side sets (`hosts`).

    Each posting list is partitioned into blocks by set size, and each block is sorted by the
    token's position in its set. A probe scans only blocks of a feasible size, stopping at the first
    entry positioned too late to reach the required overlap, since no subsequent entry can either.
    """

    def __init__(
        self, hosts: RaggedArray, sizes: np.ndarray, threshold: Fraction
    ) -> None:
        self.threshold, self.hosts = threshold, len(hosts)
        self.vocabulary, token_ids = np.unique(hosts.values, return_inverse=True)
        set_indices = hosts.owners
        self.memberships = np.sort(set_indices * len(self.vocabulary) + token_ids)

        size = sizes[set_indices]
        remaining = hosts.bounds[set_indices + 1] - np.arange(len(token_ids))
        in_prefix = remaining >= min_jaccard_overlap(threshold, size, size)
        self.radix = int(sizes.max()) + 1
        self.blocks, block_ids = np.unique(
            (token_ids * self.radix + size)[in_prefix], return_inverse=True
        )
        entries = block_ids * self.radix + (size - remaining)[in_prefix]
        order = np.argsort(entries)
        self.entries = entries[order]
        self.entry_hosts = set_indices[in_prefix][order]

    def candidates(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Return indexed sets up to `size` that pass the prefix, length and position filters."""
        num, denom = self.threshold.as_integer_ratio()
        min_size = -(-size * num // denom)
        posting_keys = find_sorted(
            self.vocabulary, tokens[: len(tokens) - min_size + 1]
        )
        remaining = len(tokens) - np.flatnonzero(posting_keys >= 0)
        posting_keys = posting_keys[posting_keys >= 0] * self.radix
        max_sizes = np.minimum(
            remaining * (num + denom) // num - size, min(size, self.radix - 1)
        )
        start = np.searchsorted(self.blocks, posting_keys + min_size)
        end = np.searchsorted(self.blocks, posting_keys + max_sizes, "right")
        blocks = concat_ranges(start, np.maximum(end - start, 0))

        block_sizes = self.blocks[blocks] % self.radix
        max_positions = block_sizes - min_jaccard_overlap(
            self.threshold, size, block_sizes
        )
        start = np.searchsorted(self.entries, blocks * self.radix)
        end = np.searchsorted(
            self.entries, blocks * self.radix + max_positions, "right"
        )
        return np.flatnonzero(
            np.bincount(self.entry_hosts[concat_ranges(start, end - start)])
        )

    def overlaps(self, hosts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Count how many of `tokens` occur in each indexed set listed in `hosts`."""
        token_ids = find_sorted(self.vocabulary, tokens)
        lookup_keys = hosts[:, None] * len(self.vocabulary) + token_ids[token_ids >= 0]
        return (find_sorted(self.memberships, lookup_keys) >= 0).sum(axis=1)


@dataclass
class ProbeResult:
    """A probe set and its cached overlaps, used to compute those of similar sets incrementally."""

    index: SkipIndex
    tokens: np.ndarray
    overlaps: np.ndarray

    @classmethod
    def start(cls, index: SkipIndex, tokens: np.ndarray) -> ProbeResult:
        return cls(index, tokens, np.full(index.hosts, UNKNOWN))

    def difference(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens to add to and remove from this set to obtain the sorted `tokens`."""
        added = tokens[find_sorted(self.tokens, tokens) < 0]
        return added, self.tokens[find_sorted(tokens, self.tokens) < 0]

    def derive(
        self,
        added: np.ndarray,
        removed: np.ndarray,
        hosts: np.ndarray,
        min_overlap: np.ndarray,
    ) -> np.ndarray:
        """Return whether the updated set reaches `min_overlap` with each set listed in `hosts`.

        The size of the delta decides most candidates. For the rest, only its tokens are looked up.
        """
        uncached = hosts[self.overlaps[hosts] == UNKNOWN]
        if len(uncached):
            self.overlaps[uncached] = self.index.overlaps(uncached, self.tokens)
        margin = self.overlaps[hosts] - min_overlap
        undecided = (margin < len(removed)) & (margin >= -len(added))
        if undecided.any():
            added_overlap = self.index.overlaps(hosts[undecided], added)
            margin[undecided] += added_overlap - self.index.overlaps(
                hosts[undecided], removed
            )
        return margin >= 0


def join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Match each probe set with the similar indexed sets that precede it by size and id.

    Returns one row per matched `set_id` rather than pairs. `links` counts its matching documents
    in this tile, and `root` identifies its connected component within the tile.
    """
    ids, sizes, copies = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies")
    )
    sets = tile["shingles"].combine_chunks()
    indexed = np.flatnonzero(tile["hosts"].to_numpy())
    index = SkipIndex(
        RaggedArray.of_lists(sets.take(indexed)), sizes[indexed], threshold
    )
    sets = RaggedArray.of_lists(sets)

    links = np.zeros(len(ids), np.int64)
    component = np.arange(len(ids))
    cached_probe = ProbeResult.start(index, sets.values[:0])
    # Sort by `family` so that the last fully evaluated probe is likely to be similar to the next.
    order = np.lexsort((ids, sizes, tile["family"].to_numpy()))
    for probe in order[tile["visits"].to_numpy()[order]]:
        candidates = index.candidates(sets[probe], sizes[probe])
        candidates = candidates[
            (sizes[indexed[candidates]] < sizes[probe])
            | (ids[indexed[candidates]] < ids[probe])
        ]
        if len(candidates) == 0:
            continue
        tokens = np.sort(sets[probe])
        added, removed = cached_probe.difference(tokens)
        if len(added) + len(removed) >= len(tokens):
            cached_probe = ProbeResult.start(index, tokens)
            added = tokens[:0]
            removed = tokens[:0]
        min_overlap = min_jaccard_overlap(
            threshold, sizes[probe], sizes[indexed[candidates]]
        )
        matches = indexed[
            candidates[cached_probe.derive(added, removed, candidates, min_overlap)]
        ]
        links[probe] += copies[matches].sum()
        links[matches] += copies[probe]
        if (component[matches] != component[probe]).any():
            component[np.isin(component, component[matches])] = component[probe]
    return pa.table({"set_id": ids, "root": ids[component], "links": links}).filter(
        links > 0
    )
