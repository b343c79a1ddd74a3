"""Exact deduplication using an exchange of Golomb-coded fingerprints.

Each partition sorts and compresses short hashes of its texts and sends them to the owner of each
hash range. The owner replies to every message with a bitmap of the hashes it received more than
once. Only those candidate texts are shuffled and compared byte for byte (Sanders, Schlag and
Müller, "Communication efficient algorithms for fundamental big data problems", 2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, explode, lit, size, xxhash64

from prorrata.llm.bit_codes import golomb_decode, golomb_encode
from prorrata.llm.corpus import (
    semi_join_ids,
    select_id_and_text,
    select_texts_by_unique_id,
    deduplicate_by_id,
    anti_join_ids,
)
from prorrata.llm.ragged import RaggedArray, sizes_to_bounds
from prorrata.llm.tasks import distribute_package, iter_text_slices
from prorrata.operators.joins import lookup_join
from prorrata.sources.scratch import keeps_only_result, materialize

FALSE_POSITIVE_RATE = 2**-10
ROWS_PER_PARTITION = 2_000_000
# Identical texts within a partition slice of this many bytes are combined before the shuffle.
PREAGGREGATION_BYTES = 1 << 24


def find_duplicate_groups(
    docs: DataFrame,
    false_alarms: float = FALSE_POSITIVE_RATE,
    rows_per_party: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size` and `kept` for each document.

    Texts are compared byte for byte, and the largest id in each group is kept. Null text is treated
    as empty. Rows with a null id are dropped, rows that share an id count as one document (see
    `deduplicate_by_id`), and other columns are ignored. An empty input gives an empty result.

    `false_alarms` is the false positive rate: the approximate fraction of unique texts that are
    shuffled unnecessarily. Halving it costs one bit per fingerprint. Each sender or owner holds
    about `rows_per_party` fingerprints at a time. Neither setting changes the result.
    """
    docs = select_texts_by_unique_id(docs)
    duplicates_df = _verify_duplicate_candidates(docs, false_alarms, rows_per_party)
    keep_id = coalesce("keep_id", "doc_id")
    return docs.join(duplicates_df, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as kept, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates_df = _verify_duplicate_candidates(
        select_id_and_text(docs), FALSE_POSITIVE_RATE, ROWS_PER_PARTITION
    )
    return anti_join_ids(docs, duplicates_df.where("doc_id != keep_id"))


@dataclass(frozen=True)
class Exchange:
    """The three-step exchange protocol. Each owner handles `span` consecutive fingerprints."""

    owners: int
    span: int
    rows_per_party: int

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode a partition's ids and hashes as messages, with the state needed to read replies."""
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += len(batch)
            if num_rows >= self.rows_per_party:
                yield self._messages(pa.Table.from_batches(buffer))
                buffer, num_rows = [], 0
        if num_rows:
            yield self._messages(pa.Table.from_batches(buffer))

    def _messages(self, table: pa.Table) -> pa.RecordBatch:
        fingerprints = table["hash"].to_numpy() % (self.owners * self.span)
        order = np.argsort(fingerprints)
        distinct, fingerprint_counts = np.unique(
            fingerprints[order], return_counts=True
        )
        owners, owner_counts = np.unique(distinct // self.span, return_counts=True)
        owner_bounds = sizes_to_bounds(owner_counts)
        ids = RaggedArray(
            table["doc_id"].to_numpy()[order],
            sizes_to_bounds(fingerprint_counts)[owner_bounds],
        )
        return pa.record_batch(
            {
                "message": ids.values[ids.bounds[:-1]],
                "owner": owners,
                "code": [
                    golomb_encode(part)
                    for part in RaggedArray(distinct % self.span, owner_bounds)
                ],
                "repeats": RaggedArray(fingerprint_counts, owner_bounds).to_lists(
                    np.int64
                ),
                "ids": ids.to_lists(np.int64),
            }
        )

    @staticmethod
    def answer(messages: pa.Table) -> pa.Table:
        """Build one owner's replies: a bit per fingerprint, set if another message contains it."""
        fingerprints = [
            golomb_decode(encoded) for encoded in messages["code"].to_pylist()
        ]
        _, inverse, counts = np.unique(
            np.concatenate(fingerprints), return_inverse=True, return_counts=True
        )
        is_duplicate = RaggedArray(
            counts[inverse] > 1, sizes_to_bounds([len(part) for part in fingerprints])
        )
        bitmaps = [np.packbits(bits).tobytes() for bits in is_duplicate]
        return pa.table({"message": messages["message"], "bitmap": bitmaps})

    @staticmethod
    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ids whose fingerprint was flagged by an owner or duplicated at the sender."""
        for batch in batches:
            fingerprint_counts = RaggedArray.of_lists(batch["repeats"])
            flags = [
                np.unpackbits(bitmap, count=count)
                for bitmap, count in zip(
                    RaggedArray.of_bytes(batch["bitmap"]), fingerprint_counts.sizes
                )
            ]
            is_candidate = np.concatenate(flags).astype(bool) | (
                fingerprint_counts.values > 1
            )
            ids = (
                batch["ids"]
                .flatten()
                .filter(np.repeat(is_candidate, fingerprint_counts.values))
            )
            yield pa.record_batch({"doc_id": ids})


def find_candidate_duplicate_ids(
    docs: DataFrame, false_alarms: float, rows_per_party: int
) -> DataFrame:
    """Return the `doc_id` of every document whose fingerprint is not unique."""
    distribute_package(docs.sparkSession)
    num_docs = docs.count()
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        -(-num_docs // rows_per_party),
    )
    span = min(int(num_docs / false_alarms), 2**62) // num_partitions + 1
    exchange = Exchange(num_partitions, span, rows_per_party)
    # Fewer, larger partitions produce longer messages, which compress better. Materialize the
    # messages so each bitmap joins back to the exact message it answers, even if tasks are retried.
    messages_df = materialize(
        docs.select("doc_id", xxhash64("text").alias("hash"))
        .coalesce(num_partitions)
        .mapInArrow(
            exchange.send,
            "message bigint, owner bigint, code binary, repeats array<bigint>, ids array<bigint>",
        )
    )
    replies_df = (
        messages_df.select("owner", "message", "code")
        .groupBy("owner")
        .applyInArrow(exchange.answer, "message bigint, bitmap binary")
    )
    joined_df = messages_df.join(replies_df, "message").select(
        "repeats", "ids", "bitmap"
    )
    return materialize(joined_df.mapInArrow(exchange.suspects, "doc_id bigint"))


@keeps_only_result
def _verify_duplicate_candidates(
    docs: DataFrame, false_alarms: float, rows_per_party: int
) -> DataFrame:
    """Compare candidate texts and return `keep_id` and `group_size` for confirmed duplicates."""
    candidates_df = semi_join_ids(
        docs, find_candidate_duplicate_ids(docs, false_alarms, rows_per_party)
    )
    binary_df = candidates_df.select("doc_id", col("text").cast("binary"))
    preaggregated_df = materialize(
        binary_df.mapInArrow(_preaggregate_by_text, "text binary, ids array<bigint>")
    )
    groups_df = preaggregated_df.groupBy("text").agg(
        F.max(array_max("ids")).alias("keep_id"), F.sum(size("ids")).alias("group_size")
    )
    return lookup_join(
        preaggregated_df, groups_df.where("group_size > 1"), "text", "inner"
    ).select(explode("ids").alias("doc_id"), "keep_id", "group_size")


def _preaggregate_by_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group ids by text on the map side to reduce shuffle volume for large duplicate groups."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], PREAGGREGATION_BYTES):
            by_text = pa.table(batch[row_slice]).group_by("text", use_threads=False)
            aggregated = by_text.aggregate([("doc_id", "list")]).select(
                ["text", "doc_id_list"]
            )
            yield from aggregated.rename_columns(["text", "ids"]).to_batches()
