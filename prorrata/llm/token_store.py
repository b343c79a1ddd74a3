"""Store a corpus as one concatenated token id array with Elias-Fano encoded document boundaries.

The array is sorted by `doc_id` and split at document boundaries into blocks of a few megabytes.
Spark writes each block as one row of ``PATH/blocks``, so any Spark-supported file system works and
a failed task leaves no partial output:

- `ids`: little-endian token ids of `id_bytes` (2 or 4) bytes each;
- `bounds`: 0 and each document's end offset in `ids`, Elias-Fano encoded (see `bit_codes`);
- `doc_ids`: document ids relative to `first_id`, also Elias-Fano encoded; `last_id` is the max id;
- `part`, `offset`, `n_ids`: the block's file, its token offset in that file, and its token count.

``PATH/parts`` is written last and holds each file's global offset, `part_start`. Indexing a document
of n tokens takes about 2 + log2(n) bits, compared with 64 for a plain offset table.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from tokenizers import AddedToken, Tokenizer

from prorrata.llm.bit_codes import EliasFano
from prorrata.llm.corpus import select_texts_by_unique_id
from prorrata.llm.ragged import RaggedArray
from prorrata.llm.segments import (
    SEGMENT_SLICE_BYTES,
    SegmentMapper,
    are_unsplittable,
    load_tokenizer_definition,
)
from prorrata.llm.tasks import distribute_package, iter_text_slices

BLOCKS_SCHEMA = (
    "part bigint, offset bigint, n_ids bigint, first_id bigint, last_id bigint, id_bytes bigint, "
    "doc_ids binary, bounds binary, ids binary"
)
PARTS_SCHEMA = "part bigint, part_start bigint"
# By default Parquet checks the row group size only every 100 rows, which is 300 MB here.
BLOCK_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(1 << 23),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

# Safe as a delimiter because no segment contains a space after a non-whitespace character.
SEGMENT_SEPARATOR = "| |"
SEGMENTS_PER_CALL = 256
# Synthetic text used to verify that a tokenizer encodes segments independently.
PROBE_TEXT = "It's 42  wide\u00a0 gaps,\n\n\tcafé \u0301x (one of the) 語 end.\r\n "


def write_token_store(
    docs: DataFrame, path: str, end_id: int, tokenizer: str = "word_bpe_49k.json"
) -> None:
    """Tokenize each text without special tokens, append `end_id`, and write to a new directory.

    A null or empty text is stored as just `end_id`. Rows with a null id are dropped, the rest are
    deduplicated by id (see `deduplicate_by_id`), and other columns are ignored. Empty input
    produces an empty store. Writes one file per shuffle partition.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    definition = spark.sparkContext.broadcast(load_tokenizer_definition(tokenizer))

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset = None, 0
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], SEGMENT_SLICE_BYTES):
                tokens = _get_encoder(definition.value, end_id)(
                    batch["text"][row_slice]
                )
                block = _pack_block(
                    batch["doc_id"][row_slice].to_numpy(), tokens, end_id
                )
                part = block["first_id"] if part is None else part
                yield pa.RecordBatch.from_pylist(
                    [{"part": part, "offset": offset, **block}]
                )
                offset += block["n_ids"]

    sorted_docs = (
        select_texts_by_unique_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    sorted_docs.mapInArrow(encode_blocks, BLOCKS_SCHEMA).write.options(
        **BLOCK_WRITE_OPTIONS
    ).parquet(f"{path}/blocks")

    part_sizes = (
        _read_blocks(spark, path).groupBy("part").agg(F.sum("n_ids").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_store(
    spark: SparkSession, path: str, first_id: int = -(2**63), last_id: int = 2**63 - 1
) -> DataFrame:
    """Read documents `first_id` through `last_id` as `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset, and `ids` holds little-endian uint32 values.
    Blocks outside the range are skipped. Within a block, Elias-Fano select finds the boundaries.
    """

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield _unpack_block(
                    batch.slice(row_idx, 1).to_pylist()[0], first_id, last_id
                )

    distribute_package(spark)
    # Small enough to broadcast: one row per file, so at most one per write task.
    parts = broadcast(spark.read.schema(PARTS_SCHEMA).parquet(f"{path}/parts"))
    overlaps_range = (col("last_id") >= first_id) & (col("first_id") <= last_id)
    blocks = _read_blocks(spark, path).where(overlaps_range).join(parts, "part")
    return blocks.mapInArrow(
        decode_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")


def _pack_block(doc_ids: np.ndarray, tokens: RaggedArray, end_id: int) -> dict:
    ids = np.insert(tokens.values, tokens.bounds[1:], end_id)
    return {
        "n_ids": len(ids),
        "first_id": int(doc_ids[0]),
        "last_id": int(doc_ids[-1]),
        "id_bytes": ids.itemsize,
        "doc_ids": EliasFano.encode(doc_ids - doc_ids[0]),
        "bounds": EliasFano.encode(tokens.bounds + np.arange(len(tokens) + 1)),
        "ids": ids.tobytes(),
    }


def _unpack_block(block: dict, first_id: int, last_id: int) -> pa.RecordBatch:
    doc_ids = EliasFano.open(block["doc_ids"])
    start = bisect_left(doc_ids, first_id - block["first_id"])
    end = max(bisect_right(doc_ids, last_id - block["first_id"]), start)
    bounds = EliasFano.open(block["bounds"]).select(start, end + 1).astype(np.int64)
    ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}")[bounds[0] : bounds[-1]]
    return pa.record_batch(
        {
            "doc_id": doc_ids.select(start, end).astype(np.int64) + block["first_id"],
            "start": bounds[:-1] + block["part_start"] + block["offset"],
            "n_tokens": np.diff(bounds),
            "ids": RaggedArray(ids.astype("<u4"), bounds - bounds[0])
            .to_binaries()
            .cast(pa.binary()),
        }
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, end_id: int) -> SegmentMapper:
    # Disable tokenizer parallelism because each Spark task gets one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    fits_uint16 = max(tokenizer.get_vocab_size() - 1, end_id) < 2**16
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    tokenizer.add_tokens([AddedToken(SEGMENT_SEPARATOR, normalized=False)])
    separator_id = tokenizer.token_to_id(SEGMENT_SEPARATOR)

    def encode(segments: list[str]) -> RaggedArray:
        id_buffer = [separator_id]
        for start in range(0, len(segments), SEGMENTS_PER_CALL):
            joined = SEGMENT_SEPARATOR.join(
                [*segments[start : start + SEGMENTS_PER_CALL], ""]
            )
            id_buffer += tokenizer.encode_batch_fast(
                [joined], add_special_tokens=False
            )[0].ids
        ids = np.array(id_buffer)
        return RaggedArray(ids, np.flatnonzero(ids == separator_id)).where(
            ids != separator_id
        )

    encoder = SegmentMapper(encode, np.dtype("<u2" if fits_uint16 else "<u4"))
    expected_ids = tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
    if encoder(pa.array([PROBE_TEXT]))[
        0
    ].tolist() != expected_ids or not are_unsplittable(added_tokens):
        raise ValueError("the tokenizer joins tokens across the ends of words")
    return encoder
