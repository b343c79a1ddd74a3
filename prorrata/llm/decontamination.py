"""Detect documents that contain benchmark items.

The items are indexed in blocks of bounded size (see `containment_index`). Each block is broadcast
and searched in one pass over the corpus, so no corpus text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from prorrata.llm.containment_index import ContainmentIndex
from prorrata.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    text_or_empty,
    anti_join_ids,
)
from prorrata.llm.tasks import ROW_BYTES, map_slices
from prorrata.sources.scratch import keeps_only_result, materialize

HIT_DTYPE = np.dtype(
    [("doc", np.int64), ("item", np.int64), ("containment", np.float64)]
)
BLOCK_BYTES = 12_000_000


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `containment` for pairs with containment >= `threshold`.

    Containment is the fraction of an item's distinct `width`-word shingles that occur anywhere in
    the document, ignoring case and punctuation. An item with fewer words must occur in full.

    Texts that are null or have no words never match. Items are deduplicated on `item_id`, which may
    be null, and `text`. Documents with a null id are dropped, rows that share an id count as one
    document (see `deduplicate_by_id`), and other columns are ignored. The result is empty if either
    input is empty. About `block_bytes` of items are searched at a time, using an index of up to ten
    times that size.
    """
    return _search_all_blocks(
        deduplicate_by_id(docs), items, width, threshold, block_bytes
    )


def summarize_contamination(
    docs: DataFrame, items: DataFrame, **options: float
) -> DataFrame:
    """Return `contaminated`, `n_items`, and the top `containment` and its `item_id` per document.

    Aggregates `find_contained_items`, with the same rules and options. Ties are broken by the
    greatest `item_id`. A clean document has containment 0 and a null `item_id`.
    """
    matches_df = find_contained_items(docs, items, **options)
    summary_df = matches_df.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.max(struct("containment", "item_id")).alias("best"),
    )
    ids_df = docs.select(col("doc_id").cast("bigint")).dropna().distinct()
    return ids_df.join(summary_df, "doc_id", "left").select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("best.containment", lit(0.0)).alias("containment"),
        "best.item_id",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the documents matched by `find_contained_items`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return anti_join_ids(
        docs, _search_all_blocks(docs, items, width, threshold, BLOCK_BYTES)
    )


@keeps_only_result
def _search_all_blocks(
    docs: DataFrame, items: DataFrame, width: int, threshold: float, block_bytes: int
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive and threshold in (0, 1]")
    docs, items = (
        select_id_and_text(docs),
        items.select("item_id", text_or_empty()).distinct(),
    )
    schema = (
        f"doc_id bigint, item_id {dict(items.dtypes)['item_id']}, containment double"
    )
    blocks = _iter_item_blocks(items, block_bytes)
    return reduce(
        DataFrame.union,
        [_search_block(docs, x, width, threshold, schema) for x in blocks],
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Compute the items' total size, then collect them block by block. Yields at least one block."""
    items = materialize(items)
    total_bytes = items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    num_blocks = -(-total_bytes // block_bytes)
    for block in range(num_blocks):
        yield items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()


def _search_block(
    docs: DataFrame, block: pa.Table, width: int, threshold: float, schema: str
) -> DataFrame:
    index = ContainmentIndex.build(block["text"].combine_chunks(), width, threshold)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (index, block["item_id"].combine_chunks())
    )

    def search_slice(doc_ids: pa.Array, texts: pa.Array) -> dict:
        containment_index, item_ids = broadcast_index.value
        hits = np.fromiter(containment_index.search(texts), HIT_DTYPE)
        return {
            "doc_id": doc_ids.take(hits["doc"]),
            "item_id": item_ids.take(hits["item"]),
            "containment": hits["containment"],
        }

    try:
        return materialize(map_slices(docs, search_slice, schema))
    finally:
        broadcast_index.destroy()
