"""Compute and query token counts for every prefix of every text.

`with_prefix_counts` tokenizes once (see `prefix_bpe`) and adds an array column that can be stored
like any other. The remaining functions are Spark expressions over it and need no tokenizer.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    least,
    left,
    lit,
    pmod,
    reverse,
    size,
    transform,
    when,
)

from prorrata.llm.prefix_bpe import PrefixCounter
from prorrata.llm.segments import SEGMENT_SLICE_BYTES, load_tokenizer_definition
from prorrata.llm.tasks import map_text_column

TABLE = "prefix_tokens"


def with_prefix_counts(
    docs: DataFrame, tokenizer_path: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Add `prefix_tokens`, whose k-th element is the token count of the text's first k characters.

    Each count matches the `tokenizers` library's output for that prefix alone, with no tokens
    added; a special token in the text counts as one. Counts depend only on the text, so ids may be
    null or duplicated. Null or empty text produces an empty array. An existing `prefix_tokens`
    column is replaced, and empty input produces empty output.
    """
    definition = load_tokenizer_definition(tokenizer_path)
    # Fail fast on the driver if the tokenizer is unsupported.
    _get_prefix_counter(definition)
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def count_prefix_tokens(texts: pa.Array) -> pa.Array:
        return (
            _get_prefix_counter(broadcast_definition.value)
            .tables(texts)
            .to_lists(np.int32)
        )

    counts = map_text_column(
        docs.sparkSession, count_prefix_tokens, "array<int>", SEGMENT_SLICE_BYTES
    )
    return docs.withColumn(TABLE, counts)


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return tokens_in_prefix(size(TABLE))


def tokens_in_prefix(characters: Column | int) -> Column:
    """Return the token count of the prefix of length `characters`."""
    index = least(lit(characters), size(TABLE)).cast("int") - 1
    return coalesce(get(TABLE, index), lit(0)).cast("bigint")


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most `budget` tokens.

    Counts are not monotonic: adding a character can lower the count. This therefore finds the last
    prefix within the budget instead of stopping at the first one that exceeds it.
    """
    reverse_pos = array_position(
        reverse(transform(TABLE, lambda count: count <= budget)), True
    )
    # Position 0 means that no prefix fits, which the modulo maps to length 0.
    length = pmod(-reverse_pos, size(TABLE) + 1)
    return when(total_tokens() <= budget, size(TABLE)).otherwise(length).cast("int")


def truncated_text(budget: Column | int) -> Column:
    """Return the longest prefix of `text` with at most `budget` tokens."""
    return left("text", longest_prefix_within(budget))


@lru_cache(maxsize=1)
def _get_prefix_counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)
