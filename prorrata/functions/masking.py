"""Hashing and masking of sensitive values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, left, lit, repeat, right, sha2, when

from prorrata.functions import ColumnOrName, as_column

MASK_CHAR = "X"
FULL_MASK_MAX_LENGTH = 3


def salted_hash(value: ColumnOrName, salt: str) -> Column:
    """Return the SHA-256 hex digest of the salt plus the value as a string, preserving nulls."""
    return sha2(concat(lit(salt), as_column(value).cast("string")), 256)


def mask(value: ColumnOrName, keep_first: int = 0, keep_last: int = 0) -> Column:
    """Mask all but the first `keep_first` and last `keep_last` characters, preserving length.

    Values no longer than `FULL_MASK_MAX_LENGTH` or `keep_first + keep_last` are fully masked.
    """
    text = as_column(value).cast("string")
    length = F.length(text)
    visible_length = keep_first + keep_last
    partial_mask = concat(
        left(text, lit(keep_first)),
        repeat(lit(MASK_CHAR), length - visible_length),
        right(text, lit(keep_last)),
    )
    full_mask = repeat(lit(MASK_CHAR), length)
    return when(
        length > max(FULL_MASK_MAX_LENGTH, visible_length), partial_mask
    ).otherwise(full_mask)
