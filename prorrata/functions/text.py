"""Cleaning and validation of string columns. Trimming removes plain spaces only."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    explode,
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    substring,
    trim,
    when,
)

from prorrata.functions import ColumnOrName, as_column

BANK_KEY_LENGTH = 22


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the string, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def name_key(text: ColumnOrName) -> Column:
    """Normalize a name into a join key: trimmed, lowercased, accents preserved, null if blank."""
    return lower(trim_to_null(text))


def to_int(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, returning null if invalid."""
    trimmed = trim(text)
    return when(matches_fully(trimmed, "[+-]?[0-9]+"), trimmed.try_cast("int"))


def to_natural(text: ColumnOrName, max_digits: int = 9) -> Column:
    """Parse 1 to `max_digits` ASCII digits as an int (bigint if `max_digits` > 9); null if invalid."""
    trimmed = trim(text)
    number = trimmed.try_cast("int" if max_digits <= 9 else "bigint")
    return when(matches_fully(trimmed, f"[0-9]{{1,{max_digits}}}"), number)


def is_email(text: ColumnOrName) -> Column:
    """Return whether the string has the format x@y.z. The pattern never backtracks."""
    return matches_fully(text, r"(?s).[^@]*+@.[^.]*+\..+")


def clean_email(text: ColumnOrName) -> Column:
    """Lowercase the email address and remove all spaces."""
    return lower(replace(text, lit(" ")))


def clean_bank_key(text: ColumnOrName) -> Column:
    """Trim the bank key and truncate it to `BANK_KEY_LENGTH` characters."""
    return substring(trim(text), 1, BANK_KEY_LENGTH)


def normalize_name(text: ColumnOrName) -> Column:
    """Collapse whitespace, trim, and capitalize each word."""
    return initcap(lower(trim(regexp_replace(text, r"\s+", " "))))


def concat_with_space(
    first: ColumnOrName, second: ColumnOrName, null_as_empty: bool = False
) -> Column:
    """Concatenate two strings with a space. Nulls propagate unless `null_as_empty` is set."""
    if null_as_empty:
        first = coalesce(first, lit(""))
        second = coalesce(second, lit(""))
    return concat(first, lit(" "), second)


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or `default` if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in rules.items()), lit(default)
    )


def explode_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Emit one row per matching rule, so that all rules are evaluated in a single pass."""
    labels = array(*(when(condition, label) for label, condition in rules.items()))
    return explode(array_compact(labels))
