"""Spark expressions that detect personal identifiers using regex patterns and validation rules."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from prorrata.llm.spans import let, match_spans


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, pos_from_end: Column) -> Column:
            digit = F.ascii(substring(digits, -pos_from_end, 1)) - ord("0")
            doubled = when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
            return acc + when(pos_from_end % 2 == 0, doubled).otherwise(digit)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(13, 19), checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


@dataclass(frozen=True)
class IdentifierRule:
    """Detection rule for one `kind` of identifier.

    `hint` is a prefilter: only texts that pass it are searched for `pattern`.
    """

    kind: str
    hint: Callable[[Column], Column]
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]

    def spans(self, text: Column) -> Column:
        def to_span(match: Column) -> Column:
            return struct(
                lit(self.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                lit(f"[{self.kind.upper()}]").alias("replacement"),
                xxhash64(lit(self.kind), self.canonical(match["value"])).alias(
                    "entity"
                ),
            )

        valid_matches = F.filter(
            match_spans(text, self.pattern), lambda m: self.is_valid(m["value"])
        )
        return when(self.hint(text), transform(valid_matches, to_span)).otherwise(
            array()
        )


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on very long words or numbers.
IDENTIFIER_RULES = (
    IdentifierRule(
        "email",
        lambda text: text.contains("@"),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    IdentifierRule(
        "ip",
        lambda text: text.rlike(r"\.[0-9]"),
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        lambda value: regexp_replace(value, r"\b0+\B", ""),
    ),
    IdentifierRule(
        "card",
        lambda text: octet_length(text) >= 13,
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        _extract_digits,
    ),
    IdentifierRule(
        "phone",
        lambda text: text.contains("+"),
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone_number,
        _extract_digits,
    ),
)


def find_identifier_spans(text: Column) -> Column:
    """Return the valid identifier spans in a non-null text, ordered by kind and start position.

    Each span has a `kind`, a `replacement` placeholder naming that kind, and an `entity` hash that
    is independent of the identifier's location and formatting. Spans of different kinds may overlap.
    """
    return concat(*(rule.spans(text) for rule in IDENTIFIER_RULES))
