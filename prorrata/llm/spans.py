"""Find and replace text spans with Spark expressions in near-linear time.

A span is a struct with zero-based code point offsets `start` (inclusive) and `end` (exclusive).
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda references it per element."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative ints in log2(n) passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        powers = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(powers, array, scan_step)

    return let(values, scan)


def match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans, with matched text in `value`."""

    def make_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = zip_with(matches, prefix_scan(lengths, operator.add), make_span)
        return when(size(matches) > 0, spans).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text with `replacement(span, length)`.

    Overlapping text is assigned to the span that starts first, and `length` is a span's remaining
    length. Spans with no remaining length are skipped.
    """

    def rewrite(sorted_spans: Column, max_ends: Column, utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            part = substring(
                utf32_text, 4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            return decode(concat(lit(BYTE_ORDER_MARK), part), "UTF-32")

        def render_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            length = span["end"] - greatest(span["start"], prev_end)
            return when(
                length > 0,
                concat(slice_text(prev_end, span["start"]), replacement(span, length)),
            )

        tail = slice_text(element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(sorted_spans, render_span), ""), tail)

    def replace_sorted(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so the cost of a slice depends on its length, not its offset.
        utf32_text = encode(text, "UTF-32")
        running_max = prefix_scan(sorted_spans["end"], greatest)
        return let(
            running_max,
            lambda max_ends: let(utf32_text, partial(rewrite, sorted_spans, max_ends)),
        )

    def add_sort_key(span: Column) -> Column:
        longest_first = (-span["end"]).alias("back")
        return struct(span["start"].alias("start"), longest_first, span.alias("span"))

    spans_by_start = sort_array(transform(spans, add_sort_key))["span"]
    return when(size(spans) > 0, let(spans_by_start, replace_sorted)).otherwise(text)
