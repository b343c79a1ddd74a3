"""Helpers shared by both JSON charge imports. Each record references a building and a month."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, schema_of_variant, when
from pyspark.sql.types import VariantType

from prorrata.functions.calendar import month_index, month_number
from prorrata.functions.money import parse_typed_amount
from prorrata.functions.text import first_matching_label, name_key
from prorrata.imports.references import with_consortium
from prorrata.sources.books import Books
from prorrata.sources.json_arrays import build_string_schema, with_record

# JSON keys common to all records, in addition to their amounts.
ID_KEY = "_id"
CONSORTIUM_KEY = "Nombre del consorcio"
MONTH_KEY = "Mes"

RECORD_ORDER = ("id_archivo", "record_no")


def parse_charge_records(
    elements: DataFrame,
    year: int,
    amount_keys: Iterable[str],
    text_keys: Iterable[str] = (),
) -> DataFrame:
    """Parse each `record` and add its building's `name_key` and its `month`.

    `year` is required because the files do not include it.
    """
    record = col("record")
    schema = build_string_schema([CONSORTIUM_KEY, MONTH_KEY, *text_keys])
    for key in amount_keys:
        schema.add(key, VariantType())
    return with_record(elements, schema).withColumns(
        {
            "name_key": name_key(record[CONSORTIUM_KEY]),
            "month": month_index(lit(year), month_number(record[MONTH_KEY])),
        }
    )


def json_amount(value: Column) -> Column:
    """Parse an amount from a JSON string.

    JSON numbers yield null: they lose the original formatting needed to interpret the amount.
    """
    return when(
        schema_of_variant(value) == "STRING", parse_typed_amount(value.cast("string"))
    )


def resolve_record_consortia(records: DataFrame, books: Books) -> DataFrame:
    """Add `id_consorcio`, and a `reason` for a corrupt file, unmatched building or invalid month."""
    rejection_rules = {
        "BROKEN_FILE": col("record_no").isNull(),
        "NO_CONSORTIUM": col("id_consorcio").isNull(),
        "BAD_MONTH": col("month").isNull(),
    }
    return with_consortium(records, books, "name_key").withColumn(
        "reason", first_matching_label(rejection_rules)
    )


def get_quarantined_records(records: DataFrame) -> DataFrame:
    """Return the source position, raw JSON and `reason` of each rejected record."""
    return records.where(col("reason").isNotNull()).select(
        *RECORD_ORDER, "json", "reason"
    )
