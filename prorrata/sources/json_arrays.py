"""Parse JSON files holding one array of records each, from `id_archivo` and `contenido` rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode_outer,
    size,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from prorrata.operators.layout import with_columns_once

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_string_schema(keys: Iterable[str]) -> StructType:
    """Build a schema with one string field per key."""
    return StructType([StructField(key, StringType()) for key in keys])


def read_records(files: DataFrame, schema: DataType | str) -> DataFrame:
    """Return the output of `read_elements` with a parsed `record` column."""
    return with_record(read_elements(files), schema)


def with_record(elements: DataFrame, schema: DataType | str) -> DataFrame:
    """Parse each `json` value separately, so a malformed element does not affect the others."""
    return with_columns_once(
        elements, record=from_json("json", schema, STRICT_JSON_OPTIONS)
    )


def read_elements(files: DataFrame) -> DataFrame:
    """Explode each file's array into rows of `id_archivo`, 1-based `record_no` and `json`.

    A file that is not exactly one valid array produces a single row with a null `record_no`.
    """
    # The parser stops after the first complete value. Wrap the content in an outer array so that
    # it also detects trailing text after the file's closing bracket.
    wrapped_json = concat(lit("["), "contenido", lit(",[]]"))
    parsed = files.select(
        "id_archivo",
        from_json(wrapped_json, "array<array<string>>", STRICT_JSON_OPTIONS).alias(
            "outer"
        ),
    )
    elements = when(size("outer") == 2, get("outer", 0))
    return (
        parsed.select(
            "id_archivo",
            elements.isNull().alias("broken"),
            posexplode_outer(elements).alias("position", "json"),
        )
        .where(col("broken") | col("position").isNotNull())
        .select("id_archivo", (col("position") + 1).alias("record_no"), "json")
    )
