"""Data quality checks for input files before they are loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    explode,
    is_variant_null,
    lit,
    size,
    trim,
    when,
)

from prorrata.functions.money import strip_currency_formatting
from prorrata.functions.text import first_matching_label
from prorrata.imports.charge_records import (
    CONSORTIUM_KEY,
    ID_KEY,
    MONTH_KEY,
    json_amount,
)
from prorrata.sources import delimited, files
from prorrata.sources.books import Books
from prorrata.sources.json_arrays import read_records
from prorrata.sources.schemas import CATEGORIES

DELIMITED_KINDS = {
    "personas": (files.PEOPLE_FILES, delimited.PEOPLE_LAYOUT),
    "consorcios": (files.CONSORTIUM_FILES, delimited.CONSORTIUM_LAYOUT),
    "unidades": (files.UNIT_FILES, delimited.UNIT_LAYOUT),
    "vinculos": (files.HOLDER_FILES, delimited.HOLDER_LAYOUT),
    "pagos": (files.PAYMENT_FILES, delimited.PAYMENT_LAYOUT),
}


def summarize_line_errors(lines: DataFrame, layout: delimited.FileLayout) -> DataFrame:
    """Count empty, short, long and duplicate data lines per file and find the first malformed one."""
    distinct_lines = lines.groupBy(
        "archivo", "linea", layout.is_data.alias("is_data")
    ).agg(count("*").alias("copies"), F.min("nro_linea").alias("nro_linea"))
    field_count_diff = size(layout.fields) - len(layout.columns)
    error_conditions = {
        "empty_lines": trim("linea") == "",
        "short_lines": field_count_diff < 0,
        "long_lines": field_count_diff > 0,
    }
    is_data = col("is_data")
    error_type = col("fault")
    line_count = col("copies")
    return (
        distinct_lines.withColumn(
            "fault", when(is_data, first_matching_label(error_conditions))
        )
        .groupBy("archivo")
        .agg(
            F.sum(when(is_data, line_count).otherwise(0)).alias("data_lines"),
            *(
                F.sum(when(error_type == name, line_count).otherwise(0)).alias(name)
                for name in error_conditions
            ),
            F.min(when(error_type.isNotNull(), col("nro_linea"))).alias(
                "first_bad_line"
            ),
            F.sum(when(is_data, line_count - 1).otherwise(0)).alias("repeated_lines"),
        )
    )


def file_structure(books: Books) -> DataFrame:
    """Run `summarize_line_errors` on each `kind` of staged delimited file and union the results."""
    summaries = (
        summarize_line_errors(kind.read(books), layout).select(
            lit(name).alias("kind"), "*"
        )
        for name, (kind, layout) in DELIMITED_KINDS.items()
    )
    return reduce(DataFrame.union, summaries)


def amount_styles(monthly_files: DataFrame) -> DataFrame:
    """Profile the amount formats of each JSON key in the monthly records, including unknown keys."""
    key, value = col("json_key"), col("value")
    text = value.cast("string")
    format_conditions = {
        "MISSING": value.isNull() | is_variant_null(value),
        "UNREADABLE": col("amount").isNull(),
        "POINT": strip_currency_formatting(text).like("%.__"),
        "COMMA": strip_currency_formatting(text).like("%,__"),
    }
    return (
        read_records(monthly_files, "map<string, variant>")
        .select("id_archivo", explode("record").alias("json_key", "value"))
        .where(~key.isin(ID_KEY, CONSORTIUM_KEY, MONTH_KEY))
        .withColumn("amount", json_amount(value))
        .groupBy(
            key, first_matching_label(format_conditions, default="WHOLE").alias("style")
        )
        .agg(
            key.isin(*CATEGORIES).alias("known"),
            count("*").alias("occurrences"),
            countDistinct("id_archivo").alias("files"),
            F.sum("amount").alias("total"),
        )
    )
