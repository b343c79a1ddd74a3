"""Suggest matches for references that the imports cannot resolve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    lit,
    substring,
    when,
    zeroifnull,
)

from prorrata.accounts.billed import compute_unit_dues
from prorrata.accounts.paid import aggregate_payments_by_unit
from prorrata.functions.calendar import month_of
from prorrata.functions.text import BANK_KEY_LENGTH, matches_fully, name_key
from prorrata.imports.references import get_bank_accounts, index_consortia_by_name
from prorrata.operators.fuzzy import fuzzy_join
from prorrata.operators.joins import lookup_join
from prorrata.operators.ranking import top_k
from prorrata.sources.books import Books
from prorrata.sources.delimited import HOLDER_LAYOUT, UNIT_LAYOUT
from prorrata.sources.scratch import materialize

# Spreadsheets keep this many significant digits and replace the rest with zeros.
SPREADSHEET_DIGITS = 15


def suggest_buildings_for_unknown_names(
    holder_lines: DataFrame, unit_lines: DataFrame, books: Books
) -> DataFrame:
    """Suggest the closest existing building for each unmatched building name in the input files."""
    buildings = (
        index_consortia_by_name(books)
        .withColumnRenamed("name_key", "stored_key")
        .dropna()
    )
    name = name_key("consorcio").alias("name_key")
    input_names = (
        HOLDER_LAYOUT.parse(holder_lines)
        .select(name)
        .union(UNIT_LAYOUT.parse(unit_lines).select(name))
    )
    unmatched_names = materialize(
        input_names.groupBy("name_key")
        .agg(count("name_key").alias("line_count"))
        .where(col("line_count") > 0)
        .join(buildings, col("name_key") == col("stored_key"), "left_anti")
    )
    matches_by_distance = (
        fuzzy_join(unmatched_names.select("name_key"), buildings.select("stored_key"))
        .join(buildings, "stored_key")
        .groupBy("name_key", "distance")
        .agg(
            F.min("id_consorcio").alias("suggested_id"), F.sum("matches").alias("tied")
        )
    )
    best_matches = top_k(matches_by_distance, 1, ["distance"], per=["name_key"])
    return unmatched_names.join(best_matches, "name_key", "left").select(
        "name_key",
        "line_count",
        "suggested_id",
        "distance",
        zeroifnull("tied").alias("tied"),
    )


def suggest_people_for_rounded_keys(holder_lines: DataFrame, books: Books) -> DataFrame:
    """Return lines whose bank key lost precision, suggesting a person when exactly one matches."""
    zeros = "0" * (BANK_KEY_LENGTH - SPREADSHEET_DIGITS)
    rounded_key = concat(substring("bank_key", 1, SPREADSHEET_DIGITS), lit(zeros))
    owners = (
        get_bank_accounts(books)
        .groupBy(rounded_key.alias("rounded_key"))
        .agg(
            count("*").alias("candidates"),
            F.min("dni").alias("dni"),
            F.min("bank_key").alias("full_key"),
            bool_or(col("bank_key") == rounded_key).alias("is_real_key"),
        )
    )
    rounded_key_lines = (
        HOLDER_LAYOUT.parse(holder_lines)
        .where(matches_fully("bank_key", f"[0-9]{{{SPREADSHEET_DIGITS}}}{zeros}"))
        .select("id_linea", col("bank_key").alias("rounded_key"))
    )
    is_unique_match = col("candidates") == 1
    return (
        lookup_join(rounded_key_lines, owners, "rounded_key")
        .where(~col("is_real_key").eqNullSafe(True))
        .select(
            "id_linea",
            "rounded_key",
            zeroifnull("candidates").alias("candidates"),
            *(
                when(is_unique_match, col(name)).alias(name)
                for name in ("dni", "full_key")
            ),
        )
    )


def suggest_units_for_unassigned_payments(books: Books) -> DataFrame:
    """Return unassigned payments, suggesting a unit when one uniquely matches an unpaid due.

    Both sides are pre-aggregated by month and amount so common amounts do not cause join fan-out.
    """
    books = books.money_in()
    join_keys = ["month", "importe"]
    payments = books.payments.withColumn("month", month_of("fecha"))
    unassigned = materialize(
        payments.join(books.units, "id_uf", "left_anti").select("id", *join_keys)
    )
    unpaid_dues = (
        compute_unit_dues(books)
        .join(
            aggregate_payments_by_unit(books, month=month_of("fecha")),
            ["id_uf", "month"],
            "left_anti",
        )
        .groupBy("month", col("due").alias("importe"))
        .agg(count("*").alias("candidates"), F.min("id_uf").alias("id_uf"))
    )
    conflict_counts = unassigned.groupBy(*join_keys).agg(
        (count("*") - 1).alias("rivals")
    )
    is_unique_match = (col("candidates") == 1) & (col("rivals") == 0)
    return lookup_join(
        unassigned, conflict_counts.join(unpaid_dues, join_keys, "left"), join_keys
    ).select(
        "id",
        zeroifnull("candidates").alias("candidates"),
        "rivals",
        when(is_unique_match, col("id_uf")).alias("suggested_uf"),
    )
