"""Credit and debit notes for already billed months corrected by new charge files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from prorrata.accounts.billed import BUILDING_MONTH, get_billed_months
from prorrata.functions.calendar import year_and_month
from prorrata.functions.money import round_to_cents, unit_due
from prorrata.imports.charge_records import resolve_record_consortia
from prorrata.imports.monthly_charges import (
    read_monthly_records,
    record_total,
    winning_records,
)
from prorrata.sources.books import Books


def rebilling_adjustments(files: DataFrame, books: Books, year: int) -> DataFrame:
    """Return an adjustment for each unit and month whose due would change on loading the files."""
    latest_records = winning_records(
        resolve_record_consortia(read_monthly_records(files, year), books)
    )
    corrections = latest_records.join(
        get_billed_months(books.of_period(year)), BUILDING_MONTH
    )
    return (
        corrections.withColumn("recharged", col("extraordinary") + record_total())
        .join(books.units, "id_consorcio")
        .select(
            "id_uf",
            *year_and_month(),
            "dni_persona",
            unit_due("charged").alias("old_due"),
            unit_due("recharged").alias("new_due"),
        )
        .withColumn("adjustment", round_to_cents(col("new_due") - col("old_due")))
        .where(col("adjustment") != 0)
    )
