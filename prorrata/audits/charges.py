"""Audits for duplicate and missing charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lead, sequence, struct

from prorrata.accounts.billed import (
    BUILDING_MONTH,
    charge_category,
    category_amounts,
    get_statement_months,
)
from prorrata.functions.calendar import year_and_month
from prorrata.functions.money import round_to_cents, divide_to_cents
from prorrata.operators.joins import lookup_join
from prorrata.sources.books import Books


def duplicate_charges(books: Books) -> DataFrame:
    """Find duplicate charges within each consortium and month.

    Charges match on type, description, installment and amount. The lowest id is the original.
    """
    charge_key = struct(
        "id_tipo_gasto", charge_category(), "cuota_actual", "total_cuotas", "importe"
    )
    dedup_keys = [*BUILDING_MONTH, "entry"]
    charges = (
        books.charges.where(col("importe") != 0)
        .join(books.statements, "id_expensa")
        .withColumn("entry", charge_key)
    )
    duplicate_groups = (
        charges.groupBy(dedup_keys)
        .agg(F.min("id").alias("original_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return (
        lookup_join(charges, duplicate_groups, dedup_keys, "inner")
        .where(col("id") != col("original_id"))
        .select(
            "id", "original_id", "id_consorcio", "anio", "mes", "concepto", "importe"
        )
    )


def missing_charges(books: Books) -> DataFrame:
    """Find categories with no amount on a month's statement but with amounts before and after it.

    `expected` is linearly interpolated between the gap's endpoints, regardless of gap length.
    Gaps whose endpoint amounts sum to zero or less are skipped because no net cost was billed.
    """
    series_window = Window.partitionBy("id_consorcio", "category").orderBy("month")
    start_month = col("since")
    end_month = col("until")
    month = col("month")
    weighted_sum = col("amount") * (end_month - month) + col("next_amount") * (
        month - start_month
    )
    lead_cols = {
        "until": lead(month).over(series_window),
        "next_amount": lead("amount").over(series_window),
    }
    return (
        category_amounts(books)
        .withColumns({"since": month, **lead_cols})
        .where((end_month > start_month + 1) & (col("amount") + col("next_amount") > 0))
        .withColumn("month", explode(sequence(start_month + 1, end_month - 1)))
        .withColumn(
            "expected",
            divide_to_cents(round_to_cents(weighted_sum), end_month - start_month),
        )
        .join(get_statement_months(books), BUILDING_MONTH)
        .select("id_expensa", "category", "id_consorcio", *year_and_month(), "expected")
    )
