"""Payment views. Payments have no foreign key to statements and are assigned to months by date.

Payments are pre-aggregated before the shuffle, which reduces a heavily skewed unit to one row per
day or month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from prorrata.accounts.billed import compute_unit_dues
from prorrata.functions.calendar import month_of
from prorrata.functions.money import round_to_cents, round_to_cents_or_zero
from prorrata.sources.books import Books


def aggregate_payments_by_unit(books: Books, **grain: Column) -> DataFrame:
    """Compute `payments`, `paid`, `first_paid` and `last_paid` by `id_uf` and any `grain` columns.

    `paid` is null if all payment amounts in the group are null.
    """
    group_keys = (column.alias(name) for name, column in grain.items())
    return books.payments.groupBy("id_uf", *group_keys).agg(
        count("*").alias("payments"),
        F.sum("importe").alias("paid"),
        F.min("fecha").alias("first_paid"),
        F.max("fecha").alias("last_paid"),
    )


def aggregate_unit_payments_with_consortium(books: Books, **grain: Column) -> DataFrame:
    """Return `aggregate_payments_by_unit` with `id_consorcio` added (null for unknown units)."""
    units = books.units.select("id_uf", "id_consorcio")
    return aggregate_payments_by_unit(books, **grain).join(units, "id_uf", "left")


def aggregate_payments_by_consortium(books: Books, **grain: Column) -> DataFrame:
    """Roll up `aggregate_payments_by_unit` to `id_consorcio` (null for unmatched payments).

    A consortium's units are spread across all partitions, so partial aggregation before the
    repartition would hold nearly every row in memory and barely reduce the row count.
    """
    return (
        aggregate_unit_payments_with_consortium(books, **grain)
        .repartition("id_consorcio", *grain)
        .groupBy("id_consorcio", *grain)
        .agg(
            F.sum("payments").alias("payments"),
            round_to_cents(F.sum("paid")).alias("paid"),
            F.min("first_paid").alias("first_paid"),
            F.max("last_paid").alias("last_paid"),
        )
    )


def monthly_collections(books: Books) -> DataFrame:
    """Aggregate payments by consortium and month, excluding null dates and unknown units."""
    collections = aggregate_payments_by_consortium(books, month=month_of("fecha"))
    return collections.where(col("id_consorcio").isNotNull() & col("month").isNotNull())


def unit_months(books: Books) -> DataFrame:
    """Left join `compute_unit_dues` to payment totals on unit and month; `paid` defaults to 0."""
    monthly_payments = aggregate_payments_by_unit(books, month=month_of("fecha"))
    joined = compute_unit_dues(books).join(monthly_payments, ["id_uf", "month"], "left")
    return joined.withColumn("paid", round_to_cents_or_zero("paid"))


def with_balance(units: DataFrame, books: Books) -> DataFrame:
    """Add each unit's `balance` (total dues minus total payments) and `last_paid` date."""
    dues = compute_unit_dues(books).groupBy("id_uf").agg(F.sum("due").alias("due"))
    balance = round_to_cents(
        round_to_cents_or_zero("due") - round_to_cents_or_zero("paid")
    ).alias("balance")
    accounts = units.join(dues, "id_uf", "left").join(
        aggregate_payments_by_unit(books), "id_uf", "left"
    )
    return accounts.select(*units.columns, balance, "last_paid")
