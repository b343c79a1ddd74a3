"""Unit payment behavior. Windows run on one row per unit and day or month, never raw payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    datediff,
    expr,
    lag,
    row_number,
    when,
)

from prorrata.accounts.paid import unit_months
from prorrata.functions.calendar import date_in_month, year_and_month
from prorrata.functions.money import total
from prorrata.functions.text import first_matching_label
from prorrata.sources.books import Books

MIN_STREAK_LENGTH = 2


def payment_rhythm(books: Books) -> DataFrame:
    """Summarize the intervals, in days, between each unit's distinct payment dates."""
    previous_date = lag("fecha").over(Window.partitionBy("id_uf").orderBy("fecha"))
    gap_stats = (
        books.money_in()
        .payments.select("id_uf", "fecha")
        .distinct()
        .withColumn("gap", datediff("fecha", previous_date))
        .groupBy("id_uf")
        .agg(
            count("*").alias("payment_days"),
            F.max("fecha").alias("last_payment"),
            F.min("gap").alias("min_gap"),
            F.max("gap").alias("max_gap"),
            avg("gap").cast("int").alias("mean_gap"),
            expr("int(percentile_disc(0.5) WITHIN GROUP (ORDER BY gap))").alias(
                "median_gap"
            ),
        )
    )
    return (
        books.units.select("id_uf")
        .join(gap_stats, "id_uf", "left")
        .fillna(0, "payment_days")
    )


def unpaid_streaks(books: Books) -> DataFrame:
    """Find runs of consecutive months in which a unit had an amount due and paid nothing."""
    unit_window = Window.partitionBy("id_uf")
    month = col("month")
    return (
        unit_months(books)
        .withColumn("is_latest", month == F.max(month).over(unit_window))
        .where((col("due") > 0) & (col("paid") <= 0))
        .withColumn("streak", month - row_number().over(unit_window.orderBy(month)))
        .groupBy("id_uf", "streak")
        .agg(
            date_in_month(F.min(month)).alias("first_month"),
            date_in_month(F.max(month)).alias("last_month"),
            count("*").cast("int").alias("months"),
            total("due").alias("amount"),
            bool_or("is_latest").alias("ongoing"),
        )
        .where(col("months") >= MIN_STREAK_LENGTH)
        .drop("streak")
    )


def state_transitions(books: Books) -> DataFrame:
    """Count month-over-month unit transitions between full, partial and no payment."""
    paid = col("paid")
    due = col("due")
    month = col("month")
    unit_window = Window.partitionBy("id_uf").orderBy(month)
    is_consecutive = lag(month).over(unit_window) == month - 1
    from_state_window = Window.partitionBy("anio", "mes", "from_state")
    return (
        unit_months(books)
        .where(due > 0)
        .withColumn(
            "to_state",
            first_matching_label({"NONE": paid <= 0, "PARTIAL": paid < due}, "FULL"),
        )
        .withColumn(
            "from_state", when(is_consecutive, lag("to_state").over(unit_window))
        )
        .dropna(subset="from_state")
        .groupBy(*year_and_month(), "from_state", "to_state")
        .agg(count("*").alias("units"), total(due).alias("due_total"))
        .withColumn("share", col("units") / F.sum("units").over(from_state_window))
    )
