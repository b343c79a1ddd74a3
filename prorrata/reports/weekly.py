"""Report of payments collected per calendar week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from prorrata.accounts.billed import BUILDING_MONTH, get_billed_months
from prorrata.accounts.paid import aggregate_payments_by_consortium
from prorrata.functions.calendar import (
    calendar_week,
    date_to_month_index,
    month_of,
    year_of,
)
from prorrata.functions.money import round_to_cents, divide_to_cents, total
from prorrata.sources.books import Books
from prorrata.sources.schemas import EXTRAORDINARY, ORDINARY


def weekly_cash_flow(
    books: Books,
    first_day: date,
    last_day: date,
    consortium: int | None = None,
    expense_type: int | None = None,
) -> DataFrame:
    """Return weekly ordinary and extraordinary collections, with their mean and running total.

    A week's first and last dates come from all its payments. The `consortium` and `expense_type`
    filters apply only to the sums, and weeks with no matching rows are dropped.
    """
    books = (
        books.since(date_to_month_index(first_day))
        .through(date_to_month_index(last_day))
        .where(pago=col("fecha").between(first_day, last_day))
    )
    week_columns = {"month": month_of("fecha"), "semana": calendar_week("fecha")}
    consortium_books = books.of_consortium(consortium)
    collected = aggregate_payments_by_consortium(consortium_books, **week_columns)
    billed = get_billed_months(consortium_books)
    if consortium is not None:
        week_bounds = (
            books.payments.withColumns(week_columns)
            .groupBy(*week_columns)
            .agg(F.min("fecha").alias("first_paid"), F.max("fecha").alias("last_paid"))
        )
        collected = collected.unionByName(week_bounds, allowMissingColumns=True)

    def get_charge_count(count_column: str, charge_type: int) -> Column:
        return col(count_column) if expense_type in (None, charge_type) else lit(0)

    ordinary_count = get_charge_count("ordinary_charges", ORDINARY)
    extraordinary_count = get_charge_count("extraordinary_charges", EXTRAORDINARY)
    matches_filters = (
        lit(True) if consortium is None else col("id_consorcio") == consortium
    )
    if expense_type is not None:
        matches_filters &= ordinary_count + extraordinary_count > 0

    weekly_totals = (
        collected.join(billed, BUILDING_MONTH, "left")
        .groupBy(year_of().alias("anio"), "semana")
        .agg(
            F.min("first_paid").alias("fecha_inicio_semana"),
            F.max("last_paid").alias("fecha_fin_semana"),
            total(col("paid") * ordinary_count, matches_filters).alias(
                "recaudacion_ordinaria"
            ),
            total(col("paid") * extraordinary_count, matches_filters).alias(
                "recaudacion_extraordinaria"
            ),
            bool_or(matches_filters).alias("chosen"),
        )
    )
    return _with_period_metrics(weekly_totals.where("chosen").drop("chosen"))


def _with_period_metrics(weekly_totals: DataFrame) -> DataFrame:
    # Unpartitioned windows are safe here: there is one row per week regardless of payment volume.
    running_window = Window.orderBy("anio", "semana").rowsBetween(
        Window.unboundedPreceding, 0
    )
    period_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_collected = round_to_cents(
        col("recaudacion_ordinaria") + col("recaudacion_extraordinaria")
    )
    mean = divide_to_cents(
        F.sum(total_collected).over(period_window), count("*").over(period_window)
    )
    return weekly_totals.select(
        "*",
        total_collected.alias("recaudacion_total"),
        mean.alias("promedio_periodo"),
        round_to_cents(F.sum(total_collected).over(running_window)).alias(
            "acumulado_progresivo"
        ),
    ).orderBy("anio", "semana")
