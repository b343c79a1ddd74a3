"""Report of a year's top months by expenses and by income."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit

from prorrata.accounts.billed import (
    BUILDING_MONTH,
    get_billed_months,
    get_statement_months,
)
from prorrata.accounts.paid import monthly_collections
from prorrata.functions.calendar import month_name, month_of_year, year_and_month
from prorrata.functions.money import round_to_cents
from prorrata.operators.ranking import top_k
from prorrata.sources.books import Books

# The two ranking types, and the rankings included in each mode.
EXPENSES = "MAYORES_GASTOS"
INCOME = "MAYORES_INGRESOS"
MODES = {"GASTOS": [EXPENSES], "INGRESOS": [INCOME], "AMBOS": [EXPENSES, INCOME]}

NUM_TOP_MONTHS = 5


def top_months(
    books: Books, year: int, mode: str = "AMBOS", language: str = "es"
) -> DataFrame:
    """Return the top five months of each ranking in `mode`, or no rows for an unknown mode."""
    monthly_totals = (
        _compute_monthly_metrics(books.of_period(year))
        .where(col("tipo").isin(MODES.get(mode, [])))
        .groupBy("tipo", "month")
        .agg(
            round_to_cents(F.sum("total")).alias("total"),
            F.sum("cantidad").alias("cantidad"),
        )
    )
    month_label = month_name(month_of_year(), language).alias("mes_nombre")
    return (
        _select_top_months(monthly_totals, ["tipo"])
        .select("tipo", "puesto", *year_and_month(), month_label, "total", "cantidad")
        .orderBy("tipo", "puesto")
    )


def top_months_by_consortium(books: Books, year: int) -> DataFrame:
    """Return the top expense and income months for each building."""
    return _select_top_months(
        _compute_monthly_metrics(books.of_period(year)), ["id_consorcio", "tipo"]
    ).select(
        "id_consorcio",
        "tipo",
        "puesto",
        month_of_year().alias("mes"),
        "total",
        "cantidad",
    )


def _compute_monthly_metrics(books: Books) -> DataFrame:
    """Compute totals and counts per building, month and ranking type.

    Income counts each payment once per statement in its month.
    """

    def select_metrics(
        df: DataFrame, ranking_type: str, amount: Column, count: Column
    ) -> DataFrame:
        metrics = {
            "tipo": lit(ranking_type),
            "total": round_to_cents(amount),
            "cantidad": count,
        }
        return df.withColumns(metrics).select(*BUILDING_MONTH, *metrics)

    expenses = get_billed_months(books).where(col("charges") > 0)
    income = monthly_collections(books).join(
        get_statement_months(books), BUILDING_MONTH
    )
    statement_count = col("statements")
    return select_metrics(expenses, EXPENSES, col("charged"), col("charges")).union(
        select_metrics(
            income,
            INCOME,
            col("paid") * statement_count,
            col("payments") * statement_count,
        )
    )


def _select_top_months(monthly_totals: DataFrame, partition_by: list[str]) -> DataFrame:
    return top_k(
        monthly_totals,
        NUM_TOP_MONTHS,
        [desc_nulls_last("total"), "month"],
        partition_by,
    )
