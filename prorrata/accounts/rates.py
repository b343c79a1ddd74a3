"""Exchange rates, in pesos per dollar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from prorrata.functions.money import round_to_cents
from prorrata.operators.series import join_as_of
from prorrata.sources.books import Books


def get_daily_rates(books: Books) -> DataFrame:
    """Return the highest positive quote for each `rate_date` as `rate`."""
    quotes = books.table("cotizacion").where(col("valor") > 0)
    return quotes.groupBy(col("fecha").alias("rate_date")).agg(
        F.max("valor").alias("rate")
    )


def with_exchange_rate(df: DataFrame, books: Books, date_col: str) -> DataFrame:
    """Add `rate_date` and `rate` as of `date_col`; both are null before the first quote."""
    return join_as_of(df, date_col, get_daily_rates(books), "rate_date")


def to_dollars(amount_col: str, rate_col: str = "rate") -> Column:
    """Convert a stored amount to dollars, rounded to cents.

    The quotient has enough decimal scale to avoid double rounding.
    """
    return round_to_cents(col(amount_col) / col(rate_col))
