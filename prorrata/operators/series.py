"""Operators for daily and monthly time series, whose size is bounded by their date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    least,
    sequence,
    unix_date,
    when,
)

from prorrata.functions.calendar import MONTH_NAMES
from prorrata.functions.money import total


def pivot_months(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    first_month: int = 1,
    last_month: int = 12,
) -> DataFrame:
    """Pivot on `mes`, summing `amount_col` into one Spanish-named column per month in the range."""
    if not 1 <= first_month <= last_month <= 12:
        raise ValueError(
            f"months {first_month} to {last_month} are not a range within a year"
        )
    return df.groupBy(*keys).agg(
        *(
            total(amount_col, col("mes") == month).alias(MONTH_NAMES["es"][month - 1])
            for month in range(first_month, last_month + 1)
        )
    )


def split_at(
    df: DataFrame, column: str, boundaries: Sequence[object]
) -> list[DataFrame]:
    """Split `df` on `column` at n ascending boundaries into n + 1 ranges, lower bound inclusive."""
    splits = []
    for boundary in boundaries:
        splits.append(df.where(col(column) < boundary))
        df = df.where(col(column) >= boundary)
    return [*splits, df]


def join_as_of(
    df: DataFrame, date_col: str, series: DataFrame, series_date_col: str
) -> DataFrame:
    """Join each row to the latest entry of a daily series on or before the row's date.

    The series must have at most one entry per date. Even after forward-filling between its first
    and last entry it has only one row per day, so it is broadcast to avoid shuffling `df`.
    """
    next_date = lead(series_date_col).over(Window.orderBy(series_date_col))
    daily = (
        series.withColumn("_until", coalesce(date_sub(next_date, 1), series_date_col))
        .withColumn(
            "_day", explode(sequence(unix_date(series_date_col), unix_date("_until")))
        )
        .drop("_until")
    )
    max_date = series.agg(F.max(series_date_col)).scalar()
    join_key = when(col(date_col).isNotNull(), unix_date(least(date_col, max_date)))
    return (
        df.withColumn("_day", join_key)
        .join(broadcast(daily), "_day", "left")
        .drop("_day")
    )
