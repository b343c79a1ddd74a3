"""Forecast ordinary charges as each building's baseline level times its category's price index.

The index is fitted on all buildings and all prior months. Future months use the typical growth for
that calendar month, adjusted by the year-over-year change in growth, which captures seasonality and
inflation. All estimates are medians, so the index ignores spikes in a few buildings but fully
reflects a jump in most of them.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    lag,
    lit,
    max_by,
    median,
    percentile,
    sequence,
    zeroifnull,
)

from prorrata.accounts.billed import category_amounts
from prorrata.functions.calendar import month_of_year
from prorrata.sources.books import Books
from prorrata.sources.scratch import materialize
from prorrata.sources.store import Store

log = logging.getLogger(__name__)

SERIES_KEYS = ["id_consorcio", "category"]
HORIZON_MONTHS = 3
# Weights for a building's level halve every HALF_LIFE months, from NEWEST_WEIGHT down to 1.
HALF_LIFE, NEWEST_WEIGHT = 6, 1_000


def fit_price_paths(amounts: DataFrame, start_month: int) -> DataFrame:
    """Fit a monthly `price` index per category on data before `start_month` and extrapolate it."""
    month = col("month")
    amount = col("amount")
    log_growth = col("step")
    prev_amount = F.max(amount).over(
        Window.partitionBy(*SERIES_KEYS).orderBy(month).rangeBetween(-1, -1)
    )
    history = amounts.where(month < start_month)
    observed_growth = (
        history.where(amount > 0)
        # Round to 4 decimals to reduce cardinality, which bounds the median's memory use.
        .withColumn("step", F.round(F.log(amount) - F.log(prev_amount), 4))
        .groupBy("category", month)
        .agg(median(log_growth).alias("step"))
    )
    months = explode(sequence("start", lit(start_month + HORIZON_MONTHS - 1))).alias(
        "month"
    )
    month_spine = (
        history.groupBy("category")
        .agg(F.min(month).alias("start"))
        .select("category", months)
    )

    def category_median(value: Column, *partition_cols: Column) -> Column:
        return median(value).over(Window.partitionBy("category", *partition_cols))

    category_window = Window.partitionBy("category").orderBy(month)
    seasonal_growth = category_median(log_growth, month_of_year()) + zeroifnull(
        category_median(log_growth - col("last_year"))
    )
    return (
        month_spine.join(observed_growth, ["category", "month"], "left")
        .withColumn("last_year", lag(log_growth, 12).over(category_window))
        .withColumn(
            "step",
            coalesce(
                log_growth, seasonal_growth, category_median(log_growth), lit(0.0)
            ),
        )
        .select(
            "category",
            month,
            exp(F.sum(log_growth).over(category_window)).alias("price"),
        )
    )


def forecast(amounts: DataFrame, price_paths: DataFrame, start_month: int) -> DataFrame:
    """Forecast every series that was billed in the quarter before `start_month`.

    A series' level is the recency-weighted median of its amounts at constant prices, which is
    robust to spikes and skipped bills.
    """
    month = col("month")
    weight = ceil(NEWEST_WEIGHT * F.pow(0.5, (start_month - 1 - month) / HALF_LIFE))
    levels = (
        amounts.where(month < start_month)
        .join(price_paths, ["category", "month"])
        .groupBy(*SERIES_KEYS)
        .agg(
            percentile(col("amount") / col("price"), 0.5, weight).alias("level"),
            max_by("amount", month).alias("last_known"),
            F.max(month).alias("last_month"),
        )
        .where(col("last_month") >= start_month - HORIZON_MONTHS)
    )
    return levels.join(price_paths.where(month >= start_month), "category").select(
        *SERIES_KEYS,
        month,
        greatest(col("level") * col("price"), lit(0.0)).alias("forecast"),
        "last_known",
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of a naive last-value baseline."""
    actual = col("actual")
    return forecasts.agg(
        count(actual).alias("rows_with_actual"),
        F.sum(F.abs(actual - col("forecast"))).alias("forecast_error"),
        F.sum(F.abs(actual - col("last_known")))
        .cast("double")
        .alias("last_known_error"),
    )


def forecast_charges(books: Books, store: Store, start_month: int) -> DataFrame:
    """Fit and save the model, forecast the quarter from `start_month`, and compare with actuals."""
    amounts = materialize(
        category_amounts(books.through(start_month + HORIZON_MONTHS - 1))
    )
    price_paths = store.save("forecast_model", fit_price_paths(amounts, start_month))
    forecasts = (
        forecast(amounts, price_paths, start_month)
        .join(
            amounts.withColumnRenamed("amount", "actual"),
            [*SERIES_KEYS, "month"],
            "left",
        )
        .select(
            *SERIES_KEYS,
            month_of_year().alias("mes"),
            "forecast",
            "actual",
            "last_known",
        )
    )
    forecasts = store.save("forecasts", forecasts)
    log.info(
        "Charge forecast: %s",
        store.save("forecast_errors", compute_forecast_errors(forecasts)).first(),
    )
    return forecasts
