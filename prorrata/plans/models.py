"""Machine learning jobs that run on the accounting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prorrata.functions.calendar import month_index
from prorrata.models import charge_forecast as forecasting
from prorrata.models import late_risk, payment_anomalies, work_kinds
from prorrata.models import payer_segments as segmenting
from prorrata.plans.outputs import open_output_store
from prorrata.sources.books import Books


def late_payment_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2025,
    month: int = 9,
) -> DataFrame:
    """Return each unit's risk of missing a month's first due date, with the actual outcome."""
    books = Books.open(spark, data_dir)
    store = open_output_store(spark, output_dir)
    return late_risk.score_late_payment_risk(books, store, month_index(year, month))


def charge_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2025,
    month: int = 7,
) -> DataFrame:
    """Forecast three months of ordinary charges by consortium and category from the given month."""
    books = Books.open(spark, data_dir)
    store = open_output_store(spark, output_dir)
    return forecasting.forecast_charges(books, store, month_index(year, month))


def payer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2025,
    month: int = 9,
) -> DataFrame:
    """Cluster payers into five segments using the twelve months up to the given month."""
    books = Books.open(spark, data_dir)
    store = open_output_store(spark, output_dir)
    return segmenting.segment_payers(books, store, month_index(year, month))


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every payment by how unusual its amount and timing are for its unit."""
    return payment_anomalies.score_anomalies(Books.open(spark, data_dir))


def extraordinary_work_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize extraordinary works by description and compare their costs."""
    return work_kinds.compare_works_by_kind(Books.open(spark, data_dir))
