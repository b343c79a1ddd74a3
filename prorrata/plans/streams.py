"""Jobs that replay historical data through the streaming jobs in `batches` micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prorrata.plans.outputs import open_output_store
from prorrata.sources import files
from prorrata.sources.books import Books
from prorrata.streaming import alerts, imports, totals
from prorrata.streaming.replay import replay

NUM_BATCHES = 3


def stream_people_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Upsert each delivery into the people table as it arrives."""
    books = Books.open(spark, data_dir)
    job = imports.PeopleMerge(books, open_output_store(spark, output_dir))
    return replay(job, batches, (files.PEOPLE_FILES.read(books), "entrega"))


def stream_bank_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Ingest bank files as they arrive, deduplicating payments and applying corrections."""
    books = Books.open(spark, data_dir)
    job = imports.BankPayments(books, open_output_store(spark, output_dir))
    return replay(job, batches, (files.PAYMENT_FILES.read(books), "recibido"))


def stream_charge_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
    year: int = 2025,
) -> DataFrame:
    """Update each consortium's monthly total of ordinary charges as charge files arrive."""
    books = Books.open(spark, data_dir)
    job = imports.ChargeFiles(books, open_output_store(spark, output_dir), year)
    return replay(job, batches, (files.MONTHLY_CHARGE_FILES.read(books), "id_archivo"))


def stream_weekly_collection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Aggregate weekly collections per consortium, restating weeks for late-arriving payments."""
    books = Books.open(spark, data_dir)
    job = totals.WeeklyCollection(books, open_output_store(spark, output_dir))
    return replay(job, batches, (books.payments, "recibido"))


def stream_unit_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Maintain each unit's running balance from the charge and payment streams."""
    books = Books.open(spark, data_dir)
    job = totals.UnitBalances(books, open_output_store(spark, output_dir))
    return replay(job, batches, (books.charges, "id"), (books.payments, "recibido"))


def stream_payment_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Sessionize each unit's payments into periods of regular payment activity."""
    books = Books.open(spark, data_dir)
    job = totals.PaymentSessions(books, open_output_store(spark, output_dir))
    return replay(job, batches, (books.payments, "recibido"))


def stream_repeated_payment_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Emit an alert for each payment that duplicates an earlier one under a new ID."""
    books = Books.open(spark, data_dir)
    job = alerts.DuplicatePaymentAlerts(books, open_output_store(spark, output_dir))
    return replay(job, batches, (books.payments, "recibido"))


def stream_overdue_notices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Emit an overdue notice when a unit's due date passes without sufficient payment received."""
    books = Books.open(spark, data_dir)
    job = alerts.OverdueNotices(books, open_output_store(spark, output_dir))
    return replay(job, batches, (books.payments, "recibido"))
