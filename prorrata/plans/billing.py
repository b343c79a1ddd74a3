"""Jobs that bill units and maintain their accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prorrata.billing import (
    arrears,
    handovers,
    ledger,
    month_close,
    payment_split,
    rebilling,
    statements,
)
from prorrata.functions.calendar import date_to_month_index
from prorrata.imports.full_load import InputPaths, LoadPlan, LoadOptions
from prorrata.plans.outputs import open_warehouse, open_output_store
from prorrata.sources.books import Books
from prorrata.sources.files import HOLDER_FILES, MONTHLY_CHARGE_FILES, PAYMENT_FILES
from prorrata.sources.scratch import keeps_only_result, materialize


def monthly_statement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2025,
    month: int = 5,
    consortium: int | None = None,
) -> DataFrame:
    """Issue a month's statement to every unit, overwriting only the reissued statements."""
    books = Books.open(spark, data_dir).of_consortium(consortium)
    statement_df = statements.monthly_statement(books, year, month)
    store = open_output_store(spark, output_dir)
    dataset = f"statements/{year}-{month:02d}"
    if consortium is None:
        return store.save(dataset, statement_df)
    is_reissued = col("id_consorcio") == consortium
    unchanged_df = store.read(dataset, or_empty=statement_df.schema).where(~is_reissued)
    return store.save(dataset, unchanged_df.union(statement_df)).where(is_reissued)


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    paths: InputPaths = InputPaths(),
    year: int = 2025,
    month: int = 10,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load all files, issue the month's statements and balances, and return totals per building."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    return month_close.close_month(
        warehouse, LoadPlan(warehouse, paths, year, options), year, month
    )


def statement_notices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2025,
    month: int = 5,
) -> DataFrame:
    """Write a month's itemised notices, one JSON line per building and holder."""
    notices = materialize(
        statements.statement_notices(Books.open(spark, data_dir), year, month)
    )
    writers = {f"notices/{year}-{month:02d}": notices.select("notice").write.text}
    open_output_store(spark, output_dir).publish("statement_notices", export=writers)
    return notices


def statement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statement's total, with one column per category."""
    return statements.statement_totals(Books.open(spark, data_dir))


def statement_allocation_to_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each statement across its units in whole cents that sum exactly to the total."""
    return statements.allocation_to_cents(Books.open(spark, data_dir))


@keeps_only_result
def rebilling_adjustments(
    spark: SparkSession, data_dir: str, path: str | None = None, year: int = 2025
) -> DataFrame:
    """Compute credit and debit notes for already billed months from the monthly charge files."""
    books = Books.open(spark, data_dir)
    return rebilling.rebilling_adjustments(
        MONTHLY_CHARGE_FILES.read(books, path), books, year
    )


@keeps_only_result
def multi_unit_payment_split(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Allocate new payments from multi-unit holders across their units, by month."""
    books = Books.open(spark, data_dir)
    return payment_split.split_payments(PAYMENT_FILES.read(books, path), books)


@keeps_only_result
def holder_handovers(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Find units reassigned in the holder files, with the balance to settle before transfer."""
    books = Books.open(spark, data_dir)
    return handovers.handovers(HOLDER_FILES.read(books, path), books)


def financial_state(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    month: int = 6,
    unit: int | None = None,
) -> DataFrame:
    """Return a month's opening balance, dues, payments, late fee and closing balance per unit."""
    return arrears.financial_state(
        Books.open(spark, data_dir).of_unit(unit), year, month
    )


def arrears_by_unit_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's late fee for each month independently."""
    return arrears.arrears_by_unit_month(Books.open(spark, data_dir))


def compound_arrears(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2023, 10, 1),
    last_month: date = date(2025, 9, 1),
) -> DataFrame:
    """Roll each unit's debt forward monthly with compound interest."""
    first_index = date_to_month_index(first_month)
    last_index = date_to_month_index(last_month)
    return arrears.compound_arrears(
        Books.open(spark, data_dir), first_index, last_index
    )


def unit_ledger(
    spark: SparkSession, data_dir: str, unit: int | None = None
) -> DataFrame:
    """List each unit's dues and payments chronologically, with a running balance."""
    return ledger.unit_ledger(Books.open(spark, data_dir).of_unit(unit))


def payment_application(
    spark: SparkSession, data_dir: str, unit: int | None = None
) -> DataFrame:
    """Apply payments to monthly dues, oldest first (FIFO)."""
    return ledger.payment_application(Books.open(spark, data_dir).of_unit(unit))


def debt_aging(
    spark: SparkSession, data_dir: str, year: int = 2025, month: int = 9
) -> DataFrame:
    """Break down each unit's outstanding debt at month end by age."""
    return ledger.debt_aging(Books.open(spark, data_dir), year, month)
