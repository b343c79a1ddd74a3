"""Jobs that run data quality checks on input files and stored tables, and suggest corrections."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from prorrata.audits import charges, input_files, payments, stored_tables
from prorrata.matching import people, suggestions
from prorrata.sources import files
from prorrata.sources.books import Books
from prorrata.sources.scratch import keeps_only_result


def file_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty, short, long and duplicate lines in each staged delimited file."""
    return input_files.file_structure(Books.open(spark, data_dir))


@keeps_only_result
def charge_file_profile(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Profile the keys and amount formats used in the monthly charge files."""
    books = Books.open(spark, data_dir)
    return input_files.amount_styles(files.MONTHLY_CHARGE_FILES.read(books, path))


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that reports would silently drop or double-count."""
    return stored_tables.integrity_findings(Books.open(spark, data_dir))


def coefficient_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buildings whose coefficients do not sum to 100 and report the financial impact."""
    return stored_tables.coefficient_faults(Books.open(spark, data_dir))


def statement_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each building's missing billing months and the payments made in them."""
    return stored_tables.calendar_gaps(Books.open(spark, data_dir))


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    interval: Decimal = Decimal("500000.00"),
    start: Decimal = Decimal("125000.00"),
) -> DataFrame:
    """Select payments by systematic monetary unit sampling, weighting every peso equally."""
    return payments.monetary_sample(Books.open(spark, data_dir), interval, start)


@keeps_only_result
def bank_reconciliation(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    year: int = 2025,
    month: int = 9,
) -> DataFrame:
    """Reconcile a month's posted payments with the bank files, in both directions."""
    books = Books.open(spark, data_dir)
    return payments.reconcile(files.PAYMENT_FILES.read(books, path), books, year, month)


def duplicate_payments(
    spark: SparkSession, data_dir: str, within_days: int = 3
) -> DataFrame:
    """Find likely duplicate payments."""
    return payments.duplicate_payments(Books.open(spark, data_dir), within_days)


def payment_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative payment to the payment it reverses, and report unmatched reversals."""
    return payments.reversals(Books.open(spark, data_dir))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges within the same building and month."""
    return charges.duplicate_charges(Books.open(spark, data_dir))


def missing_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring charges missing from a statement but billed in the months before and after."""
    return charges.missing_charges(Books.open(spark, data_dir))


def unassigned_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest units for unassigned payments by matching unpaid dues of the same amount."""
    return suggestions.suggest_units_for_unassigned_payments(
        Books.open(spark, data_dir)
    )


def consortium_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a matching building for each misspelt name in the holder and unit files."""
    books = Books.open(spark, data_dir)
    input_dfs = files.HOLDER_FILES.read(books), files.UNIT_FILES.read(books)
    return suggestions.suggest_buildings_for_unknown_names(*input_dfs, books)


@keeps_only_result
def rounded_bank_key_recovery(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Suggest matching people for bank keys that lost digits to spreadsheet rounding."""
    books = Books.open(spark, data_dir)
    return suggestions.suggest_people_for_rounded_keys(
        files.HOLDER_FILES.read(books, path), books
    )


def similar_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate person records with different identity numbers."""
    return people.similar_people(Books.open(spark, data_dir))


def person_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households and economic groups linked transitively by email, phone or bank key."""
    return people.build_identity_groups(Books.open(spark, data_dir))
