"""Batch ingestion jobs. `path` selects the input files and defaults to the staged files."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from prorrata.imports import (
    bank_payments,
    consortia,
    extraordinary_charges,
    holders,
    monthly_charges,
    payment_archive,
    people,
    retry,
    units,
)
from prorrata.imports import full_load as loading
from prorrata.plans.outputs import (
    open_warehouse,
    resolve_output_folder,
    open_output_store,
)
from prorrata.sources import delimited, files
from prorrata.sources.books import Books
from prorrata.sources.scratch import keeps_only_result, temporary_tables


@temporary_tables()
def import_people(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
    separator: str = ";",
    first_row: int = 2,
) -> DataFrame:
    """Validate, clean and upsert records from the people files, and return the action log."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    layout = replace(delimited.PEOPLE_LAYOUT, separator=separator, first_row=first_row)
    return people.import_people(
        files.PEOPLE_FILES.read(warehouse.origin, path), warehouse, layout
    )


@temporary_tables()
def import_consortia(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Upsert consortia by name and return the action log."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    lines = files.CONSORTIUM_FILES.read(warehouse.origin, path)
    return consortia.import_consortia(lines, warehouse)


@temporary_tables()
def import_units(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Upsert units by consortium and unit number, and return the action log."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    return units.import_units(files.UNIT_FILES.read(warehouse.origin, path), warehouse)


@temporary_tables()
def import_unit_holders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Assign holders to units, matching on bank key, and return each input line's status."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    return holders.import_unit_holders(
        files.HOLDER_FILES.read(warehouse.origin, path), warehouse
    )


@temporary_tables()
def import_monthly_charges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
    year: int = 2025,
) -> DataFrame:
    """Load statements and ordinary charges from the monthly JSON files, and return the charges."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    documents = files.MONTHLY_CHARGE_FILES.read(warehouse.origin, path)
    return monthly_charges.import_monthly_charges(documents, warehouse, year)


@temporary_tables()
def import_extraordinary_charges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
    year: int = 2025,
) -> DataFrame:
    """Add installments for works to their monthly statements and return each record's status."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    documents = files.EXTRAORDINARY_CHARGE_FILES.read(warehouse.origin, path)
    return extraordinary_charges.import_extraordinary_charges(
        documents, warehouse, year
    )


@temporary_tables()
def import_bank_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
    separator: str = ",",
    first_row: int = 2,
) -> DataFrame:
    """Deduplicate and insert new payments from the bank files, and return the inserted rows."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    layout = replace(delimited.PAYMENT_LAYOUT, separator=separator, first_row=first_row)
    lines = files.PAYMENT_FILES.read(warehouse.origin, path)
    return bank_payments.import_bank_payments(lines, warehouse, layout)


def full_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    paths: loading.InputPaths = loading.InputPaths(),
    year: int = 2025,
    options: loading.LoadOptions = loading.LoadOptions(),
) -> DataFrame:
    """Run or resume all seven imports in order, and return each table's control totals."""
    return loading.full_load(
        open_warehouse(spark, data_dir, output_dir), paths, year, options
    )


def retry_rejected_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    paths: loading.InputPaths = loading.InputPaths(),
    year: int = 2025,
    options: loading.LoadOptions = loading.LoadOptions(),
    load_first: bool = True,
) -> DataFrame:
    """Retry holder lines and installments that arrived before the records they reference.

    Returns the outcome of each retry.
    """
    warehouse = open_warehouse(spark, data_dir, output_dir)
    load_plan = loading.LoadPlan(warehouse, paths, year, options, retry.ARRIVAL_ORDER)
    return retry.retry_rejected(warehouse, load_plan if load_first else None)


@keeps_only_result
def people_rejects(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Preview the error log of the people files without loading them."""
    lines = files.PEOPLE_FILES.read(Books.open(spark, data_dir), path)
    return people.build_error_log(people.validate_people(lines))


@keeps_only_result
def people_import_balance(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Count, per delivery, the lines that the import merges, logs and silently drops."""
    books = Books.open(spark, data_dir)
    return people.delivery_balance(files.PEOPLE_FILES.read(books, path), books.people)


@temporary_tables()
def people_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write the version history of the contact and bank details that upserts overwrite."""
    books = Books.open(spark, data_dir)
    valid_people = people.get_valid_people(
        people.validate_people(files.PEOPLE_FILES.read(books, path))
    )
    versions = people.detail_versions(valid_people, books.people)
    return open_output_store(spark, output_dir).save("people_history", versions)


def payment_archive_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_cutoff: date = date(2025, 7, 1),
    second_cutoff: date = date(2025, 9, 1),
) -> DataFrame:
    """Archive payments by period in three incremental loads.

    Returns the changes to each period caused by late-arriving rows.
    """
    archive = payment_archive.PaymentArchive(
        spark, resolve_output_folder(spark, output_dir)
    )
    payments = Books.open(spark, data_dir).payments
    return payment_archive.refresh_history(
        archive, payments, [first_cutoff, second_cutoff]
    )
