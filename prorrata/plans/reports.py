"""Jobs that generate the management reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from prorrata.accounts.billed import get_largest_consortium_id
from prorrata.plans.outputs import open_output_store
from prorrata.reports import all_reports, debtors, intervals, matrices, weekly
from prorrata.reports import top_months as months
from prorrata.sources.books import Books

DEFAULT_REPORT_PARAMETERS = all_reports.ReportParameters(
    date(2023, 1, 1), date(2025, 12, 31), year=2025
)


def weekly_cash_flow(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_REPORT_PARAMETERS.first_day,
    last_day: date = DEFAULT_REPORT_PARAMETERS.last_day,
    consortium: int | None = None,
    expense_type: int | None = None,
) -> DataFrame:
    """Return weekly ordinary and extraordinary collections with their mean and running total."""
    books = Books.open(spark, data_dir)
    return weekly.weekly_cash_flow(books, first_day, last_day, consortium, expense_type)


def weekly_cash_flow_filtered(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 15),
    last_day: date = date(2025, 6, 18),
    expense_type: int = 1,
) -> DataFrame:
    """Return the largest consortium's weekly collections for one expense type."""
    books = Books.open(spark, data_dir)
    consortium_id = get_largest_consortium_id(books)
    return weekly.weekly_cash_flow(
        books, first_day, last_day, consortium_id, expense_type
    )


def monthly_by_department(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_REPORT_PARAMETERS.year,
    first_month: int = 1,
    last_month: int = 12,
    consortium: int | None = None,
) -> DataFrame:
    """Return a year's collections by department letter and month."""
    books = Books.open(spark, data_dir).of_consortium(consortium)
    return matrices.monthly_by_department(books, year, first_month, last_month)


def monthly_by_department_range(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    first_month: int = 4,
    last_month: int = 9,
) -> DataFrame:
    """Return the largest consortium's collections by department for a range of months."""
    books = Books.open(spark, data_dir)
    consortium_books = books.of_consortium(get_largest_consortium_id(books))
    return matrices.monthly_by_department(
        consortium_books, year, first_month, last_month
    )


def collection_by_expense_type(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_REPORT_PARAMETERS.year,
    consortium: int | None = None,
) -> DataFrame:
    """Return a year's collections by expense type and month."""
    books = Books.open(spark, data_dir).of_consortium(consortium)
    return matrices.collection_by_expense_type(books, year)


def top_months(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_REPORT_PARAMETERS.year,
    consortium: int | None = None,
    mode: str = "AMBOS",
    language: str = "es",
) -> DataFrame:
    """Return a year's top five months by expenses (GASTOS), income (INGRESOS) or both (AMBOS)."""
    books = Books.open(spark, data_dir).of_consortium(consortium)
    return months.top_months(books, year, mode, language)


def top_months_by_consortium(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return each consortium's top five months by expenses and by income."""
    return months.top_months_by_consortium(Books.open(spark, data_dir), year)


def top_debtors(
    spark: SparkSession,
    data_dir: str,
    consortium: int | None = None,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Return the three largest late fees with outstanding amounts and debtor contact details."""
    books = Books.open(spark, data_dir).of_consortium(consortium).of_period(year, month)
    return debtors.top_debtors(books)


def top_debtors_xml(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    consortium: int | None = None,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Write the top debtors as one XML document and return its elements."""
    top_debts = top_debtors(spark, data_dir, consortium, year, month)
    return all_reports.publish_debtors_xml(
        top_debts, open_output_store(spark, output_dir)
    )


def top_debtors_in_dollars(
    spark: SparkSession,
    data_dir: str,
    consortium: int | None = None,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Return the top debtors with amounts converted to dollars at the latest exchange rate."""
    books = Books.open(spark, data_dir).of_consortium(consortium).of_period(year, month)
    return debtors.convert_debts_to_dollars(debtors.top_debtors(books), books)


def top_debtors_by_consortium(
    spark: SparkSession, data_dir: str, year: int = 2025, month: int = 6
) -> DataFrame:
    """Return the three largest late fees per consortium for one month."""
    return debtors.top_debtors_by_consortium(
        Books.open(spark, data_dir).of_period(year, month)
    )


def top_debtors_month_by_month(
    spark: SparkSession,
    data_dir: str,
    consortium: int | None = None,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Return the three holders with the largest single-month late fees, with contact details."""
    books = Books.open(spark, data_dir).of_consortium(consortium).of_period(year, month)
    return debtors.top_debtors_month_by_month(books)


def payment_intervals(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    consortium: int | None = None,
    holder: int | None = None,
    only_with_interval: bool = True,
) -> DataFrame:
    """Return payment intervals and delays in days for ordinary charges, with per-unit means."""
    books = (
        Books.open(spark, data_dir)
        .of_period(year)
        .of_consortium(consortium)
        .of_holder(holder)
    )
    return intervals.interval_rows(
        intervals.build_interval_spans(books, only_with_interval)
    )


def payment_intervals_of_year(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Return the interval report for one year, including each unit's first payment."""
    return payment_intervals(spark, data_dir, year, only_with_interval=False)


def payment_history_xml(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int | None = None,
    consortium: int | None = None,
    holder: int | None = None,
    only_with_interval: bool = True,
) -> DataFrame:
    """Write the interval report as nested XML and return one row per unit written."""
    books = (
        Books.open(spark, data_dir)
        .of_period(year)
        .of_consortium(consortium)
        .of_holder(holder)
    )
    spans = intervals.build_interval_spans(books, only_with_interval)
    return all_reports.publish_history_xml(spans, open_output_store(spark, output_dir))


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameters: all_reports.ReportParameters = DEFAULT_REPORT_PARAMETERS,
) -> DataFrame:
    """Run or resume all six reports and both XML exports, and return their control totals."""
    books = Books.open(spark, data_dir)
    return all_reports.run_all_reports(
        books, open_output_store(spark, output_dir), parameters
    )
