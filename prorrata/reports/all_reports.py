"""Generate all reports from one table snapshot, each in its own folder and with control totals."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from prorrata.functions.calendar import MONTH_NAMES
from prorrata.functions.money import total
from prorrata.reports import debtors, intervals, matrices, payment_history
from prorrata.reports.top_months import top_months
from prorrata.reports.weekly import weekly_cash_flow
from prorrata.session import little_disk, run_concurrently
from prorrata.sources.books import Books
from prorrata.sources.runs import ResumableRun
from prorrata.sources.scratch import materialize, temporary_tables
from prorrata.sources.store import Store

INPUT_TABLES = ("consorcio", "persona", "unidad_funcional", "expensa", "gasto", "pago")

# Output name -> (table recording what was written, columns summed into the control total).
CONTROL_TOTAL_SPECS = {
    "weekly_cash_flow": ("weekly_cash_flow", ["recaudacion_total"]),
    "monthly_by_department": ("monthly_by_department", MONTH_NAMES["es"]),
    "collection_by_expense_type": ("collection_by_expense_type", MONTH_NAMES["es"]),
    "top_months": ("top_months", ["total"]),
    "top_debtors": ("top_debtors", ["total_pendiente"]),
    "top_debtors_xml": ("top_debtors_elements", ["total_pendiente"]),
    "payment_intervals": ("payment_intervals", ["dias_entre_pagos"]),
    "payment_history_xml": ("payment_history_elements", ["gap_sum"]),
}


@dataclass(frozen=True)
class ReportParameters:
    """Parameters for all reports. `consortium` applies to every report; None means no filter."""

    first_day: date
    last_day: date
    year: int
    consortium: int | None = None
    expense_type: int | None = None
    first_month: int = 1
    last_month: int = 12
    mode: str = "AMBOS"
    debt_year: int | None = None
    debt_month: int | None = None
    interval_year: int | None = None
    holder: int | None = None
    only_with_interval: bool = True


def publish_debtors_xml(top_debtors: DataFrame, store: Store) -> DataFrame:
    """Publish the top debtors XML document and return its elements."""
    elements = materialize(debtors.build_debtor_elements(top_debtors))
    store.publish(
        "top_debtors_xml",
        replace={"top_debtors_elements": elements},
        export={"top_debtors_xml": partial(debtors.write_debtors_xml, elements)},
    )
    return elements


@temporary_tables()
def publish_history_xml(spans: DataFrame, store: Store) -> DataFrame:
    """Publish the payment histories as XML and return one row per unit written."""
    elements = materialize(payment_history.build_history_elements(spans))
    store.publish(
        "payment_history_xml",
        replace={"payment_history_elements": elements.drop("spans")},
        export={
            "payment_history_xml": partial(payment_history.write_history_xml, elements)
        },
    )
    return payment_history.summarize_history(store.read("payment_history_elements"))


@temporary_tables()
def run_all_reports(books: Books, store: Store, given: ReportParameters) -> DataFrame:
    """Write this run's pending reports and return the control totals for every output.

    An interrupted run restarts if the input tables have changed, to keep the reports consistent.
    """
    run = ResumableRun(store, "run_all_reports", (given, books.pin(*INPUT_TABLES)))
    filtered_books = books.of_consortium(given.consortium)

    def write_report(
        name: str, build_report: Callable[..., DataFrame], *args: object
    ) -> None:
        run.step(name, lambda: store.save(name, build_report(*args)))

    def write_debtor_outputs() -> None:
        debt_books = filtered_books.of_period(given.debt_year, given.debt_month)
        write_report("top_debtors", debtors.top_debtors, debt_books)
        run.step(
            "top_debtors_xml",
            lambda: publish_debtors_xml(store.read("top_debtors"), store),
        )

    def write_interval_outputs() -> None:
        if run.has_done("payment_intervals") and run.has_done("payment_history_xml"):
            return
        interval_books = filtered_books.of_period(given.interval_year).of_holder(
            given.holder
        )
        spans = materialize(
            intervals.build_interval_spans(interval_books, given.only_with_interval)
        )
        write_report("payment_intervals", intervals.interval_rows, spans)
        run.step("payment_history_xml", lambda: publish_history_xml(spans, store))

    date_range = (given.first_day, given.last_day)
    month_range = (given.first_month, given.last_month)
    report_specs = {
        "weekly_cash_flow": (
            weekly_cash_flow,
            books,
            *date_range,
            given.consortium,
            given.expense_type,
        ),
        "monthly_by_department": (
            matrices.monthly_by_department,
            filtered_books,
            given.year,
            *month_range,
        ),
        "collection_by_expense_type": (
            matrices.collection_by_expense_type,
            filtered_books,
            given.year,
        ),
        "top_months": (top_months, filtered_books, given.year, given.mode),
    }
    report_tasks = (
        partial(write_report, name, *spec) for name, spec in report_specs.items()
    )
    with little_disk(books.spark):
        run_concurrently(books.spark, (write_debtor_outputs, *report_tasks))
        # Write the two large outputs last and sequentially, so each competes for disk space
        # with only one shuffle.
        write_interval_outputs()
    return run.finish(
        reduce(
            DataFrame.union,
            (_compute_control_totals(store, name) for name in CONTROL_TOTAL_SPECS),
        )
    )


def _compute_control_totals(store: Store, report_name: str) -> DataFrame:
    table_name, columns = CONTROL_TOTAL_SPECS[report_name]
    output = store.read(table_name)
    row_count = col("pago_elements") if report_name == "payment_history_xml" else lit(1)
    amount = reduce(add, (col(name) for name in columns if name in output.columns))
    return output.agg(
        lit(report_name).alias("report"),
        zeroifnull(F.sum(row_count)).alias("row_count"),
        total(amount).alias("control_total"),
    )
