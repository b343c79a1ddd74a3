"""Data quality checks for issues that make reports and billing omit or double-count amounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lead,
    sequence,
    zeroifnull,
)

from prorrata.accounts.billed import (
    BUILDING_MONTH,
    get_statement_months,
    aggregate_statement_charges,
)
from prorrata.accounts.paid import monthly_collections
from prorrata.functions.calendar import date_in_month, month_of
from prorrata.functions.money import AMOUNT, round_to_cents_or_zero, total, unit_due
from prorrata.functions.text import explode_matching_labels
from prorrata.operators.joins import lookup_join, salted_join
from prorrata.operators.merge import find_duplicate_keys
from prorrata.sources.books import Books


def integrity_findings(books: Books) -> DataFrame:
    """Return one row per `finding` and offending `row_id`, or no rows if all checks pass."""
    checks = (_audit_payments, _audit_units, _audit_statements, _audit_charges)
    return reduce(DataFrame.union, (check(books) for check in checks))


def _audit_payments(books: Books) -> DataFrame:
    statement_months = books.statements.groupBy("id_consorcio").agg(
        collect_set("month").alias("months")
    )
    units = lookup_join(books.units, statement_months, "id_consorcio")
    has_statement = array_contains("months", month_of("fecha")).eqNullSafe(True)
    missing_unit = isnull("id_consorcio")
    missing_date = isnull("fecha")
    return _apply_integrity_rules(
        salted_join(books.payments, units, "id_uf"),
        "id",
        PAYMENT_INCOMPLETE=missing_date | isnull("importe"),
        PAYMENT_NO_UNIT=missing_unit,
        PAYMENT_NO_STATEMENT=~missing_unit & ~missing_date & ~has_statement,
    )


def _audit_units(books: Books) -> DataFrame:
    natural_key = ["id_consorcio", "nro_uf"]
    units = (
        lookup_join(
            books.units, find_duplicate_keys(books.units, natural_key), natural_key
        )
        .join(books.people.select("dni"), col("dni_persona") == col("dni"), "left")
        .join(
            books.table("consorcio").select("id"),
            col("id_consorcio") == col("id"),
            "left",
        )
    )
    return _apply_integrity_rules(
        units,
        "id_uf",
        UNIT_NO_HOLDER=isnull("dni"),
        UNIT_NO_CONSORTIUM=isnull("id"),
        UNIT_NUMBER_REPEATED=isnotnull("copies"),
    )


def _audit_statements(books: Books) -> DataFrame:
    duplicate_keys = find_duplicate_keys(books.statements, BUILDING_MONTH)
    due_dates_in_order = col("first_due") <= col("second_due")
    return _apply_integrity_rules(
        lookup_join(aggregate_statement_charges(books), duplicate_keys, BUILDING_MONTH),
        "id_expensa",
        STATEMENT_REPEATED=isnotnull("copies"),
        STATEMENT_NO_CHARGES=isnull("charges"),
        STATEMENT_BAD_DUE_DATES=~due_dates_in_order.eqNullSafe(True),
    )


def _audit_charges(books: Books) -> DataFrame:
    return _apply_integrity_rules(
        books.charges.join(books.statements, "id_expensa", "left"),
        "id",
        CHARGE_NO_STATEMENT=isnull("id_consorcio"),
        CHARGE_NO_AMOUNT=isnull("importe"),
    )


def _apply_integrity_rules(rows: DataFrame, id_col: str, **rules: Column) -> DataFrame:
    return rows.select(
        explode_matching_labels(rules).alias("finding"), col(id_col).alias("row_id")
    )


def coefficient_faults(books: Books) -> DataFrame:
    """Return buildings with invalid coefficients and the resulting unallocated charges."""
    coefficients = books.units.groupBy("id_consorcio").agg(
        count("*").alias("units"),
        count_if(zeroifnull("coeficiente") <= 0).alias("bad_units"),
        F.sum("coeficiente").cast(AMOUNT).alias("coefficient_sum"),
    )
    charge_totals = (
        aggregate_statement_charges(books)
        .groupBy("id_consorcio")
        .agg(total("charged").alias("charged"))
    )
    unallocated_pct = 100 - col("coefficient_sum")
    return (
        books.consortia.join(coefficients, "id_consorcio", "left")
        .fillna(0, ["units", "bad_units", "coefficient_sum"])
        .where((unallocated_pct != 0) | (col("bad_units") > 0))
        .join(charge_totals, "id_consorcio", "left")
        .select(
            *coefficients.columns,
            round_to_cents_or_zero("charged").alias("charges_total"),
            unit_due("charged", unallocated_pct).alias("unallocated"),
        )
    )


def calendar_gaps(books: Books) -> DataFrame:
    """Find ranges of missing months between a building's statements, with their payment totals."""
    month_window = Window.partitionBy("id_consorcio").orderBy("month")
    gaps = (
        get_statement_months(books)
        .select(
            "id_consorcio",
            (col("month") + 1).alias("first"),
            (lead("month").over(month_window) - 1).alias("last"),
        )
        .where(col("first") <= col("last"))
    )
    missing_months = gaps.withColumn("month", explode(sequence("first", "last")))
    return (
        missing_months.join(
            monthly_collections(_filter_payments_by_months(books, missing_months)),
            BUILDING_MONTH,
            "left",
        )
        .groupBy(
            "id_consorcio",
            date_in_month("first").alias("first_month"),
            date_in_month("last").alias("last_month"),
        )
        .agg(
            count("*").cast("int").alias("months"),
            zeroifnull(F.sum("payments")).alias("payments"),
            total("paid").alias("amount"),
        )
    )


def _filter_payments_by_months(books: Books, building_months: DataFrame) -> Books:
    """Filter the books' payments to the given building-months to avoid aggregating the rest."""
    unit_months = books.units.join(building_months, "id_consorcio").select(
        "id_uf", "month"
    )
    payments = books.payments.withColumn("month", month_of("fecha"))
    filtered_payments = payments.join(unit_months, ["id_uf", "month"], "left_semi")
    return books.replacing(pago=filtered_payments.select(books.payments.columns))
