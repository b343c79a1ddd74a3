"""Billing views, from individual charges to each unit's monthly amount due.

Charges are aggregated by statement and month before the join to units, so the only fan-out join is
the one that produces the requested output. Unused aggregates are pruned from the query plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    map_from_entries,
    struct,
    trim,
    try_element_at,
    upper,
    zeroifnull,
)

from prorrata.functions.money import round_to_cents, total, unit_due
from prorrata.operators.joins import lookup_join
from prorrata.operators.layout import repartition_for_fanout
from prorrata.sources.books import Books
from prorrata.sources.schemas import EXTRAORDINARY, ORDINARY

BUILDING_MONTH = ["id_consorcio", "month"]


def is_ordinary_charge() -> Column:
    """Return whether a charge is a monthly operating expense."""
    return col("id_tipo_gasto") == ORDINARY


def is_extraordinary_charge() -> Column:
    """Return whether a charge is an installment of a one-off project."""
    return col("id_tipo_gasto") == EXTRAORDINARY


def charge_category() -> Column:
    """Return an ordinary charge's category: its `concepto`, trimmed and uppercased."""
    return upper(trim("concepto"))


def aggregate_statement_charges(books: Books) -> DataFrame:
    """Return every statement with its charge counts and totals, overall and by type.

    All six aggregates are null for statements with no charges. `charged` is also null if all
    charge amounts are null.
    """
    charge_totals = books.charges.groupBy("id_expensa").agg(
        count("*").alias("charges"),
        count_if(is_ordinary_charge()).alias("ordinary_charges"),
        count_if(is_extraordinary_charge()).alias("extraordinary_charges"),
        F.sum("importe").alias("charged"),
        total("importe", is_ordinary_charge()).alias("ordinary"),
        total("importe", is_extraordinary_charge()).alias("extraordinary"),
    )
    return books.statements.join(charge_totals, "id_expensa", "left")


def get_statements_with_charges(books: Books) -> DataFrame:
    """Filter `aggregate_statement_charges` to statements with at least one charge."""
    return aggregate_statement_charges(books).where(col("charges") > 0)


def get_billed_months(books: Books) -> DataFrame:
    """Aggregate statements to one row per consortium and billed month.

    Each due date is the earliest across that month's statements.
    """
    count_cols = ("charges", "ordinary_charges", "extraordinary_charges")
    return (
        aggregate_statement_charges(books)
        .groupBy(BUILDING_MONTH)
        .agg(
            *_month_calendar_aggs(),
            *(zeroifnull(F.sum(name)).alias(name) for name in count_cols),
            round_to_cents(F.sum("charged")).alias("charged"),
            total("ordinary").alias("ordinary"),
            total("extraordinary").alias("extraordinary"),
        )
    )


def get_statement_months(books: Books) -> DataFrame:
    """Return the calendar columns of `get_billed_months` without reading charges."""
    return books.statements.groupBy(BUILDING_MONTH).agg(*_month_calendar_aggs())


def _month_calendar_aggs() -> list[Column]:
    min_aggs = (
        F.min(name).alias(name) for name in ("id_expensa", "first_due", "second_due")
    )
    return [count("*").alias("statements"), *min_aggs]


def with_calendar(units: DataFrame, months: DataFrame, *columns: str) -> DataFrame:
    """Add a `calendar` column to each unit, mapping its consortium's months to `columns`.

    Payments can then look up both unit and month in one join, avoiding another shuffle by
    consortium.
    """
    entries = collect_list(struct("month", struct(*columns)))
    months_by_consortium = months.dropna(subset="month").groupBy("id_consorcio")
    calendars = months_by_consortium.agg(map_from_entries(entries).alias("calendar"))
    return lookup_join(units, calendars, "id_consorcio")


def get_calendar_entry(month: Column) -> Column:
    """Look up `month` in the map added by `with_calendar`, returning null if it is missing."""
    return try_element_at("calendar", month)


def compute_unit_dues(books: Books) -> DataFrame:
    """Return one row per unit and billed month of its consortium, with `due` rounded to cents.

    A consortium's months stay in one partition, so partial aggregation by unit reduces the data
    before the shuffle.
    """
    unit_months = books.units.join(
        repartition_for_fanout(get_billed_months(books), "id_consorcio"), "id_consorcio"
    )
    return unit_months.withColumn("due", unit_due("charged"))


def category_amounts(books: Books) -> DataFrame:
    """Return the total `amount` of ordinary charges per consortium, `category` and month."""
    valid_charges = books.charges.where(is_ordinary_charge()).dropna(
        subset=["concepto", "importe"]
    )
    return (
        valid_charges.join(books.statements, "id_expensa")
        .groupBy("id_consorcio", charge_category().alias("category"), "month")
        .agg(F.sum("importe").alias("amount"))
    )


def count_units_by_consortium(books: Books) -> DataFrame:
    """Count `units` per consortium, omitting consortia with no units."""
    return books.units.groupBy("id_consorcio").agg(count("*").alias("units"))


def get_units_with_known_holder(books: Books) -> DataFrame:
    """Return units whose holder is in the people table, with `dni_persona` renamed to `dni`."""
    units = books.units.withColumnRenamed("dni_persona", "dni")
    return units.join(books.people, "dni", "left_semi")


def get_largest_consortium_id(books: Books) -> int | None:
    """Return the id of the consortium with the most units, or None if there are no units.

    Ties are broken by lowest id.
    """
    largest = (
        count_units_by_consortium(books).orderBy(desc("units"), "id_consorcio").first()
    )
    return None if largest is None else largest.id_consorcio
