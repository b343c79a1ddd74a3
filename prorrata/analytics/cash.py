"""Cash flow analytics per consortium: inflows, outflows, allocation and payment timeliness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    dense_rank,
    explode,
    greatest,
    isnull,
    lit,
    when,
    year,
    zeroifnull,
)

from prorrata.accounts import billed
from prorrata.accounts.billed import BUILDING_MONTH
from prorrata.accounts.paid import (
    monthly_collections,
    aggregate_payments_by_consortium,
    aggregate_unit_payments_with_consortium,
)
from prorrata.functions.calendar import (
    calendar_week,
    date_in_month,
    month_of,
    month_range,
    year_and_month,
)
from prorrata.functions.money import (
    round_to_cents,
    divide_to_cents,
    round_to_cents_or_zero,
    total,
)
from prorrata.functions.text import first_matching_label
from prorrata.operators.joins import lookup_join
from prorrata.sources.books import Books

RATE_MONTHS = 12


def weekly_cash(books: Books) -> DataFrame:
    """Compute weekly inflows and outflows, dating charges by their statement's first due date."""
    keys = ["id_consorcio", "anio", "semana"]
    inflows = aggregate_payments_by_consortium(
        books, anio=year("fecha"), semana=calendar_week("fecha")
    )
    outflow_date = coalesce("first_due", date_in_month("month"))
    outflows = (
        billed.get_statements_with_charges(books)
        .withColumns(
            {"anio": year(outflow_date), "semana": calendar_week(outflow_date)}
        )
        .groupBy(*keys)
        .agg(total("charged").alias("charged"))
    )
    net = round_to_cents(
        round_to_cents_or_zero("paid") - round_to_cents_or_zero("charged")
    )
    cumulative_window = Window.partitionBy("id_consorcio").orderBy("anio", "semana")
    return (
        inflows.dropna(subset=keys)
        .join(outflows, keys, "full")
        .select(
            *keys,
            zeroifnull("payments").alias("payments"),
            round_to_cents_or_zero("paid").alias("income"),
            round_to_cents_or_zero("charged").alias("outgoings"),
            net.alias("net"),
            round_to_cents(F.sum(net).over(cumulative_window)).alias("running_net"),
        )
    )


def prorated_collections(books: Books) -> DataFrame:
    """Allocate monthly collections to charge types in proportion to the amounts charged."""
    ordinary, extraordinary = (
        greatest(x, lit(0)) for x in ("ordinary", "extraordinary")
    )
    charged = ordinary + extraordinary
    collected = round_to_cents_or_zero("paid")
    return (
        monthly_collections(books)
        .join(billed.get_billed_months(books), BUILDING_MONTH, "left")
        .withColumn(
            "part", when(charged > 0, divide_to_cents(collected * ordinary, charged))
        )
        .select(
            "id_consorcio",
            *year_and_month(),
            collected.alias("collected"),
            round_to_cents_or_zero("part").alias("ordinary"),
            round_to_cents_or_zero(collected - col("part")).alias("extraordinary"),
            round_to_cents_or_zero(when(isnull("part"), collected)).alias(
                "unallocated"
            ),
        )
    )


def cash_position(books: Books, start_month: int, end_month: int) -> DataFrame:
    """Compute each consortium's balances and rolling collection rate for each month in the range."""
    books = books.through(end_month)
    months = explode(month_range(start_month, end_month)).alias("month")
    month_spine = books.consortia.select(
        "id_consorcio", months, lit(True).alias("shown")
    )
    charges = billed.get_billed_months(books).select(*BUILDING_MONTH, "charged")
    collections = monthly_collections(books).select(*BUILDING_MONTH, "paid")
    cumulative_window = Window.partitionBy("id_consorcio").orderBy("month")
    rolling_window = cumulative_window.rangeBetween(1 - RATE_MONTHS, 0)
    net_change = col("collected") - col("charged")
    collected, charged = (
        F.sum(x).over(rolling_window).cast("double") for x in ("collected", "charged")
    )
    # Union the three inputs: a join would make one task hold two sorts in memory along with
    # their upstream aggregations.
    return (
        month_spine.unionByName(charges, allowMissingColumns=True)
        .unionByName(collections, allowMissingColumns=True)
        .repartition("id_consorcio")
        .groupBy(BUILDING_MONTH)
        .agg(
            total("charged").alias("charged"),
            total("paid").alias("collected"),
            bool_or("shown").alias("shown"),
        )
        .withColumn(
            "closing_balance", round_to_cents(F.sum(net_change).over(cumulative_window))
        )
        .withColumn("collection_rate_12m", when(charged > 0, collected / charged))
        .where("shown")
        .select(
            "id_consorcio",
            *year_and_month(),
            round_to_cents(col("closing_balance") - net_change).alias(
                "opening_balance"
            ),
            "charged",
            "collected",
            "closing_balance",
            "collection_rate_12m",
        )
    )


def punctuality(books: Books) -> DataFrame:
    """Sum the amounts paid on time, between the due dates and late for each billed month."""
    months = billed.get_statement_months(books)
    payment_date = col("fecha")
    timing_conditions = {
        "unclassified": isnull("first_due") | isnull("second_due"),
        "on_time": payment_date <= col("first_due"),
        "in_grace": payment_date <= col("second_due"),
    }
    amount_cols = ("on_time", "in_grace", "late", "unclassified")
    weighted_days = F.sum(col("paid") * datediff(payment_date, "first_due")).cast(
        "double"
    )
    daily_payments = aggregate_unit_payments_with_consortium(
        books.money_in(), month=month_of(payment_date), fecha=payment_date
    )
    # Count units with dense_rank: countDistinct would buffer every sum per unit and month.
    unit_rank_window = Window.partitionBy(*BUILDING_MONTH).orderBy("id_uf")
    collections = (
        lookup_join(daily_payments, months, BUILDING_MONTH, "inner")
        .withColumn("unit_number", dense_rank().over(unit_rank_window).cast("bigint"))
        .withColumn("timing", first_matching_label(timing_conditions, default="late"))
        .groupBy(*BUILDING_MONTH)
        .agg(
            F.max("unit_number").alias("paying_units"),
            *(total("paid", col("timing") == name).alias(name) for name in amount_cols),
            (weighted_days / F.sum("paid").cast("double")).alias("weighted_delay"),
        )
    )
    return (
        months.join(collections, BUILDING_MONTH, "left")
        .join(billed.count_units_by_consortium(books), "id_consorcio", "left")
        .select(
            "id_consorcio",
            *year_and_month(),
            "units",
            "paying_units",
            *amount_cols,
            "weighted_delay",
        )
        .fillna(0, ["units", "paying_units", *amount_cols])
    )
