"""Consortium cost analytics: trends, historical baselines and peer comparisons."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    isnotnull,
    lit,
    nvl,
    product,
    size,
    trim,
    when,
)

from prorrata.accounts.billed import (
    charge_category,
    category_amounts,
    is_extraordinary_charge,
    count_units_by_consortium,
)
from prorrata.functions.calendar import year_and_month
from prorrata.functions.money import divide_to_cents, total
from prorrata.functions.text import first_matching_label
from prorrata.operators.ranking import (
    rank_distinct_values,
    lower_median,
    select_median_rows,
)
from prorrata.sources.books import Books
from prorrata.sources.scratch import materialize

BASELINE_MONTHS = 6
LEAST_HISTORY = 3
SPIKE_FACTOR = Decimal("2.5")

# Minimum unit count for each consortium size band.
SIZE_BANDS = {"LARGE": 50, "MEDIUM": 10, "SMALL": 1}

ROLLUP_LEVELS = {
    "CONSORTIUM_YEAR_CATEGORY": ["id_consorcio", "anio", "category"],
    "CONSORTIUM_YEAR": ["id_consorcio", "anio"],
    "YEAR_CATEGORY": ["anio", "category"],
    "YEAR": ["anio"],
    "TOTAL": [],
}


def installment_plans(books: Books) -> DataFrame:
    """Summarize billed, skipped, duplicate and remaining installments of extraordinary charges.

    Installments are grouped into plans by consortium, description, plan length and start month.
    """
    installment_number = col("cuota_actual")
    plan_length = col("total_cuotas")
    last_installment = F.max(installment_number)
    distinct_count = countDistinct(installment_number)
    return (
        books.charges.where(
            is_extraordinary_charge() & installment_number.between(1, plan_length)
        )
        .dropna(subset="concepto")
        .join(books.statements, "id_expensa")
        .withColumns(
            {"concepto": trim("concepto"), "start": col("month") - installment_number}
        )
        .groupBy("id_consorcio", "concepto", plan_length, "start")
        .agg(
            F.min("id").alias("first_charge_id"),
            last_installment.alias("last_installment"),
            (last_installment - distinct_count).cast("int").alias("skipped"),
            (count("*") - distinct_count).alias("repeated"),
            (plan_length - last_installment).alias("remaining"),
            total("importe").alias("billed"),
        )
        .select(
            "first_charge_id",
            "id_consorcio",
            "concepto",
            "total_cuotas",
            "last_installment",
            "skipped",
            "repeated",
            "remaining",
            "billed",
        )
    )


def price_index(books: Books) -> DataFrame:
    """Compute a chained price index per category.

    Each month-over-month ratio includes only consortia billed in both months.
    """
    series_window = Window.partitionBy("id_consorcio", "category").orderBy("month")
    matched_total = F.sum(when(isnotnull("before"), col("amount"))).cast("double")
    monthly_ratios = (
        _get_positive_category_amounts(books)
        .withColumn("before", F.max("amount").over(series_window.rangeBetween(-1, -1)))
        .groupBy("category", *year_and_month())
        .agg(
            count("before").alias("matched"),
            (matched_total / F.sum("before").cast("double")).alias("monthly_ratio"),
        )
    )
    cumulative_window = Window.partitionBy("category").orderBy("anio", "mes")
    growth = product(coalesce("monthly_ratio", lit(1.0))).over(cumulative_window)
    return monthly_ratios.withColumn("price_index", 100 * growth)


def charge_spikes(books: Books) -> DataFrame:
    """Find monthly category totals above `SPIKE_FACTOR` times the consortium's trailing median."""
    series_window = Window.partitionBy("id_consorcio", "category").orderBy("month")
    history = collect_list("amount").over(
        series_window.rangeBetween(-BASELINE_MONTHS, -1)
    )
    amount = col("amount")
    baseline = col("baseline")
    return (
        _get_positive_category_amounts(books)
        .withColumn("history", history)
        .select(
            "id_consorcio",
            "category",
            *year_and_month(),
            "amount",
            lower_median("history").alias("baseline"),
            size("history").alias("history_months"),
        )
        .where(col("history_months") >= LEAST_HISTORY)
        .where(amount > baseline * lit(SPIKE_FACTOR))
        .withColumn("ratio", amount.cast("double") / baseline.cast("double"))
    )


def _get_positive_category_amounts(books: Books) -> DataFrame:
    return category_amounts(books).where(col("amount") > 0)


def expense_rollup(books: Books) -> DataFrame:
    """Aggregate yearly expenses by consortium and category, with subtotals and a grand total."""
    keys = ROLLUP_LEVELS["CONSORTIUM_YEAR_CATEGORY"]
    category = when(is_extraordinary_charge(), "EXTRAORDINARIO").otherwise(
        charge_category()
    )
    sum_aggs = (F.sum("charges").alias("charges"), total("total").alias("total"))
    base_totals = (
        books.charges.groupBy(
            "id_expensa", nvl(category, lit("SIN CONCEPTO")).alias("category")
        )
        .agg(count("*").alias("charges"), total("importe").alias("total"))
        .join(books.statements, "id_expensa")
        .groupBy(*keys)
        .agg(*sum_aggs)
    )
    non_null_mask = array(*(isnotnull(key) for key in keys))
    grain = first_matching_label(
        {
            name: non_null_mask == lit([x in level for x in keys])
            for name, level in ROLLUP_LEVELS.items()
        }
    )
    return (
        base_totals.groupingSets([*ROLLUP_LEVELS.values()], *keys)
        .agg(*sum_aggs, countDistinct("id_consorcio").alias("consortia"))
        .where(col("charges") > 0)
        .select(grain.alias("grain"), *keys, "charges", "consortia", "total")
    )


def peer_cost_ranking(books: Books, year: int) -> DataFrame:
    """Rank consortia by monthly cost per unit within each category and size band."""
    peer_keys = ["category", "size_band"]
    unit_count = col("units")
    costs = materialize(
        category_amounts(books.of_period(year))
        .groupBy("id_consorcio", "category")
        .agg(total("amount").alias("amount"), count("*").alias("months"))
        .join(count_units_by_consortium(books), "id_consorcio")
        .select(
            "id_consorcio",
            "category",
            first_matching_label(
                {band: unit_count >= n for band, n in SIZE_BANDS.items()}
            ).alias("size_band"),
            divide_to_cents(col("amount"), unit_count * col("months")).alias(
                "unit_cost"
            ),
        )
    )
    cost_ranks = materialize(rank_distinct_values(costs, peer_keys, "unit_cost"))
    medians = select_median_rows(cost_ranks).select(
        *peer_keys, col("unit_cost").alias("peer_median")
    )
    return (
        costs.join(cost_ranks.join(medians, peer_keys), [*peer_keys, "unit_cost"])
        .withColumnsRenamed({"group_rows": "peers", "rank": "cost_rank"})
        .select(*costs.columns, "peers", "cost_rank", "peer_median")
    )
