"""Approximate aggregations using bounded-size sketches, built per partition and then merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    date_format,
    datediff,
    explode,
    expr,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from prorrata.functions.calendar import date_in_month, month_of, year_and_month
from prorrata.functions.money import AMOUNT, CENT
from prorrata.sources.books import Books
from prorrata.sources.delimited import PAYMENT_LAYOUT

# 2^14 hashes give a 0.8% standard error and use 128 kB per month.
DISTINCT_SKETCH_BITS = 14
# Gives a rank error of about 0.04%.
QUANTILE_SKETCH_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Tracking this many keys bounds each count's error to 0.03% of the total line count.
MAX_TRACKED_ACCOUNTS = 10_000
HEAVY_HITTER_THRESHOLD = 0.0015
MERGE_GROUPS = 256


def monthly_unit_sketches(books: Books) -> DataFrame:
    """Compute the payment count and a theta `sketch` of paying units for each month.

    The sketch retains the smallest unit hashes, so duplicates and row order do not affect it.
    """
    payments = books.money_in().payments.dropna(subset="id_uf")
    return payments.groupBy(date_in_month(month_of("fecha")).alias("first_day")).agg(
        count("*").alias("payments"),
        theta_sketch_agg("id_uf", DISTINCT_SKETCH_BITS).alias("sketch"),
    )


def paying_units(sketches: DataFrame) -> DataFrame:
    """Estimate distinct paying units per month, quarter, year and overall by merging sketches."""
    period_formats = {
        "MONTH": "yyyy-MM",
        "QUARTER": "yyyy-'Q'Q",
        "YEAR": "yyyy",
        "ALL": "'ALL'",
    }
    periods = map_from_arrays(
        lit([*period_formats]),
        array(*(date_format("first_day", x) for x in period_formats.values())),
    )
    merged_sketch = theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    return (
        sketches.select("*", explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.sum("payments").alias("payments"),
            theta_sketch_estimate(merged_sketch).alias("paying_units"),
        )
    )


def payment_quantiles(books: Books) -> DataFrame:
    """Estimate monthly quantiles of payment amounts and of days from payment to receipt.

    The sketch stores integers scaled by 100, so every estimate exactly matches an input value.
    """
    measures = create_map(
        lit("AMOUNT"),
        (col("importe") * 100).cast("bigint"),
        lit("ARRIVAL_DAYS"),
        datediff("recibido", "fecha").cast("bigint") * 100,
    )

    def to_decimal(hundredths: Column) -> Column:
        return (hundredths * lit(CENT)).cast(AMOUNT)

    sketch = kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE)
    return (
        books.payments.select(month_of("fecha").alias("month"), explode(measures))
        .dropna()
        .groupBy(*year_and_month(), col("key").alias("measure"))
        .agg(
            count("*").alias("n"),
            to_decimal(F.min("value")).alias("minimum"),
            *(
                to_decimal(kll_sketch_get_quantile_bigint(sketch, lit(quantile))).alias(
                    name
                )
                for name, quantile in QUANTILES.items()
            ),
            to_decimal(F.max("value")).alias("maximum"),
        )
    )


def frequent_accounts(lines: DataFrame) -> DataFrame:
    """Find heavy-hitter bank keys in the payment lines without shuffling the raw keys."""
    bank_keys = PAYMENT_LAYOUT.parse(lines).select("bank_key").dropna()
    # Merge the per-partition sketches in two stages so that no single task receives them all.
    merged_sketch = (
        bank_keys.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(bank_key, {MAX_TRACKED_ACCOUNTS})").alias(
                "sketch"
            ),
            count("*").alias("lines"),
        )
        # Group by a constant key because a global sketch merge fails on empty input.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ACCOUNTS})").alias(
                "sketch"
            ),
            F.sum("lines").alias("total_lines"),
        )
    )
    max_candidates = int(1 / HEAVY_HITTER_THRESHOLD) * 2
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {max_candidates})"))
    return merged_sketch.select(
        top_k.alias("bank_key", "estimated_lines"), "total_lines"
    ).where(col("estimated_lines") > col("total_lines") * HEAVY_HITTER_THRESHOLD)
