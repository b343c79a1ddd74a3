"""Score how anomalous each payment is relative to its unit's history.

Amounts are normalized by the month's amount due so that inflation and extraordinary works are not
flagged. Timing is measured by day of month. Each feature is scored by its distance from the unit's
median in interquartile ranges (IQR), which is robust to the outliers themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    exp,
    explode,
    greatest,
    hypot,
    isnull,
    lead,
    least,
    lit,
    log,
    map_keys,
    percentile,
    rint,
    sequence,
    struct,
)

from prorrata.accounts.billed import (
    get_billed_months,
    get_calendar_entry,
    with_calendar,
)
from prorrata.functions.calendar import month_of
from prorrata.functions.money import TOTAL_TYPE
from prorrata.functions.text import first_matching_label
from prorrata.operators.joins import salted_join
from prorrata.sources.books import Books
from prorrata.sources.scratch import materialize

# Minimum IQR for each feature: 10% of the amount, and 3 days.
MIN_SPREAD = {"size": 0.1, "day": 3.0}
# Units with fewer payments than this, and payments with no unit, fall back to the global profile.
MIN_HISTORY = 5
# Score for a feature that cannot be computed: a null date, or a null or non-positive amount.
UNMEASURABLE_SCORE = 10.0


def build_payment_features(books: Books) -> DataFrame:
    """Return payments with `day`, a reference amount (`yardstick`) and the log ratio to it (`size`)."""
    month = col("month")
    building_window = Window.partitionBy("id_consorcio")
    billed_months = get_billed_months(books).where(col("charged") > 0)
    # Forward-fill months with no charges. Outside the billed range, use the nearest billed month.
    fill_until = coalesce(lead(month).over(building_window.orderBy(month)) - 1, month)
    filled_months = billed_months.withColumn("until", fill_until).select(
        "id_consorcio", explode(sequence(month, "until")).alias("month"), "charged"
    )
    units = with_calendar(
        books.units.where(col("coeficiente") > 0), filled_months, "charged"
    )
    calendar_months = map_keys("calendar")
    nearest_month = least(
        greatest(month_of("fecha"), array_min(calendar_months)),
        array_max(calendar_months),
    )
    amount_due = (
        get_calendar_entry(nearest_month)["charged"].cast("double")
        * col("coeficiente")
        / 100
    )
    # When the amount due is unknown, fall back to the typical order of magnitude of all payments.
    fallback_amount = (
        books.money_in().payments.agg(exp(avg(rint(log("importe"))))).scalar()
    )
    return (
        salted_join(books.payments, units, "id_uf")
        .withColumn("yardstick", coalesce(amount_due, fallback_amount, lit(1.0)))
        .select(
            "id",
            "id_uf",
            "fecha",
            "importe",
            "yardstick",
            log(col("importe") / col("yardstick")).alias("size"),
            dayofmonth("fecha").cast("double").alias("day"),
        )
    )


def score_anomalies(books: Books) -> DataFrame:
    """Return each payment with its unit's typical values, an anomaly `score` and the main `reason`."""
    features = materialize(build_payment_features(books))
    # Round to 3 decimals to reduce cardinality, so exact quartiles need little memory.
    quartiles = struct(
        *(
            percentile(rint(col(name) * 1000) / 1000, [0.25, 0.5, 0.75]).alias(name)
            for name in MIN_SPREAD
        )
    )
    profiles = (
        features.groupBy("id_uf")
        .agg(
            quartiles.alias("profile"), least(*map(count, MIN_SPREAD)).alias("history")
        )
        .where(col("history") >= MIN_HISTORY)
    )
    payments_with_profile = salted_join(features, profiles, "id_uf").withColumn(
        "profile", coalesce("profile", features.agg(quartiles).scalar())
    )

    def score_feature(feature: str) -> Column:
        q1, median, q3 = (col("profile")[feature][i] for i in range(3))
        iqr = greatest(q3 - q1, lit(MIN_SPREAD[feature]))
        return coalesce(F.abs(col(feature) - median) / iqr, lit(UNMEASURABLE_SCORE))

    amount_score = score_feature("size")
    timing_score = score_feature("day")
    usual_amount = col("yardstick") * exp(col("profile.size")[1])
    reasons = {
        "NO_AMOUNT": isnull("importe"),
        "NOT_POSITIVE": col("importe") <= 0,
        "NO_DATE": isnull("fecha"),
        "AMOUNT": amount_score >= timing_score,
    }
    return payments_with_profile.select(
        "id",
        "id_uf",
        "fecha",
        "importe",
        usual_amount.try_cast(TOTAL_TYPE).alias("usual_amount"),
        col("profile.day")[1].cast("int").alias("usual_day"),
        amount_score.alias("amount_score"),
        timing_score.alias("timing_score"),
        hypot(amount_score, timing_score).alias("score"),
        first_matching_label(reasons, default="TIMING").alias("reason"),
    )
