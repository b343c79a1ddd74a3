"""Predict the probability that a unit misses the first due date of its next statement."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    desc,
    greatest,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from prorrata.accounts.billed import get_statement_months
from prorrata.accounts.paid import aggregate_payments_by_unit
from prorrata.functions.calendar import month_of, month_start
from prorrata.sources.books import Books
from prorrata.sources.scratch import materialize
from prorrata.sources.store import Store

log = logging.getLogger(__name__)

# Default feature values for units with no history. All features are discretized by rounding, which
# limits the training set to tens of thousands of distinct rows.
FEATURE_DEFAULTS = {
    "late_last_month": 0.5,
    "silent_last_month": 0.0,
    "late_share_3_months": 0.5,
    "late_share_12_months": 0.5,
    "usual_days_late": 0.0,
}
DAYS_LATE_LIMIT = 10


def build_late_labels(books: Books) -> DataFrame:
    """Label each unit-month that has a first due date as `late` if nothing was paid by that date."""
    due_dates = books.units.join(get_statement_months(books), "id_consorcio")
    monthly_payments = aggregate_payments_by_unit(
        books.money_in(), month=month_of("fecha")
    )
    lookahead_window = Window.partitionBy("id_uf").orderBy(desc("month"))
    is_on_time = F.min("first_paid").over(lookahead_window) <= col("first_due")
    return (
        due_dates.join(monthly_payments, ["id_uf", "month"], "full")
        .withColumn("late", ~is_on_time.eqNullSafe(True))
        .dropna(subset="first_due")
        .select("id_uf", "month", "first_due", "first_paid", "late")
    )


def with_history_features(labels: DataFrame) -> DataFrame:
    """Add features to the output of `build_late_labels`, using only each unit's prior months."""
    unit_window = Window.partitionBy("id_uf").orderBy("month")

    def trailing_mean(value: Column, num_months: int, decimals: int) -> Column:
        return F.round(
            avg(value.cast("int")).over(unit_window.rowsBetween(-num_months, -1)),
            decimals,
        )

    is_late = col("late")
    is_unpaid = isnull("first_paid")
    days_late = datediff("first_paid", "first_due")
    clipped_days_late = greatest(
        least(days_late, lit(DAYS_LATE_LIMIT)), lit(-DAYS_LATE_LIMIT)
    )
    features = {
        "late_last_month": trailing_mean(is_late, 1, decimals=0),
        "silent_last_month": trailing_mean(is_unpaid, 1, decimals=0),
        "late_share_3_months": trailing_mean(is_late, 3, decimals=1),
        "late_share_12_months": trailing_mean(is_late, 12, decimals=1),
        "usual_days_late": trailing_mean(
            when(~is_unpaid, clipped_days_late), 12, decimals=0
        ),
    }
    examples = labels.withColumns(features).fillna(FEATURE_DEFAULTS)
    return examples.select("id_uf", "month", "late", *FEATURE_DEFAULTS)


def fit(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on distinct `with_history_features` rows, weighted by frequency."""
    # Add one late and one on-time example with default features so the fit is defined for any input.
    prior = examples.sparkSession.range(2).select(
        (col("id") == 1).alias("late"),
        *(lit(default).alias(name) for name, default in FEATURE_DEFAULTS.items()),
    )
    example_counts = (
        examples.select(*prior.columns).union(prior).groupBy(*prior.columns).count()
    )
    sorted_examples = materialize(
        example_counts.repartition(1).sortWithinPartitions(*prior.columns)
    )
    train_df = _with_feature_vector(sorted_examples).withColumn(
        "label", col("late").cast("double")
    )
    return LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(train_df)


def score(model: LogisticRegressionModel, unit_features: DataFrame) -> DataFrame:
    """Predict the `risk` for each `id_uf` from the output of `with_history_features`."""
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return model.transform(_with_feature_vector(unit_features)).select("id_uf", risk)


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*FEATURE_DEFAULTS)))


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC, and the mean squared error of both the model and a constant baseline."""
    risk = col("risk")
    late = col("late")
    on_time = col("punctual")
    counts_by_risk = scored.groupBy(risk).agg(
        F.sum(late.cast("double")).alias("late"),
        F.sum((~late).cast("double")).alias("punctual"),
    )
    # The unpartitioned window is safe: it has at most one row per distinct feature combination.
    negatives_below = F.sum(on_time).over(Window.orderBy(risk)) - on_time / 2
    num_units = F.sum(late + on_time)
    num_pairs = F.sum(late) * F.sum(on_time)
    return counts_by_risk.withColumn("outranked", negatives_below).agg(
        try_divide(F.sum(late * col("outranked")), num_pairs).alias("auc"),
        (F.sum(late * (1 - risk) ** 2 + on_time * risk**2) / num_units).alias(
            "squared_error"
        ),
        (num_pairs / num_units**2).alias("constant_squared_error"),
    )


def score_late_payment_risk(books: Books, store: Store, month: int) -> DataFrame:
    """Train on the data available before `month`, save the model, and use it to score that month."""
    cutoff = month_start(month)
    books_at_cutoff = books.where(
        pago=(col("fecha") < cutoff) & (col("recibido") < cutoff)
    )
    examples = materialize(
        with_history_features(build_late_labels(books_at_cutoff.through(month)))
    )
    model = fit(examples.where(col("month") < month))
    store.publish("late_risk_model", export={"late_risk_model": model.save})

    (model_path,) = store.paths("late_risk_model")
    is_target_month = col("month") == month
    predictions = score(
        LogisticRegressionModel.load(model_path), examples.where(is_target_month)
    )
    labels = (
        build_late_labels(books.since(month))
        .where(is_target_month)
        .select("id_uf", "late")
    )
    scored = store.save("late_risk_scores", predictions.join(labels, "id_uf"))
    log.info(
        "Late payment risk: %s",
        store.save("late_risk_quality", evaluate_predictions(scored)).first(),
    )
    return scored
