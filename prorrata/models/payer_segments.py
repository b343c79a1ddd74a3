"""Segment payers with k-means on each unit's payment regularity, timing and split-payment rate."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, dayofmonth, lit

from prorrata.functions.calendar import month_of
from prorrata.session import run_concurrently
from prorrata.sources.books import Books
from prorrata.sources.scratch import materialize
from prorrata.sources.store import Store

HABIT_FEATURES = ("regularity", "timing", "splitting")
NUM_SEGMENTS = 5
LOOKBACK_MONTHS = 12
SEEDS = range(4)


def build_habit_features(books: Books, end_month: int) -> DataFrame:
    """Compute the three habit features (0 to 1) for units that paid in the year through `end_month`."""
    payments = (
        books.since(end_month - LOOKBACK_MONTHS + 1)
        .through(end_month)
        .money_in()
        .payments
    )
    return (
        payments.groupBy("id_uf", month_of("fecha"))
        .agg(count("*").alias("payments"), F.sum(dayofmonth("fecha")).alias("days"))
        .groupBy("id_uf")
        .agg(
            (count("*") / LOOKBACK_MONTHS).alias("regularity"),
            (F.sum("days") / F.sum("payments") / 31).alias("timing"),
            (count_if(col("payments") > 1) / count("*")).alias("splitting"),
        )
        .join(books.units, "id_uf", "left_semi")
    )


def fit(features: DataFrame) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    Trains on distinct feature vectors weighted by unit count. Two features have low cardinality
    and timing is rounded to 3 decimals, so there are at most 90,000 training rows.
    """
    feature_counts = (
        features.withColumn("timing", F.round("timing", 3))
        .groupBy(*HABIT_FEATURES)
        .count()
    )
    train_df = _with_feature_vector(
        materialize(feature_counts.repartition(1).sortWithinPartitions(*HABIT_FEATURES))
    )
    # Unlike the default solver, the row solver handles having fewer points than clusters.
    kmeans = KMeans(
        k=NUM_SEGMENTS,
        weightCol="count",
        predictionCol="segment",
        tol=1e-3,
        solver="row",
    )
    fit_tasks = (partial(kmeans.fit, train_df, {kmeans.seed: seed}) for seed in SEEDS)
    models = run_concurrently(features.sparkSession, fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost)


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*HABIT_FEATURES)))


def segment_payers(books: Books, store: Store, end_month: int) -> DataFrame:
    """Return each paying unit's features and segment. Save the model, centroids and segment sizes."""
    features = materialize(build_habit_features(books, end_month))
    if features.isEmpty():
        return features.withColumn("segment", lit(0))
    model = fit(features)
    segmented = model.transform(_with_feature_vector(features)).drop("features")
    centroids = segmented.groupBy("segment").agg(
        *(avg(name).alias(name) for name in HABIT_FEATURES), count("*").alias("units")
    )
    store.publish(
        "payer_segments",
        replace={"segment_centres": centroids},
        export={"segment_model": model.save},
    )
    return segmented
