"""Predict domain probabilities with a naive Bayes classifier over hashed words, in pure Spark SQL."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from prorrata.llm.corpus import select_id_and_text
from prorrata.llm.sampling import SampleLimits, stratified_sample
from prorrata.sources.scratch import materialize

NUM_BUCKETS = 1 << 15
# Smooth each domain's word frequencies with the global frequencies to avoid zero probabilities.
BACKGROUND_WEIGHT = 0.1
DEFAULT_DOMAIN = "all"


@dataclass(frozen=True)
class DomainClassifier:
    """A trained naive Bayes model.

    `evidence` has one row per `bucket` (at most `NUM_BUCKETS`), with a log-likelihood per domain.
    """

    domains: list[str]
    log_priors: list[float]
    evidence: DataFrame


def train_domain_classifier(
    labelled_df: DataFrame, limits: SampleLimits = SampleLimits(rows=4_000)
) -> DomainClassifier:
    """Train a classifier to predict `domain` from `text`, using a sample capped by `limits`.

    No other columns are read. Rows with no domain or no words are ignored. If no rows remain, the
    classifier falls back to the single domain `all`.
    """
    non_blank_df = labelled_df.where(col("text").rlike(r"\S"))
    training_df = non_blank_df.select("text", col("domain").cast("string"))
    sample_df = materialize(stratified_sample(training_df, "domain", limits))
    totals_df = sample_df.groupBy("label").agg(
        F.sum("weight"), F.sum(size(_tokenize()))
    )
    domains, row_counts, word_counts = zip(
        *sorted(totals_df.collect()) or [(DEFAULT_DOMAIN, 1, 1)]
    )

    global_freq = F.count("*") / sum(word_counts)
    frequencies = [
        (1 - BACKGROUND_WEIGHT) * count_if(col("label") == domain) / total
        + BACKGROUND_WEIGHT * global_freq
        for domain, total in zip(domains, word_counts)
    ]
    log_likelihoods_df = (
        _explode_word_buckets(sample_df, "label")
        .groupBy("bucket")
        .agg(array(*map(log, frequencies)).cast("array<float>").alias("evidence"))
    )
    log_priors = [math.log(count / sum(row_counts)) for count in row_counts]
    return DomainClassifier(list(domains), log_priors, materialize(log_likelihoods_df))


def predict_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return each document's `doc_id`, word count (`n_tokens`) and `posteriors` in domain order.

    Words are far from independent, so the log-likelihood of n words is divided by sqrt(n). A text
    with no known words gets the priors, and rows that share an id are treated as one text.
    """
    domain_indices = range(len(classifier.domains))
    log_likelihoods_df = (
        _explode_word_buckets(select_id_and_text(docs), "doc_id")
        .join(broadcast(classifier.evidence), "bucket", "left")
        .groupBy("doc_id")
        .agg(
            F.count("bucket").alias("n_tokens"),
            *(F.sum(col("evidence")[k]).alias(f"sum_{k}") for k in domain_indices),
        )
    )
    damping = sqrt(greatest("n_tokens", lit(1)))
    scores = [
        coalesce(f"sum_{k}", lit(0.0)) / damping + classifier.log_priors[k]
        for k in domain_indices
    ]
    odds = transform("scores", lambda score: exp(score - array_max("scores")))
    total = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    return (
        log_likelihoods_df.withColumn("scores", array(*scores))
        .withColumn("odds", odds)
        .select(
            "doc_id",
            "n_tokens",
            transform("odds", lambda x: x / total).alias("posteriors"),
        )
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower("text"), lit(r"\S+"), 0)


def _explode_word_buckets(docs: DataFrame, key_col: str) -> DataFrame:
    """Return one row per word with its hash `bucket`. A text with no words gets one null bucket."""
    words_df = docs.select(key_col, explode_outer(_tokenize()).alias("word"))
    bucket = when(isnotnull("word"), xxhash64("word").bitwiseAND(NUM_BUCKETS - 1))
    return words_df.select(key_col, bucket.alias("bucket"))
