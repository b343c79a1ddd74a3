"""Ready-to-run jobs that apply each operator to Parquet tables with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from prorrata.llm.corpus import select_texts_by_unique_id, text_or_empty, uniform_hash
from prorrata.llm.decontamination import summarize_contamination
from prorrata.llm.domain_classifier import train_domain_classifier
from prorrata.llm.exact_dedup import find_duplicate_groups
from prorrata.llm.identifiers import IDENTIFIER_RULES
from prorrata.llm.jaccard_join import find_similarity_groups
from prorrata.llm.language_id import identify_languages, train_language_model
from prorrata.llm.mixing import compute_mixing_rates
from prorrata.llm.pii import sanitise
from prorrata.llm.sharding import assign_shards, document_shard
from prorrata.llm.token_counts import (
    longest_prefix_within,
    total_tokens,
    with_prefix_counts,
)
from prorrata.llm.token_store import read_token_store, write_token_store
from prorrata.llm.toxicity import score_toxicity, train_toxicity_model
from prorrata.sources.scratch import new_scratch_path

NUM_SHARDS = 16
TOKEN_LIMIT = 512
EOS_TOKEN_ID = 1


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``{name}.parquet`` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a row is in the holdout set, the 20% of ids excluded from training."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the retained document and the text's SHA-256."""
    docs = read_table(spark, data_dir)
    digests = select_texts_by_unique_id(docs).select(
        "doc_id", sha2("text", 256).alias("text_sha256")
    )
    return find_duplicate_groups(docs).join(digests, "doc_id")


def soft_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that balance both sources and predicted languages."""
    docs = read_table(spark, data_dir)
    return compute_mixing_rates(
        docs, train_domain_classifier(docs.withColumn("domain", col("lang")))
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, data_dir).withColumn("held_out", held_out())
    predictions = identify_languages(
        docs, train_language_model(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII identifier counts by kind and all of its redacted spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    identifiers = F.filter("spans", lambda span: span["kind"] != "term")
    return sanitise(read_table(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in IDENTIFIER_RULES),
        sha2(serialize_spans(identifiers), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains an item from the `benchmark` table."""
    return summarize_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def toxicity(
    spark: SparkSession, data_dir: str, max_labels: int = 1_000_000
) -> DataFrame:
    """Score each document's toxicity with a model trained on `labels`, excluding the holdout set.

    Labels are deduplicated, then uniformly sampled to about `max_labels` rows and broadcast to
    avoid shuffling text.
    """
    docs = read_table(spark, data_dir).select(
        "doc_id", "text", held_out().alias("held_out")
    )
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").cast("int")
    )
    labels = labels.where(~held_out() & col("toxic").isin(0, 1)).distinct()
    sampled_labels = labels.where(
        uniform_hash(col("doc_id")) * labels.count() < max_labels
    )
    labelled_docs = docs.join(broadcast(sampled_labels), "doc_id")
    return score_toxicity(docs, train_toxicity_model(labelled_docs)).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the number of characters that fit in 512 tokens."""
    return with_prefix_counts(read_table(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, Jaccard similarity >= 0.8)."""
    return find_similarity_groups(read_table(spark, data_dir))


def jump_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after adding a 17th."""
    text_bytes = text_or_empty().cast("binary")
    doc_metadata = read_table(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(doc_metadata, NUM_SHARDS).withColumn(
        "grown_shard", document_shard(NUM_SHARDS + 1)
    )


def token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token ids, read it back and return each document's location and checksum."""
    path = output_dir or new_scratch_path(spark, "tokens")
    write_token_store(read_table(spark, data_dir), path, EOS_TOKEN_ID)
    return (
        read_token_store(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
