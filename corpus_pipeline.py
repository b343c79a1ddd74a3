"""Five-stage pipeline that turns raw documents into a sharded training mixture.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All stages
except the last preserve the input schema. See each stage's operator for how it handles nulls, empty
text, duplicate rows and extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prorrata.llm.decontamination import drop_contaminated
from prorrata.llm.domain_classifier import train_domain_classifier
from prorrata.llm.jaccard_join import drop_near_duplicates
from prorrata.llm.language_id import drop_rejected, train_language_model
from prorrata.llm.mixing import MixtureConfig, resample_corpus
from prorrata.llm.queries import NUM_SHARDS, read_table
from prorrata.llm.sharding import assign_shards
from prorrata.sources.scratch import keeps_only_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no confident match to a corpus language."""
    return drop_rejected(docs, train_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Output ids are unique."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and languages to keep 75% of all tokens, without upsampling."""
    classifier = train_domain_classifier(docs.withColumn("domain", col("lang")))
    return resample_corpus(docs, classifier, MixtureConfig(max_rate=1.0, fill=0.75))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a `shard` and a `slot` within that shard."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_targets),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return docs
