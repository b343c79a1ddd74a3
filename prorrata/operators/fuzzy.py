"""An exact edit-distance join that avoids a cross join.

Each string gets blocking signatures such that any two strings within the distance threshold share
at least one. An equi-join on the signatures generates candidate pairs, and the Levenshtein
distance is computed only for those.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    getbit,
    length,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    split,
    xxhash64,
)

from prorrata.operators.layout import repartition_for_fanout

MAX_EDITS = 2
LONG_TEXT_THRESHOLD = 48
NUM_CHARACTER_CLASSES = 10


def fuzzy_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Match strings from two single-column DataFrames within `MAX_EDITS`, adding `distance`."""
    (left_col,), (right_col,) = left.columns, right.columns
    # Size estimates miss the signature fan-out, so force a sort-merge join to prevent a broadcast.
    candidates = _build_signatures(left).join(
        _build_signatures(right).hint("merge"), "_signature"
    )
    return (
        candidates.select(left_col, right_col)
        .distinct()
        .withColumn("distance", levenshtein(left_col, right_col, MAX_EDITS))
        .where(col("distance") >= 0)
    )


def _build_signatures(df: DataFrame) -> DataFrame:
    (text_col,) = df.columns
    df = repartition_for_fanout(df.distinct())
    short_df = df.where(length(text_col) <= LONG_TEXT_THRESHOLD + MAX_EDITS)
    long_df = df.where(length(text_col) > LONG_TEXT_THRESHOLD)
    return _position_deletion_signatures(short_df, text_col).unionByName(
        _class_deletion_signatures(long_df, text_col)
    )


def _position_deletion_signatures(df: DataFrame, text_col: str) -> DataFrame:
    """Hash every variant of a string with up to `MAX_EDITS` characters deleted.

    Matching strings share a variant because deleting the edited positions makes them equal.
    """
    variants = df.withColumns({"_variant": col(text_col), "_cut": lit(1)})
    for _ in range(MAX_EDITS):
        positions = sequence("_cut", length("_variant") + 1)
        variants = variants.withColumn("_cut", explode(positions)).withColumn(
            "_variant", overlay("_variant", lit(""), "_cut", 1)
        )
    return variants.select(text_col, xxhash64("_variant").alias("_signature"))


def _class_deletion_signatures(df: DataFrame, text_col: str) -> DataFrame:
    """Hash every variant of a string with `2 * MAX_EDITS` character classes deleted.

    Matching strings become equal once all characters in the edited classes are removed. An edit
    affects at most two classes, so the number of signatures is independent of string length.
    """
    class_subsets = combinations(range(NUM_CHARACTER_CLASSES), 2 * MAX_EDITS)
    masks = ", ".join(
        str(sum(1 << class_id for class_id in subset)) for subset in class_subsets
    )
    remaining_chars = F.filter(
        split(text_col, ""),
        lambda character: getbit(
            "_mask", pmod(F.hash(character), NUM_CHARACTER_CLASSES)
        )
        == 0,
    )
    masked = df.withColumn("_mask", explode(expr(f"array({masks})")))
    return masked.select(
        text_col, xxhash64("_mask", remaining_chars).alias("_signature")
    )
