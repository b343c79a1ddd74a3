"""Exact Jaccard similarity self-join on word shingles, grouping documents by connected component.

1. Documents with identical shingles are deduplicated into one set.
2. Shingles are counted across all sets and sorted by ascending frequency. A set whose prefix
   contains only shingles unique to it cannot match any other set. This prunes most sets.
3. Sets of equal size that differ only in their unique shingles are equivalent, such as pages
   generated from one template. They match the same sets, so each equivalence class is reduced to
   one representative (its `leader`).
4. Representatives are partitioned into blocks of bounded size, colocating similar sets. Each probes
   the blocks whose posting lists pass the length and position filters for one of its prefix shingles.
5. A block and a bounded subset of its probes form a tile, which `set_skipping` joins in one task.

Matching pairs (links) are never materialized as rows. Near duplicates that are not equivalent are
spread over as many tiles as needed, though counting their links exactly takes time linear in the
number of links. Shingles are compared by 64-bit hash: for two texts of a million words, the
collision probability is 5e-8.
"""

from __future__ import annotations

from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    lit,
    log2,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from prorrata.llm.corpus import (
    semi_join_ids,
    select_id_and_text,
    select_texts_by_unique_id,
    deduplicate_by_id,
    anti_join_ids,
)
from prorrata.llm.ragged import RaggedArray
from prorrata.llm.set_skipping import join_tile
from prorrata.llm.tasks import map_slices
from prorrata.llm.words import STRICT_TOKENIZER, hash_words, build_shingle_sets
from prorrata.operators.graph import connected_components
from prorrata.operators.joins import lookup_join
from prorrata.sources.scratch import keeps_only_result, materialize

# The pruning pass samples this multiple of the fraction of shingles that a prefix covers.
PREFIX_MARGIN = 1.4
BLOCK_SHINGLES = 500_000
# Fixed overhead added to each set's shingle count, which limits the number of tiny sets per tile.
SET_WEIGHT = 100


def find_similarity_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's set contains its
    distinct shingles of `width` words, or the whole sequence if it is shorter. Two documents are
    linked if their Jaccard similarity is at least `threshold`, and `component_id` is the minimum id
    in the connected component.

    Null texts and texts without words have an empty set and no links. Rows with a null id are
    dropped, rows are deduplicated by id (see `deduplicate_by_id`), other columns are ignored, and
    empty input gives empty output. A task holds about twice `block_shingles` shingles at a time;
    this setting does not affect the result.
    """
    return _compute_groups(
        select_texts_by_unique_id(docs), width, threshold, block_shingles
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document per group (see `find_similarity_groups`), with all columns."""
    docs = deduplicate_by_id(docs)
    groups = _compute_groups(select_id_and_text(docs), width, threshold, BLOCK_SHINGLES)
    return anti_join_ids(docs, groups.where("doc_id != component_id"))


@keeps_only_result
def _compute_groups(
    docs: DataFrame, width: int, similarity: float, block_shingles: int
) -> DataFrame:
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError("width must be positive and threshold in (0, 1]")
    threshold = Fraction(similarity).limit_denominator(10**6)
    doc_sets = _group_identical_sets(docs, width)
    sets = doc_sets.where("doc_id = set_id AND size > 0").drop("doc_id")
    sorted_sets = _sort_shingles_by_frequency(
        docs, _prune_isolated_sets(docs, sets, width, threshold), width, threshold
    )
    equivalent_sets = _group_equivalent_sets(sorted_sets, threshold)
    representatives = equivalent_sets.where("set_id = leader")
    tile_results = materialize(
        _build_tiles(representatives, sorted_sets, threshold, block_shingles)
        .join(representatives.drop("leader", "twin_links"), "set_id")
        .join(sorted_sets.select("set_id", "shingles"), "set_id")
        .groupBy("block", "share")
        .applyInArrow(
            lambda tile: join_tile(tile, threshold),
            "set_id bigint, root bigint, links bigint",
        )
    )
    # Equivalent sets that do not match each other are still connected through any set that
    # matches their representative.
    link_count = (zeroifnull("links") + col("twin_links")).alias("links")
    set_components = (
        lookup_join(
            equivalent_sets,
            _merge_tile_components(tile_results).withColumnRenamed("set_id", "leader"),
            "leader",
        )
        .select("set_id", coalesce("least", "leader").alias("least"), link_count)
        .where("links > 0")
    )
    return lookup_join(doc_sets, set_components, "set_id").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("least", "set_id").alias("component_id"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )


def _merge_tile_components(tile_results: DataFrame) -> DataFrame:
    """Return each linked set's total `links` and minimum connected id (`least`) across tiles."""
    edges = tile_results.where("set_id != root").selectExpr("set_id AS a", "root AS b")
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    min_ids = components.groupBy("component").agg(F.min("set_id").alias("least"))
    link_counts = tile_results.groupBy("set_id").agg(F.sum("links").alias("links"))
    return lookup_join(components, min_ids, "component").join(link_counts, "set_id")


def _hash_shingles(texts: pa.Array, width: int) -> RaggedArray:
    return build_shingle_sets(hash_words(STRICT_TOKENIZER.fold(texts)), width)


def _sample_shingles(docs: DataFrame, width: int, fraction: float = 1.0) -> DataFrame:
    """Return each document's `shingles` that fall in the lowest `fraction` of the hash range."""
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    def sample_batch(ids: pa.Array, texts: pa.Array) -> dict:
        sets = _hash_shingles(texts, width)
        return {
            "set_id": ids,
            "shingles": sets.where(sets.values <= max_hash).to_lists(np.int64),
        }

    return map_slices(docs, sample_batch, "set_id bigint, shingles array<bigint>")


def _min_required_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another set to match it."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")


@keeps_only_result
def _group_identical_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's set `size`, plus the number and minimum id of that set's `copies`."""

    def compute_digests(ids: pa.Array, texts: pa.Array) -> dict:
        sets = _hash_shingles(texts, width)
        digests = [blake2b(shingles, digest_size=16).digest() for shingles in sets]
        return {"doc_id": ids, "size": sets.sizes, "digest": digests}

    doc_digests = materialize(
        map_slices(docs, compute_digests, "doc_id bigint, size bigint, digest binary")
    )
    non_empty_docs = doc_digests.where("size > 0")
    sets = non_empty_docs.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"), count("*").alias("copies")
    )
    empty_docs = doc_digests.where("size = 0").withColumns(
        {"set_id": col("doc_id"), "copies": lit(1)}
    )
    return (
        lookup_join(non_empty_docs, sets, "digest")
        .unionByName(empty_docs)
        .drop("digest")
    )


def _prune_isolated_sets(
    docs: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Drop sets that provably have too many unique shingles to match any other set.

    Finding enough unique shingles to fill a prefix is sufficient, so only part of the hash range
    is counted. Sets that the sample cannot rule out proceed to the full count.
    """
    sample_fraction = PREFIX_MARGIN * float(1 - threshold)
    # A shingle is unique to a set if its document frequency equals that set's number of copies.
    unique_counts = (
        _sample_shingles(docs, width, sample_fraction)
        .select("set_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), count("*").alias("copies"))
        .groupBy("set_id", "copies")
        .agg(count("*").alias("own"))
    )
    max_overlap = col("size") - coalesce("own", lit(0))
    sets_with_counts = sets.join(unique_counts, ["set_id", "copies"], "left")
    return materialize(
        sets_with_counts.where(max_overlap >= _min_required_overlap(threshold)).drop(
            "own"
        )
    )


@keeps_only_result
def _sort_shingles_by_frequency(
    docs: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each set's shared `shingles` in global order, its `prefix` length and its `family`.

    Shingles are sorted by the integer log2 of their frequency, then by hash. `family` is the
    blocking key: the first of the prefix's most frequent shingles, which is usually the same for
    near duplicates.
    """
    candidate_docs = semi_join_ids(docs, sets.withColumnRenamed("set_id", "doc_id"))
    shingle_lists = materialize(_sample_shingles(candidate_docs, width))
    postings = shingle_lists.select("set_id", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().where("count > 1")
    ranks = frequencies.select("shingle", log2("count").cast("tinyint").alias("rank"))
    sorted_shingles = (
        lookup_join(postings, ranks, "shingle", "inner")
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("rank", "shingle"))).alias("shared"))
        .select("set_id", col("shared.rank"), col("shared.shingle").alias("shingles"))
    )
    prefix_length = (size("shingles") - _min_required_overlap(threshold) + 1).cast(
        "int"
    )
    most_frequent_pos = array_position("rank", element_at("rank", col("prefix"))).cast(
        "int"
    )
    return (
        sets.join(sorted_shingles, "set_id")
        .withColumn("prefix", prefix_length)
        .where("prefix > 0")
        .withColumn("family", element_at("shingles", most_frequent_pos))
        .drop("rank")
    )


def _group_equivalent_sets(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group sets into equivalence classes by size and shared shingles.

    Each set gets its class representative (`leader`), the class's total document count (`copies`)
    and its number of links to documents of other sets in the class (`twin_links`).
    """
    shared_count = size("shingles").cast("bigint").alias("shared")
    fingerprint = struct(xxhash64("shingles"), F.hash("shingles")).alias("likeness")
    sets = sorted_sets.select(
        "set_id", "size", "family", "copies", shared_count, fingerprint
    )
    classes = sets.groupBy("size", "likeness").agg(
        F.min("set_id").alias("leader"), F.sum("copies").alias("together")
    )
    numerator, denominator = threshold.as_integer_ratio()
    meets_threshold = (
        col("shared") * (numerator + denominator) >= 2 * col("size") * numerator
    )
    intra_class_links = when(
        meets_threshold, col("together") - col("copies")
    ).otherwise(0)
    return materialize(
        lookup_join(sets, classes, ["size", "likeness"])
        .withColumns({"twin_links": intra_class_links, "copies": col("together")})
        .drop("shared", "likeness", "together")
    )


def _build_tiles(
    representatives: DataFrame,
    sorted_sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Assign sets to the index (`hosts`) and probe (`visits`) sides of each (`block`, `share`) tile.

    Every similar pair is compared in exactly one tile: the later set probes the earlier set's block.
    """
    set_blocks = _with_salt(representatives, "family", block_shingles)
    set_blocks = materialize(
        set_blocks.select("set_id", xxhash64("family", "share").alias("block"))
    )
    prefixes = sorted_sets.select(
        "set_id",
        "size",
        size("shingles").cast("bigint").alias("shared"),
        F.slice("shingles", 1, col("prefix")).alias("prefix"),
    )
    # Position filter: the largest set that can still match using the shingles from this position on.
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = expr(
        f"(shared - position) * {numerator + denominator} div {numerator} - size"
    )
    postings = (
        prefixes.join(set_blocks, "set_id")
        .select("*", posexplode("prefix").alias("position", "shingle"))
        .select("shingle", "set_id", "size", "block", max_match_size.alias("reach"))
    )
    posting_bounds = (
        postings.where("reach >= size")
        .groupBy("shingle", "block")
        .agg(F.min("size").alias("smallest"), F.max("reach").alias("farthest"))
    )
    probes = materialize(
        lookup_join(postings.drop("block"), posting_bounds, "shingle", "inner")
        .where("smallest <= least(size, reach) AND size <= farthest")
        .select("set_id", "size", "block")
        .distinct()
    )
    probes = _with_salt(probes, "block", block_shingles).drop("size")
    indexed_sets = lookup_join(
        set_blocks, probes.select("block", "share").distinct(), "block", "inner"
    )
    return (
        indexed_sets.withColumn("is_host", lit(True))
        .unionByName(probes.withColumn("is_host", lit(False)))
        .groupBy("set_id", "block", "share")
        .agg(
            bool_or("is_host").alias("hosts"), bool_or(~col("is_host")).alias("visits")
        )
    )


def _with_salt(sets: DataFrame, key: str, bucket_size: int) -> DataFrame:
    """Add a salt (`share`) that splits each key's sets into buckets of about `bucket_size` shingles."""
    n_buckets = ceil(F.sum(col("size") + SET_WEIGHT) / bucket_size).alias("shares")
    sets_with_counts = lookup_join(sets, sets.groupBy(key).agg(n_buckets), key)
    return sets_with_counts.withColumn(
        "share", pmod(xxhash64("set_id"), "shares")
    ).drop("shares")
