"""Tests for the generic operators against brute-force references and under key skew."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lit,
    nullifzero,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from prorrata.operators import fuzzy, graph, joins, merge, ordered, ranking, series
from tests.compare import get_physical_plan, collect_sorted_tuples

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_rows(spark, num_rows):
    """Build a skewed DataFrame: half the rows have key 0, the rest span 50 keys and null."""
    key = when(col("id") % 2 == 0, 0).otherwise(nullifzero(F.hash("id") % 26))
    value = nullifzero(F.hash("id", lit(1)) % 5)
    day = nullifzero(F.hash("id", lit(2)) % 3)
    return spark.range(num_rows, numPartitions=8).withColumns(
        {"key": key, "day": day, "value": value}
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_native_window_functions(spark, keys):
    skewed_df = make_skewed_rows(spark, 5000)
    result_df = ordered.with_window_measures(
        skewed_df,
        keys,
        ["day", "id"],
        number=ordered.row_number(),
        running=ordered.running_sum("value"),
        whole=ordered.group_sum("value"),
        previous=ordered.max_before(struct("day", "id")),
    )
    window = Window.partitionBy(*keys).orderBy("day", "id")
    expected_df = skewed_df.select(
        "id",
        row_number().over(window),
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy(*keys)),
        lag("id").over(window),
    )
    columns = ("id", "number", "running", "whole", "previous.id")
    assert collect_sorted_tuples(result_df, *columns) == sorted(expected_df.collect())


def test_window_measures_support_large_shuffle_partition_count(spark, configure):
    configure({"spark.sql.shuffle.partitions": "20000"})
    numbered_df = ordered.with_window_measures(
        spark.range(300), [], ["id"], number=ordered.row_number()
    )
    assert collect_sorted_tuples(numbered_df) == [(n, n + 1) for n in range(300)]


def test_window_measures_distribute_hot_key_across_partitions(spark, configure):
    configure({**NO_COALESCING, "spark.sql.shuffle.partitions": "16"})
    skewed_df = make_skewed_rows(spark, 40_000)
    numbered_df = ordered.with_window_measures(
        skewed_df, ["key"], ["id"], number=ordered.row_number()
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in numbered_df.select(
            spark_partition_id(), "number"
        ).collect()
    )
    assert max(partition_sizes.values()) < 40_000 / 6


def test_lookup_join_allows_aqe_to_split_skewed_partitions(spark, configure):
    configure(
        {
            **NO_BROADCASTS,
            **NO_COALESCING,
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    skewed_df = make_skewed_rows(spark, 60_000)
    joined_df = joins.lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    rows = joined_df.select(spark_partition_id(), "*").collect()
    assert len(rows) == 60_000
    assert max(Counter(row[0] for row in rows).values()) < 60_000 / 5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = make_skewed_rows(spark, 500)
    lookup_df = spark.sql(
        "FROM VALUES (0, 'a'), (0, 'b'), (3, 'c'), (NULL, 'd') AS t(key, name)"
    )
    expected = collect_sorted_tuples(skewed_df.join(lookup_df, "key", how))
    assert (
        collect_sorted_tuples(joins.salted_join(skewed_df, lookup_df, "key", how))
        == expected
    )
    assert joins.salted_join(skewed_df.where("id < 0"), lookup_df, "key", how).isEmpty()


def test_salted_join_distributes_hot_and_null_keys_without_aqe(spark, configure):
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    configure({**NO_BROADCASTS, **no_aqe_conf})
    skewed_df = make_skewed_rows(spark, 30_000).withColumn(
        "key", when(col("id") % 3 > 0, col("key"))
    )
    joined_df = joins.salted_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "count").collect()
    )
    assert (
        partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 30_000 / 6
    )


@pytest.mark.parametrize("parents, is_broadcast", [(5, True), (6, False)])
def test_parent_ids_are_broadcast_only_within_threshold(
    spark, configure, monkeypatch, parents, is_broadcast
):
    configure(NO_BROADCASTS)
    monkeypatch.setattr(joins, "MOST_IDS_TO_BROADCAST", 5)
    filtered_df = joins.filter_by_parent_ids(
        spark.range(100), spark.range(parents), "id"
    )
    assert ("Broadcast" in get_physical_plan(filtered_df)) == is_broadcast
    assert filtered_df.count() == parents


def test_top_k_applies_partial_limit_before_shuffle(spark, configure):
    configure(NO_BROADCASTS)
    joined_df = make_skewed_rows(spark, 1000).join(
        spark.range(26).selectExpr("int(id) AS key"), "key"
    )
    top_df = ranking.top_k(joined_df, 2, [desc("id")], per=["key"])
    assert collect_sorted_tuples(top_df.where("key = 0"), "puesto", "id") == [
        (1, 998),
        (2, 996),
    ]
    assert "2, Partial" in get_physical_plan(top_df)


def test_upsert_overwrites_with_nulls_and_keeps_other_columns(spark):
    target_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y")], ["id", "given", "own"]
    )
    changes_df = spark.createDataFrame([(2, None), (3, "c")], ["id", "given"])
    merged_df = merge.upsert(target_df, changes_df, "id")
    assert collect_sorted_tuples(merged_df) == [
        (1, "a", "x"),
        (2, None, "y"),
        (3, "c", None),
    ]
    assert collect_sorted_tuples(
        merge.upsert(merged_df, changes_df, "id")
    ) == collect_sorted_tuples(merged_df)
    with pytest.raises(Exception, match="more than one change"):
        merge.upsert(target_df, changes_df.union(changes_df), "id").collect()


def test_generated_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(500).selectExpr("id AS name", "if(id < 100, id, NULL) AS id")
    existing_id_dfs = (spark.range(100), spark.range(2**40, 2**40 + 1))
    filled_rows = collect_sorted_tuples(
        merge.fill_missing_ids(df, "id", ["name"], *existing_id_dfs)
    )
    assert filled_rows[:100] == [(n, n) for n in range(100)]
    assert len({new_id for _, new_id in filled_rows[100:] if new_id > 2**40}) == 400
    assert (
        collect_sorted_tuples(
            merge.fill_missing_ids(df.repartition(7), "id", ["name"], *existing_id_dfs)
        )
        == filled_rows
    )


def test_as_of_join_never_looks_ahead(spark):
    quotes_df = spark.createDataFrame(
        [(date(2025, 1, 3), 1), (date(2025, 1, 9), 2)], "on date, x int"
    )
    expected = {
        None: None,
        date(2025, 1, 2): None,
        date(2025, 1, 3): 1,
        date(2025, 1, 8): 1,
    }
    expected |= {date(2025, 1, 9): 2, date(2999, 1, 1): 2}
    days_df = spark.createDataFrame([(day,) for day in expected], "day date")
    assert (
        dict(
            collect_sorted_tuples(
                series.join_as_of(days_df, "day", quotes_df, "on"), "day", "x"
            )
        )
        == expected
    )
    assert (
        series.join_as_of(days_df, "day", quotes_df.limit(0), "on").dropna().isEmpty()
    )


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_fuzzy_join_matches_brute_force_comparison(spark):
    rng, alphabet = Random(5), "abcdefghijñ𝒳 "

    def add_typos(word):
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(word) + 1)
            end = start + rng.randrange(2)
            word = word[:start] + rng.choice(["", *alphabet[-4:]]) + word[end:]
        return word

    lengths = [
        1,
        2,
        3,
        5,
        12,
        90,
        *range(fuzzy.LONG_TEXT_THRESHOLD - 2, fuzzy.LONG_TEXT_THRESHOLD + 5),
    ]
    reference_words = {
        "".join(rng.choices(alphabet, k=length)) for length in lengths * 2
    }
    query_words = {
        add_typos(word) for word in sorted(reference_words) for _ in range(8)
    }
    matches_df = fuzzy.fuzzy_join(
        spark.createDataFrame([(word,) for word in query_words], "typed string"),
        spark.createDataFrame([(word,) for word in reference_words], "known string"),
    )
    pairs = (
        (a, b, edit_distance(a, b))
        for a in query_words
        for b in reference_words
        if abs(len(a) - len(b)) < 3
    )
    assert collect_sorted_tuples(matches_df) == sorted(
        pair for pair in pairs if pair[2] <= 2
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark, configure):
    configure(NO_COALESCING)
    chain = [(n, n + 1) for n in range(400)]
    star = [(2**40, 1000 + n) for n in range(300)]
    ring = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    edges_df = spark.createDataFrame(chain + star + ring, "a bigint, b bigint")
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_tuples(
        graph.connected_components(edges_df), "node", "component"
    ):
        nodes_by_component[component].add(node)
    expected = [
        {node for edge in subgraph for node in edge} for subgraph in (ring, star, chain)
    ]
    assert sorted(nodes_by_component.values(), key=len) == expected


def test_nearest_source_prefers_fewer_hops_then_the_lowest_id(spark):
    path = [(node, hub) for hub in range(10) for node in (hub, hub + 1)]
    memberships_df = spark.createDataFrame(
        [*path, (20, 3), (30, 77)], "node bigint, hub bigint"
    )
    sources_df = spark.createDataFrame([(0,), (10,), (40,)], "node bigint")
    expected = [(n, min(n, 10 - n), 0 if n <= 5 else 10) for n in range(11)]
    actual = collect_sorted_tuples(
        graph.nearest_sources(memberships_df, sources_df), "node", "hops", "source"
    )
    assert actual == [*expected, (20, 4, 0), (40, 0, 40)]
