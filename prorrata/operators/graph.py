"""Connected components and shortest paths. Each iteration is saved to the checkpoint directory."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from prorrata.operators.joins import lookup_join
from prorrata.operators.merge import find_duplicate_keys
from prorrata.sources.scratch import keeps_only_result, materialize


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the bigint edges `a`-`b` with its `component`, a member node's id.

    Each iteration contracts every node into a neighbour chosen by a reseeded hash. This shrinks
    any graph, including long chains, by a constant factor on average, so the number of iterations
    is logarithmic in its size
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions: list[DataFrame] = []
    edges = materialize(edges)
    while not contractions or not edges.isEmpty():
        contractions.append(
            materialize(_contract_local_components(edges, seed=len(contractions)))
        )
        for endpoint in ("a", "b"):
            edges = edges.withColumnRenamed(endpoint, "node").join(
                contractions[-1], "node"
            )
            edges = edges.drop("node").withColumnRenamed("component", endpoint)
        canonical_edges = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.where(F.col("a") != F.col("b")).distinct())

    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = contraction.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _contract_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-hash node reachable within a single edge partition."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        a, b, hash_a, hash_b = (
            col.to_numpy() for col in pa.Table.from_batches(batches).columns
        )
        nodes, first_idx, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hashes = np.r_[hash_a, hash_b][first_idx]
        hash_order = np.argsort(hashes, kind="stable")
        nodes = nodes[hash_order]
        hashes = hashes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            [nodes, nodes[root], hashes[root]], ["node", "component", "hash"]
        )

    symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
    return (
        symmetric_edges.hint("rebalance", "a")
        .select("a", "b", xxhash64("a", lit(seed)), xxhash64("b", lit(seed)))
        .mapInArrow(find_local_roots, "node bigint, component bigint, hash bigint")
        .groupBy("node")
        .agg(min_by("component", "hash").alias("component"))
    )


@keeps_only_result
def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` and its distance in `hops` for each reachable `node`.

    Ties go to the lowest source id. Two nodes are one hop apart if they share a `hub` in
    `memberships`. The breadth-first search traverses hubs, so a hub of n nodes produces n rows
    rather than n squared.
    """
    members = memberships.select("node", "hub").distinct()
    members = materialize(
        lookup_join(members, find_duplicate_keys(members, ["hub"]), "hub", "left_semi")
    )
    frontiers = [materialize(sources.select("node", F.col("node").alias("source")))]
    min_source = F.min("source").alias("source")
    while not frontiers[-1].isEmpty():
        hubs = members.join(frontiers[-1], "node").groupBy("hub").agg(min_source)
        neighbours = (
            lookup_join(members, hubs, "hub", "inner").groupBy("node").agg(min_source)
        )
        # An already visited neighbour can only be in the previous or current frontier.
        visited = reduce(DataFrame.union, frontiers[-2:])
        frontiers.append(materialize(neighbours.join(visited, "node", "left_anti")))
    with_hops = (df.withColumn("hops", lit(hops)) for hops, df in enumerate(frontiers))
    return reduce(DataFrame.union, with_hops)
