"""Algorithms on the bipartite user-movie graph, in which each rating is an edge."""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.combine import union_tables
from halfstar.operators.features import rated
from halfstar.operators.lookup import Lookup, lookup, lookup_all
from halfstar.operators.profile import KEY_COLUMN_BY_KIND, activity_counts
from halfstar.parallel import map_concurrently
from halfstar.scratch import discard, materialize

log = logging.getLogger(__name__)


def compute_k_core(ratings: DataFrame, min_degree: int = 20) -> DataFrame:
    """Compute the k-core: the largest subgraph whose nodes all have degree ``min_degree`` or more.

    Returns ``kind``, ``id`` and ``n_links``. Nodes below the threshold are removed iteratively
    until none remain. Each iteration scans the edges once, and the edge table is compacted whenever
    half of its edges have been removed.
    """
    edges = materialize(rated(ratings).select("user_id", "movie_id").distinct())
    nodes, n_stored_edges = materialize(activity_counts(edges)), edges.count()
    is_low_degree = F.col("n") < min_degree
    while True:
        n_to_remove, degree_sum = nodes.agg(
            F.count_if(is_low_degree), F.sum("n")
        ).first()
        if not n_to_remove:
            discard(edges)
            return nodes.withColumnRenamed("n", "n_links")
        if degree_sum <= n_stored_edges:
            node_filters = [
                Lookup(_ids(nodes, kind), key, "inner")
                for kind, key in KEY_COLUMN_BY_KIND.items()
            ]
            previous = edges
            edges = materialize(lookup_all(edges, node_filters))
            n_stored_edges = degree_sum // 2
            discard(previous)
        log.info("peeling %d nodes off %d stored links", n_to_remove, n_stored_edges)

        updates = union_tables(
            [
                nodes.filter(~is_low_degree),
                _neighbours_of_removed_nodes(edges, nodes.filter(is_low_degree)),
            ]
        )
        # A removed node no longer has an ``n``, so its updated degree is null.
        degrees = updates.groupBy("kind", "id").agg(F.expr("max(n) - count(lost) AS n"))
        previous, nodes = nodes, materialize(degrees.filter("n > 0"))
        discard(previous)


def _ids(nodes: DataFrame, kind: str) -> DataFrame:
    return nodes.filter(F.col("kind") == kind).select(
        F.col("id").alias(KEY_COLUMN_BY_KIND[kind])
    )


def _neighbours_of_removed_nodes(
    edges: DataFrame, removed_nodes: DataFrame
) -> DataFrame:
    """For each edge with exactly one endpoint in ``removed_nodes``, return the other endpoint."""
    removal_flags = [
        Lookup(_ids(removed_nodes, kind).withColumn(f"{kind}_leaves", F.lit(True)), key)
        for kind, key in KEY_COLUMN_BY_KIND.items()
    ]
    cut_edges = lookup_all(edges, removal_flags).filter(
        "user_leaves IS DISTINCT FROM movie_leaves"
    )
    return cut_edges.selectExpr(
        "if(user_leaves, 'movie', 'user') AS kind",
        "if(user_leaves, movie_id, user_id) AS id",
        "true AS lost",
    )


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return one row per connected component, with its lowest user ID and its size counts.

    Each user is first contracted into one of their movies. Then, in each iteration, every node is
    labelled with the first node among itself and its neighbours in a new random order, and nodes
    with the same label are merged (Bögeholz, Brand and Todor, 2020). The graph shrinks by a
    constant factor each time, so even long paths need few iterations. Counts are summed as the
    nodes merge.
    """
    pairs = rated(ratings).select("user_id", "movie_id")
    by_user = pairs.groupBy("user_id")
    users = materialize(
        by_user.agg(F.min("movie_id").alias("node"), F.count("*").alias("n"))
    )
    edges = _build_edges(lookup(pairs, users.drop("n"), "user_id"), "node", "movie_id")
    nodes = union_tables(
        [
            users.selectExpr(
                "node", "user_id AS first_user_id", "1L AS n_users", "n AS n_ratings"
            ),
            pairs.select("movie_id")
            .distinct()
            .selectExpr("movie_id AS node", "1L AS n_movies"),
        ]
    )

    stale_tables = [users]
    for iteration in count():
        nodes, edges = map_concurrently(
            ratings.sparkSession, materialize, [_merge(nodes), edges]
        )
        discard(*stale_tables)
        if edges.isEmpty():
            log.info("components found after %d contractions", iteration)
            return nodes.drop("node")

        labels = materialize(label_by_min_hash_neighbour(edges, iteration))
        stale_tables = [nodes, edges, labels]
        edges = contract_edges(edges, labels)
        nodes = nodes.join(labels, "node", "left").withColumn(
            "node", F.coalesce("name", "node")
        )


def _build_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct undirected edges, without self-loops."""
    edges = pairs.select(
        F.least(src_col, dst_col).alias("low"),
        F.greatest(src_col, dst_col).alias("high"),
    )
    return edges.filter("low < high").distinct()


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the (``low``, ``high``) edges left after relabelling each ``node`` as its ``name``."""
    label_lookups = [
        Lookup(labels.toDF(endpoint, f"new_{endpoint}"), endpoint)
        for endpoint in ("low", "high")
    ]
    return _build_edges(lookup_all(edges, label_lookups), "new_low", "new_high")


def label_by_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each ``node`` in ``edges`` with the lowest-hash node among itself and its neighbours.

    The label is returned as ``name``.
    """
    candidates = edges.selectExpr(
        f"if(xxhash64({seed}, low) < xxhash64({seed}, high), low, high) AS name",
        "explode(array(low, high)) AS node",
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(name, xxhash64({seed}, name)) AS name")
    )


def _merge(nodes: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_users", "n_movies", "n_ratings"))
    return nodes.groupBy("node").agg(
        F.min("first_user_id").alias("first_user_id"), *sums
    )
