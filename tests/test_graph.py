from collections import Counter

import pytest

from halfstar.operators.graph import connected_components, compute_k_core
from halfstar.plans import graph
from tests.compare import assert_same_rows
from tests.tables import read_table_rows


def reference_k_core(rows, min_degree):
    edges = {
        (("user", user), ("movie", movie))
        for user, movie, rating, _ in rows
        if rating is not None
    }
    while True:
        degree = Counter(node for edge in edges for node in edge)
        retained_edges = {
            edge for edge in edges if all(degree[node] >= min_degree for node in edge)
        }
        if retained_edges == edges:
            return [(*node, n) for node, n in degree.items()]
        edges = retained_edges


def reference_connected_components(rows):
    remaining_edges = [
        (user, movie) for user, movie, rating, _ in rows if rating is not None
    ]
    while remaining_edges:
        users, movies, n_edges = {remaining_edges[0][0]}, set(), 0
        while (
            len(
                component_edges := [
                    (u, m) for u, m in remaining_edges if u in users or m in movies
                ]
            )
            > n_edges
        ):
            users, movies, n_edges = (
                {u for u, _ in component_edges},
                {m for _, m in component_edges},
                len(component_edges),
            )
        yield min(users), len(users), len(movies), n_edges
        remaining_edges = [(u, m) for u, m in remaining_edges if u not in users]


def test_k_core_matches_iterative_filtering(spark, odd_dir, either_size):
    expected = reference_k_core(read_table_rows(odd_dir, "ratings"), 20)
    assert expected
    assert_same_rows(graph.dense_rating_core(spark, odd_dir), expected)


@pytest.mark.parametrize("min_links", [2, 3])
def test_k_core_iteratively_prunes_dangling_path(table, min_links):
    cycle_edges = [(0, 0), (0, 1), (1, 0), (1, 1)]
    path_edges = [(1, 2), (2, 2), (2, 3), (3, 3), (3, 3)]
    rows = [(user, movie, 3.0, 0) for user, movie in cycle_edges + path_edges] + [
        (3, 0, None, 0)
    ]
    assert_same_rows(
        compute_k_core(table(rows, "ratings"), min_links),
        reference_k_core(rows, min_links),
    )


def test_k_core_compacts_edge_table_while_pruning_long_band(table, caplog):
    core_edges = [(user, movie) for user in range(-4, 0) for movie in range(-4, 0)]
    band_edges = [
        (user, user + offset) for user in range(40) for offset in range(-2, 2)
    ]
    rows = [(user, movie, 3.0, 0) for user, movie in core_edges + band_edges]
    with caplog.at_level("INFO", "halfstar"):
        assert_same_rows(
            compute_k_core(table(rows, "ratings"), 4), reference_k_core(rows, 4)
        )
    stored_edge_counts = [record.args[1] for record in caplog.records]
    assert (
        len(stored_edge_counts) > 6
        and stored_edge_counts[-1] <= stored_edge_counts[0] / 2
    )


def test_connected_components_match_flood_fill(spark, odd_dir, either_size):
    expected = reference_connected_components(read_table_rows(odd_dir, "ratings"))
    assert_same_rows(graph.rating_graph_components(spark, odd_dir), expected)


def test_connected_components_converge_in_few_iterations_on_long_path(table, caplog):
    path_rows = [(i, i + offset, 3.0, 0) for i in range(500) for offset in (0, 1)]
    disconnected_rows = [(-1, 700, 1.0, 0), (700, -1, 1.0, 0), (700, 700, None, 0)]
    with caplog.at_level("INFO", "halfstar"):
        components_df = connected_components(
            table(path_rows + disconnected_rows, "ratings")
        )
    assert_same_rows(
        components_df, [(0, 500, 501, 1000), (-1, 1, 1, 1), (700, 1, 1, 1)]
    )
    assert caplog.records[-1].args[0] <= 16
