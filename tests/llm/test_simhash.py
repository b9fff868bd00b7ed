from collections import defaultdict

import numpy as np
import pytest

from halfstar.llm.byte_index import ByteIndex, find_hamming_edges
from halfstar.llm.components import DisjointSets
from halfstar.llm.simhash import (
    SimHashConfig,
    drop_simhash_duplicates,
    mark_simhash_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    generate_text,
    min_non_null_id,
)


def generate_random_fingerprints(n, seed=0):
    return np.random.default_rng(seed).integers(2**64, size=n, dtype=np.uint64)


def flip_bits(fingerprints, n_bits, among=range(64), seed=0):
    """Flip exactly ``n_bits`` random bits per fingerprint, chosen from the positions in ``among``."""
    positions = np.tile(np.array(among, np.uint64), (len(fingerprints), 1))
    bits = np.random.default_rng(seed).permuted(positions, axis=1)[:, :n_bits]
    return fingerprints ^ (np.uint64(1) << bits).sum(axis=1)


def find_connected_components(fingerprints, edges):
    disjoint_sets = DisjointSets()
    components = defaultdict(set)
    for src, dst in edges:
        disjoint_sets.join(src % 2**64, dst % 2**64)
    for fingerprint in fingerprints.tolist():
        components[disjoint_sets.find(fingerprint)].add(fingerprint)
    return set(map(frozenset, components.values()))


def find_near_duplicate_groups(fingerprints, max_distance):
    edges = ByteIndex(max_distance).links("", fingerprints.view(np.int64))
    return find_connected_components(fingerprints, edges.T.tolist())


@pytest.mark.parametrize("distance", range(8))
def test_matches_pairs_at_max_hamming_distance_but_not_beyond(distance):
    centres = generate_random_fingerprints(1500)
    cluster = flip_bits(np.repeat(centres[0], 800), distance + 1, among=range(0, 64, 3))
    near = flip_bits(centres[:700], distance)
    far = flip_bits(centres[700:], distance + 1)
    fingerprints = np.unique(np.concatenate([centres, near, far, cluster]))
    assert find_near_duplicate_groups(
        fingerprints, distance
    ) == plain.find_hamming_components(fingerprints, distance)


@pytest.fixture
def count_tallies(monkeypatch):
    """Return a function that counts the candidate pairs compared during a ``ByteIndex`` search."""
    original_close, pair_counts = ByteIndex.close, []
    monkeypatch.setattr(
        ByteIndex,
        "close",
        lambda index, pairs: pair_counts.append(len(pairs))
        or original_close(index, pairs),
    )

    def count_comparisons(fingerprints):
        pair_counts.clear()
        ByteIndex(4).links("", fingerprints.view(np.int64))
        return sum(pair_counts)

    return count_comparisons


def test_comparisons_scale_linearly_for_random_fingerprints(count_tallies):
    assert all(
        count_tallies(generate_random_fingerprints(n)) < 100 * n
        for n in (3_000, 30_000, 300_000)
    )


def test_large_cluster_avoids_all_pairs_comparison(count_tallies):
    varying_bits_mask = np.uint64(sum(1 << bit for bit in range(0, 64, 4)))
    cluster = np.unique(generate_random_fingerprints(40_000) & varying_bits_mask)
    assert count_tallies(cluster) < len(cluster) ** 2 / 10


def test_oversized_posting_lists_do_not_lose_matches(table, either_size):
    cluster = flip_bits(np.zeros(900, np.uint64), 5, among=range(30, 64))
    fingerprints = np.unique(
        np.concatenate(
            [
                cluster,
                generate_random_fingerprints(300),
                flip_bits(generate_random_fingerprints(300), 4),
            ]
        )
    )
    nodes_df = table(zip(fingerprints.view(np.int64).tolist()), "fingerprint bigint")
    edges = find_hamming_edges(nodes_df, max_distance=4, max_list_length=600).collect()
    assert find_connected_components(
        fingerprints, edges
    ) == plain.find_hamming_components(fingerprints, 4)


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (100 + n, apply_random_edits(generate_text(1, 900), 1 + n % 9, seed=n))
        for n in range(40)
    ]
    exact_duplicates = [(200 + n, generate_text(2, 30)) for n in range(40)]
    short_docs = [
        (1, "One\ttwo"),
        (2, "one TWO "),
        (3, "É"),
        (4, "é"),
        (5, "a b c d e"),
        (6, "a " * 9),
    ]
    return [*EDGE_CASE_DOCUMENTS, *near_duplicates, *exact_duplicates, *short_docs]


def test_duplicate_groups_match_brute_force(documents, rows):
    fingerprints = [plain.simhash(text, 4) for _, text in rows]
    expected = []
    for group in plain.find_hamming_components(fingerprints, 4):
        members = [
            (row[0], fingerprint)
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in group
        ]
        keep_id = min_non_null_id(doc_id for doc_id, _ in members)
        expected += [(*member, keep_id, len(members)) for member in members]

    marked_rows = mark_simhash_duplicates(
        documents(rows), SimHashConfig(shingle_words=4)
    ).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.keep_id, row.group_size)
        for row in marked_rows
    ]
    assert_same_rows(actual, expected)
    assert len({row.fingerprint for row in marked_rows if row.keep_id == 100}) > 10


def test_drop_simhash_duplicates_keeps_one_row_per_group_and_all_columns(
    documents, rows
):
    deduplicated_df = drop_simhash_duplicates(documents(rows))
    assert deduplicated_df.columns == documents(rows).columns
    fingerprints = [plain.simhash(text, 5) for _, text in rows]
    assert deduplicated_df.count() == len(
        plain.find_hamming_components(fingerprints, 4)
    )


def test_empty_table_has_no_groups(documents):
    assert mark_simhash_duplicates(documents([])).collect() == []
