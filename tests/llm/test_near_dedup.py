import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from halfstar.llm import near_dedup
from halfstar.llm.collision_join import InvertedIndex
from halfstar.llm.components import label_components
from halfstar.llm.minhash import MinHashConfig
from halfstar.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    split_lowercase_words,
    generate_text,
    min_non_null_id,
    split_words,
)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def shingles(words, shingle_size):
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_dedup(rows, shingle_size):
    shingle_sets = [
        shingles(split_lowercase_words(text), shingle_size) for _, text in rows
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    ]
    return Counter(
        (
            rows[i][0],
            len(shingle_sets[i]),
            min_non_null_id(rows[j][0] for j in group),
            len(group),
        )
        for group in find_connected_components(range(len(rows)), edges)
        for i in group
    )


def run_near_dedup(docs, shingle_size, **options):
    marked_df = mark_near_duplicates(
        docs, MinHashConfig(shingle_words=shingle_size), **options
    )
    return Counter(map(tuple, marked_df.drop("key", "kept").collect()))


def test_threshold_pairs_transitive_chains_and_edge_cases_match_brute_force(documents):
    texts = ["ONE", "one one one", "É x", "é x"]
    for seed in range(40):
        words = [f"s{seed}w{i}" for i in range(101)]
        texts += [" ".join(words), " ".join(words[: 81 - seed % 2])]
    chain_words = split_words(generate_text(0, 300))
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    assert run_near_dedup(documents(rows), 2) == brute_force_dedup(rows, 2)


@pytest.mark.parametrize("width", [2, 5])
def test_long_posting_lists_do_not_lose_matches(
    documents, nothing_is_small, monkeypatch, width
):
    monkeypatch.setattr("halfstar.llm.rows.MAX_BROADCAST_KEYS", 0)
    base_texts = [
        generate_text(1, 120),
        apply_random_edits(generate_text(1, 120), 14, seed=0),
        generate_text(2, 120),
    ]
    rows = [
        (seed, apply_random_edits(base_texts[seed % 3], seed % 11, seed))
        for seed in range(1, 330)
    ]
    expected = brute_force_dedup(rows, width)
    assert 3 < len({row[2] for row in expected}) < len(rows) - 80
    assert run_near_dedup(documents(rows), width, block_nodes=8) == expected


@pytest.mark.parametrize(
    "n_edits", [2, 7], ids=["like each other", "only like the original"]
)
def test_candidate_pairs_scale_linearly_with_group_size(
    documents, monkeypatch, n_edits
):
    pair_counts = []
    original_confirm = near_dedup._confirmed_links

    def confirm_spy(docs, candidates, similarity):
        pair_counts.append(
            candidates.selectExpr("zeroifnull(sum(size(partners)))").first()[0]
        )
        return original_confirm(docs, candidates, similarity)

    monkeypatch.setattr(near_dedup, "_confirmed_links", confirm_spy)
    rows = [
        (seed, apply_random_edits(generate_text(1, 150), n_edits * (seed != 777), seed))
        for seed in range(2000)
    ]
    assert {row[2:] for row in run_near_dedup(documents(rows), 2, block_nodes=16)} == {
        (0, 2000)
    }
    assert sum(pair_counts) < 50 * len(rows)


def generate_templated_texts(seeds, n_suffix_words=30):
    """Generate rows with a shared template and a per-seed suffix (73% similar by default)."""
    return [
        (seed, f"{generate_text(0, 160)} {generate_text(seed, n_suffix_words)}")
        for seed in seeds
    ]


def test_cost_scales_linearly_for_templated_texts_below_threshold(
    documents, monkeypatch
):
    original_merge = InvertedIndex._merge
    counts = Counter()

    def merge_spy(index, tiles):
        candidates = original_merge(index, tiles)
        counts["rows", n_docs] += tiles.count()
        counts["pairs", n_docs] += candidates.selectExpr(
            "zeroifnull(sum(size(partners)))"
        ).first()[0]
        return candidates

    monkeypatch.setattr(InvertedIndex, "_merge", merge_spy)
    for n_docs in (1000, 2000):
        actual = run_near_dedup(
            documents(generate_templated_texts(range(1, n_docs + 1))), 2
        )
        assert {row[3] for row in actual} == {1}
    assert all(
        counts[metric, 2000] < 2.5 * counts[metric, 1000]
        for metric in ("rows", "pairs")
    ), counts
    assert counts["pairs", 2000] < 50 * 2000


def test_templated_texts_above_threshold_are_grouped(documents):
    rows = [
        row
        for n_words in range(15, 40)
        for row in generate_templated_texts([n_words, 100 + n_words], n_words)
    ]
    rows += [
        (1000 + seed, apply_random_edits(text, 9, seed)) for seed, text in rows[-16:]
    ]
    expected = brute_force_dedup(rows, 2)
    assert len({row[3] for row in expected}) > 2
    assert run_near_dedup(documents(rows), 2, block_nodes=2) == expected


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(documents):
    text = generate_text(1, 200)
    docs = documents(
        [
            (3, apply_random_edits(text, 1, seed=1)),
            (2, text),
            (2, text),
            (4, None),
            (5, None),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5]


def test_empty_table(documents):
    assert drop_near_duplicates(documents([])).count() == 0


def test_minhash_collisions_are_binomial_as_match_threshold_assumes():
    words = [[f"s{seed}w{i}" for i in range(50)] for seed in range(3000)]
    texts = pa.array(" ".join(text[:length]) for text in words for length in (50, 40))
    signatures = MinHashConfig(shingle_words=1).sketch(texts).field("signature")
    pairs = signatures.flatten().to_numpy().reshape(-1, 2, 128)
    collisions = (pairs[:, 0] == pairs[:, 1]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, rel=0.01)
    assert collisions.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.1)
    assert collisions.min() >= MinHashConfig().min_collisions


@pytest.mark.parametrize(
    "links", [[], [(1, 2)], [(1, 2), (3, 2), (3, 4), (7, 8), (9, 9)]]
)
def test_small_graphs_are_not_coalesced_into_one_task(table, monkeypatch, links):
    edges_df = table(links, "low bigint, high bigint")
    for method_name in ("coalesce", "mapInArrow"):
        monkeypatch.setattr(
            type(edges_df), method_name, lambda *_: pytest.fail("links were gathered")
        )
    labels = label_components(edges_df).select("node", "component").collect()
    actual = {
        frozenset(n for n, component in labels if component == label)
        for _, label in labels
    }
    assert actual == find_connected_components(
        {node for edge in links for node in edge}, links
    )


def test_labels_components_of_graph_too_large_for_one_task(table):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(50)]
    labels = label_components(table(edges, "low bigint, high bigint")).collect()
    actual = {
        frozenset(n for n, component in labels if component == label)
        for _, label in labels
    }
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
