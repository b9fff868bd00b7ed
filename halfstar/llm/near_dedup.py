"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

Documents with identical shingle sets collapse into one node. `InvertedIndex` finds candidate pairs
with enough signature collisions, and a pair becomes an edge if its full shingle sets are similar.
Pairs that are already connected are skipped, so a group of n near duplicates costs about n
comparisons and edges. Pairs that cannot share enough shingles are also pruned, so n texts generated
from one template cost no more than that.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    iter_chunk_slices,
    apply_text_udf,
    align_batches_to_groups,
)
from halfstar.llm.collision_join import BLOCK_NODES, TILE_KEY_COLUMNS, InvertedIndex
from halfstar.llm.components import DisjointSets, label_components
from halfstar.llm.minhash import SKETCH_TYPE, MinHashConfig
from halfstar.llm.rows import (
    select_group_representatives,
    filter_to_representatives,
    filter_by_keys,
    row_key,
    with_row_ids,
)
from halfstar.operators.lookup import lookup
from halfstar.scratch import discard, freeing_shuffles, materialize


def mark_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Assign each document to a near-duplicate group and mark one row per group to keep.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``keep_id``, ``group_size``,
    ``kept`` and ``key`` (the `row_key`). A group is a connected component of the similarity graph,
    and ``keep_id`` is its smallest id. Exactly one row per group is ``kept``, even if that id is
    duplicated or all ids are null. A null text or a text without words forms a singleton group.
    """
    docs = docs.select("doc_id", "text")
    sketch = apply_text_udf(similarity.sketch, SKETCH_TYPE).alias("sketch")
    sketched = docs.select("doc_id", row_key().alias("key"), sketch)
    sketches = with_row_ids(sketched.select("doc_id", "key", "sketch.*"))
    first_row = F.expr(
        "min(struct(row AS node, key, n_shingles, signature, short_signature))"
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_row.alias("first"))
    )
    nodes = materialize(distinct_sets.select("digest", "first.*"))

    with freeing_shuffles(docs.sparkSession):
        components = _find_components(docs, nodes, similarity, block_nodes)
    labelled_nodes = nodes.select("digest", "node").join(components, "node", "left")
    labelled_docs = lookup(sketches.drop("signature"), labelled_nodes, "digest")
    group_id = F.coalesce("component", "node", "row").alias("group")
    grouped = materialize(
        labelled_docs.select("doc_id", "key", "row", "n_shingles", group_id)
    )
    discard(sketches, nodes, components)
    return select_group_representatives(grouped, "group").drop("group")


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the documents kept by `mark_near_duplicates`, with all their columns."""
    return filter_to_representatives(docs, mark_near_duplicates(docs, similarity))


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: MinHashConfig, block_nodes: int
) -> DataFrame:
    """Find the connected components of the similarity graph.

    A cheap first pass connects large groups so that the exhaustive search can skip their pairs.
    """
    index = InvertedIndex(nodes, similarity, block_nodes)
    components = label_components(
        _confirmed_links(docs, index.first_candidates(), similarity)
    )
    if index.any_crowded:
        partner_bounds = _compute_partner_bounds(
            docs, index.crowd().join(components, "node", "left"), similarity
        )
        edges = _confirmed_links(
            docs, index.other_candidates(partner_bounds), similarity
        )
        discard(partner_bounds)
        if not edges.isEmpty():
            components = label_components(
                edges.union(components.select("node", "component"))
            )
    index.release()
    return components


def _compute_partner_bounds(
    docs: DataFrame, nodes: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Compute an upper bound on the set size of each node's matches in other components.

    Returns ``node``, ``component`` and the bound as ``largest_partner``. A node's overlap with such
    a match is limited to those of its shingles that also occur in another component.
    """

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            shingles.view("i8") for shingles in similarity.shingle_sets(texts)
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    nodes = materialize(nodes.withColumn("component", F.coalesce("component", "node")))
    shingle_sets = _lookup_texts(docs, nodes).select(
        "key", apply_text_udf(compute_shingles, "array<bigint>").alias("set")
    )
    shingle_sets = materialize(nodes.join(shingle_sets, "key").drop("key"))
    node_shingles = shingle_sets.selectExpr(
        "node", "component", "size(set) AS size", "explode(set) AS shingle"
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS shared")
    )
    shared_shingles = materialize(shingle_flags.filter("shared"))
    by_node = lookup(node_shingles, shared_shingles, "shingle").groupBy(
        "node", "component"
    )
    max_partner_size = similarity.largest_partner(F.max("size"), F.count("shared"))
    partner_bounds = materialize(by_node.agg(max_partner_size.alias("largest_partner")))
    discard(nodes, shingle_sets, shared_shingles)
    return partner_bounds


def _lookup_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the ``text`` for each distinct ``key`` in ``wanted``."""
    texts = filter_by_keys(docs, wanted, "left_semi").select(
        row_key().alias("key"), "text"
    )
    return texts.dropDuplicates(["key"])


def _confirmed_links(
    docs: DataFrame, candidates: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Verify candidate pairs and return enough edges to connect all similar ones.

    Each text is shuffled per tile rather than per pair.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in align_batches_to_groups(batches, TILE_KEY_COLUMNS):
            if edges := list(_iter_spanning_edges(tiles, similarity)):
                yield pa.RecordBatch.from_pylist(edges)

    candidates = materialize(candidates)
    texts = _lookup_texts(docs, candidates)
    tiles = (
        candidates.join(texts, "key")
        .drop("key")
        .repartition(*TILE_KEY_COLUMNS)
        .sortWithinPartitions(*TILE_KEY_COLUMNS)
    )
    edges = materialize(tiles.mapInArrow(verify_candidates, "low bigint, high bigint"))
    discard(candidates)
    return edges


def _iter_spanning_edges(
    tiles: pa.Table, similarity: MinHashConfig
) -> Iterator[dict[str, int]]:
    nodes = tiles["node"].to_pylist()
    row_by_node = {node: row for row, node in enumerate(nodes)}
    texts = tiles["text"].take(list(row_by_node.values()))
    shingle_sets = (
        shingles
        for chunk in iter_chunk_slices(texts)
        for shingles in similarity.shingle_sets(texts[chunk])
    )
    shingles_by_node = dict(zip(row_by_node, shingle_sets))

    union_find = DisjointSets()
    for node, component in zip(nodes, tiles["component"].to_pylist()):
        union_find.join(node, component)
    for node, partners in zip(nodes, tiles["partners"].to_numpy()):
        for partner in partners.tolist():
            is_disconnected = union_find.find(node) != union_find.find(partner)
            if is_disconnected and similarity.holds(
                shingles_by_node[node], shingles_by_node[partner]
            ):
                union_find.join(node, partner)
                yield {"low": node, "high": partner}
