"""Merkle manifests: a root digest for a dataset and an inclusion proof for each row.

Each source has a tree over its rows, ordered by id, and a top-level tree combines the sources.
Trees are built in tiles of a few hundred consecutive nodes. The tile roots of one tier are the
input nodes of the next, so a source of any size is distributed across all tasks. Proofs are then
propagated down tier by tier, and only tile-level proofs are ever stored or shuffled.

A row is verified by recomputing the root from its digest, using the midstates of its `Tile`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from halfstar.llm.midstates import Tile
from halfstar.operators.lookup import Lookup, lookup, lookup_all
from halfstar.operators.ranking import with_row_number
from halfstar.scratch import discard, materialize
from halfstar.sources.store import Store, Version

# ``index`` is the node's position among the ``size`` nodes of its ``tree`` in the same tier.
_NODE_SCHEMA = "tree bigint, index bigint, size bigint, digest string"
_PROOF_FIELD = "proof array<struct<slot: int, siblings: array<string>>>"
_PROOF_TYPE = pa.list_(
    pa.struct({"slot": pa.int32(), "siblings": pa.list_(pa.string())})
)
_NODE_PROOF_SCHEMA = f"tree bigint, index bigint, {_PROOF_FIELD}"
_TABLES = ("sources", "leaves", "tile_proofs")


@dataclass(frozen=True)
class MerkleLayout:
    """The ``fields`` hashed into each leaf and the tree's fan-out. Tile size affects no digest."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    fan_out: int = 3
    tile_levels: int = 6

    def __post_init__(self):
        if not self.fields or self.fan_out < 2 or self.tile_levels < 1:
            raise ValueError(
                "need a field, two children for a parent, and a level for a tile"
            )

    @property
    def tile_nodes(self) -> int:
        return self.fan_out**self.tile_levels

    def leaf(self) -> Column:
        """Return the SHA-256 of the fields, each encoded as ``<n_bytes>:<text>`` or ``-`` if null."""
        values = (F.col(name).cast("string") for name in self.fields)
        encoded = (
            F.concat(F.octet_length(value), F.lit(":"), value) for value in values
        )
        return F.sha2(
            F.concat(*(F.coalesce(part, F.lit("-")) for part in encoded)), 256
        )

    def height(self, n_nodes: int) -> int:
        """Return the number of levels needed to reduce ``n_nodes`` nodes to a single root."""
        return next(levels for levels in count() if self.fan_out**levels >= n_nodes)

    def tile(self, nodes: pa.Table, tile_proof: pa.Table | None = None) -> Tile:
        """Build a tile from sorted nodes. The topmost tile needs no ``tile_proof``."""
        n_levels = min(self.height(nodes["size"][0].as_py()), self.tile_levels)
        steps = tile_proof["proof"][0].as_py() if tile_proof else []
        proof = [(step["slot"], step["siblings"]) for step in steps]
        return Tile(nodes["digest"].to_pylist(), n_levels, self.fan_out, proof)


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root``, with each source's ``n_rows`` and ``subroot`` in ``sources``."""

    layout: MerkleLayout
    root: str | None
    sources: DataFrame
    leaves: DataFrame
    tile_proofs: DataFrame

    def save(self, store: Store) -> Version:
        """Publish the manifest as a new version of the store."""
        tables = {name: getattr(self, name) for name in _TABLES}
        return store.publish(
            tables, notes={"root": self.root, "layout": asdict(self.layout)}
        )

    @staticmethod
    def load(version: Version) -> Manifest:
        """Load a manifest published by `save`."""
        settings = version.notes["layout"]
        layout = MerkleLayout(**{**settings, "fields": tuple(settings["fields"])})
        return Manifest(layout, version.notes["root"], *map(version.read, _TABLES))

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof has one step per level from leaf to root. Each step holds the node's ``slot`` among
        its parent's children and its ``siblings`` from left to right.
        """
        null_digest = F.lit(None).cast("string")
        return self._folded(self.leaves.withColumn("presented", null_digest)).drop(
            "folded_root"
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify ``docs``, returning `proofs` plus the recomputed ``folded_root`` and ``verified``.

        Each unchanged row in ``docs`` verifies one matching leaf, so duplicates are matched by
        count. For any other leaf, the root is recomputed from the changed row with the same id,
        using the smallest digest if there are several. If there is none, the row is missing and
        its ``folded_root`` is null. Ids are matched null-safely.
        """
        actual = materialize(self._counted(docs))
        expected = self.leaves.groupBy("digest").agg(F.min("index").alias("first"))
        joined = materialize(actual.join(expected, "digest", "left"))
        discard(actual)
        # Duplicate leaves are contiguous, so the matched ones are those with index < until.
        unchanged = joined.filter("first IS NOT NULL").selectExpr(
            "digest", "first + count AS until"
        )
        changed = joined.filter("first IS NULL").groupBy("doc_id")
        replacements = changed.agg(F.min("digest").alias("substitute"))
        lookups = [
            Lookup(unchanged, "digest"),
            Lookup(replacements, "doc_id", null_safe=True),
        ]
        digest = F.expr("if(index < until, digest, substitute)")
        recomputed = self._folded(
            lookup_all(self.leaves, lookups).withColumn("presented", digest)
        )
        return recomputed.withColumn("verified", F.expr("folded_root <=> root"))

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``leaf`` and ``count`` for new or changed rows not in the manifest."""
        unmatched = self._counted(docs).join(
            self.leaves.select("digest").distinct(), "digest", "anti"
        )
        return unmatched.selectExpr("doc_id", "digest AS leaf", "count")

    def _counted(self, docs: DataFrame) -> DataFrame:
        hashed = docs.select("doc_id", self.layout.leaf().alias("digest"))
        return hashed.groupBy(hashed.columns).count()

    def _folded(self, leaves: DataFrame) -> DataFrame:
        layout = self.layout

        def recompute_roots(nodes: pa.Table, tile_proof: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("index")
            tile = layout.tile(nodes, tile_proof)
            height = layout.height(nodes["size"][0].as_py())
            actual_digests = enumerate(nodes["presented"].to_pylist())
            roots = [
                digest and tile.fold(node_idx, digest)
                for node_idx, digest in actual_digests
            ]
            return pa.table(
                {
                    "doc_id": nodes["doc_id"],
                    "source": nodes["source"],
                    "leaf": nodes["digest"],
                    "subroot": [tile.tops[max(height - layout.tile_levels, 0)]]
                    * len(nodes),
                    "proof": pa.array(map(tile.proof, range(len(nodes))), _PROOF_TYPE),
                    "folded_root": pa.array(roots, pa.string()),
                }
            )

        key_ddl = leaves.select("doc_id", "source").schema.toNullable().toDDL()
        schema = f"{key_ddl}, leaf string, subroot string, {_PROOF_FIELD}, folded_root string"
        result = _apply_with_tile_proofs(
            leaves, self.tile_proofs, layout, recompute_roots, schema
        )
        root = F.lit(self.root).cast("string").alias("root")
        return result.select(
            "doc_id", "source", "leaf", "subroot", root, "proof", "folded_root"
        )


def build_manifest(docs: DataFrame, layout: MerkleLayout = MerkleLayout()) -> Manifest:
    """Build a manifest from documents with ``doc_id``, ``source`` and the layout's fields.

    Each group of ``fan_out`` consecutive nodes, including a partial last group, is replaced by the
    SHA-256 of its concatenated hex digests until one node remains. A source with a single leaf
    therefore has that leaf as its subroot, and a single subroot is also the root.

    Rows are sorted by source (byte order, nulls first), id (nulls last) and leaf digest, so the
    result is independent of input order. Duplicate rows each get a leaf. Null and empty fields
    hash differently, other columns are ignored, and an empty table has no root.
    """
    hashed = materialize(docs.select("doc_id", "source", layout.leaf().alias("digest")))
    sort_keys = ["source", F.asc_nulls_last("doc_id"), "digest"]
    ranked = materialize(with_row_number(hashed, sort_keys, "place"))
    spans = ranked.groupBy("source").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    trees = materialize(
        with_row_number(spans, ["first"], "tree").withColumn("tree", F.col("tree") - 1)
    )
    n_trees, max_tree_size = trees.agg(
        F.count("*"), F.zeroifnull(F.max("size"))
    ).first()
    joined = lookup(ranked, trees, "source", null_safe=True)
    columns = "doc_id", "source", "tree", "place - first AS index", "size", "digest"
    leaves = materialize(joined.selectExpr(*columns))

    *lower_tiers, subroots = _build_tiers(leaves, max_tree_size, layout)
    top_tree_leaves = subroots.selectExpr("0L AS top", "tree", f"{n_trees}L", "digest")
    *top_tiers, root = _build_tiers(
        top_tree_leaves.toDF(*subroots.columns), n_trees, layout
    )
    empty_proofs = docs.sparkSession.createDataFrame([], _NODE_PROOF_SCHEMA).limit(0)
    subroot_proofs = _propagate_proofs(empty_proofs, top_tiers, layout).selectExpr(
        "index", "0L", "proof"
    )
    tile_proofs = _propagate_proofs(
        subroot_proofs.toDF("tree", "index", "proof"), lower_tiers[1:], layout
    )

    sources = trees.join(subroots.select("tree", "digest"), "tree")
    manifest = Manifest(
        layout,
        root.first().digest if n_trees else None,
        materialize(
            sources.selectExpr("source", "size AS n_rows", "digest AS subroot")
        ),
        leaves,
        materialize(tile_proofs),
    )
    discard(hashed, ranked, trees, *lower_tiers[1:], subroots, *top_tiers, root)
    return manifest


def _group_by_tile(nodes: DataFrame, layout: MerkleLayout) -> GroupedData:
    tiled = nodes.withColumn("tile", F.expr(f"index div {layout.tile_nodes}"))
    return tiled.groupBy("tree", "tile")


def _build_tiers(
    nodes: DataFrame, max_tree_size: int, layout: MerkleLayout
) -> list[DataFrame]:
    """Return the tiers bottom-up: ``nodes``, their tile roots, and so on to one root per tree."""

    def compute_tile_root(tile: pa.Table) -> pa.Table:
        (node,) = tile.select(["tree", "tile", "size"])[:1].to_pylist()
        (digest,) = layout.tile(tile.sort_by("index")).tops
        size = -(-node["size"] // layout.tile_nodes)
        tile_root = {
            "tree": node["tree"],
            "index": node["tile"],
            "size": size,
            "digest": digest,
        }
        return pa.Table.from_pylist([tile_root])

    tiers = [nodes]
    for _ in range(0, max(layout.height(max_tree_size), 1), layout.tile_levels):
        prev_tier = tiers[-1].select("tree", "index", "size", "digest")
        tiers.append(
            materialize(
                _group_by_tile(prev_tier, layout).applyInArrow(
                    compute_tile_root, _NODE_SCHEMA
                )
            )
        )
    return tiers


def _propagate_proofs(
    proofs: DataFrame, tiers: list[DataFrame], layout: MerkleLayout
) -> DataFrame:
    """Return proofs for the lowest of ``tiers``, given the ``proofs`` of the tier above them."""

    def build_proofs(nodes: pa.Table, tile_proof: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("index")
        paths = map(layout.tile(nodes, tile_proof).proof, range(len(nodes)))
        return nodes.select(["tree", "index"]).append_column(
            "proof", pa.array(paths, _PROOF_TYPE)
        )

    for nodes in reversed(tiers):
        proofs = _apply_with_tile_proofs(
            nodes, proofs, layout, build_proofs, _NODE_PROOF_SCHEMA
        )
    return proofs


def _apply_with_tile_proofs(
    nodes: DataFrame,
    proofs: DataFrame,
    layout: MerkleLayout,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each tile's nodes with the ``proofs`` row for its root, and apply ``func``."""
    proofs_by_tile = proofs.toDF("tree", "tile", "proof").groupBy("tree", "tile")
    return (
        _group_by_tile(nodes, layout).cogroup(proofs_by_tile).applyInArrow(func, schema)
    )
