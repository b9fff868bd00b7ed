"""Hamming distance search over 64-bit fingerprints, using an inverted index of their bytes.

Fingerprints that differ in at most d bits have equal bytes at 8 - d or more positions. The index
has one posting list per byte position and value. Candidate pairs from a list are filtered by their
number of shared bytes, and those that reach the guaranteed minimum have their distance verified.

There are only 256 posting lists per position, so the number of candidate pairs would be quadratic
in the corpus size. Three rules prevent that without changing the connected components:

- A pair is handled by the list of its first shared byte, which is among the first d + 1 positions.
- A long list is recursively partitioned by the position of a pair's next shared byte. Spark does
  this until a list fits in one task, and the task continues until the list is short.
- A list that is still long after all guaranteed bytes are used is a cluster of near duplicates. Its
  components are found by graph traversal, so members already connected are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import run_start_mask
from halfstar.llm.components import reduce_to_star_edges
from halfstar.operators.lookup import lookup
from halfstar.scratch import discard, materialize

MAX_LIST_LENGTH = 100_000
_NUM_BYTE_POSITIONS = 8
_SHORT_LIST_LENGTH = 16
_PAIR_BATCH_SIZE = 1 << 16
_LIST_KEY_COLUMNS = ["path", "value"]


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, max_list_length: int = MAX_LIST_LENGTH
) -> DataFrame:
    """Return (``low``, ``high``) edges that connect fingerprints within ``max_distance`` bits.

    The edges give the same connected components as the full set of matching pairs. ``nodes`` must
    be unique on ``fingerprint``. No task gets a posting list longer than ``max_list_length``, and
    each list produces fewer edges than it has members.
    """
    if max_list_length < 2**_NUM_BYTE_POSITIONS:
        raise ValueError("lists can't be cut below 256 fingerprints")
    index = ByteIndex(max_distance)

    def find_list_edges(postings: pa.Table) -> pa.Table:
        edges = index.links(
            postings["path"][0].as_py(), postings["fingerprint"].to_numpy()
        )
        return pa.table(list(edges), ["low", "high"])

    postings, paths, bounded_dfs, temp_dfs = (
        nodes.withColumn("path", F.lit("")),
        [""],
        [],
        [],
    )
    while True:
        postings = _expand_postings(postings, paths, index)
        list_lengths = postings.groupBy(_LIST_KEY_COLUMNS).count()
        oversized_keys = materialize(
            list_lengths.filter(F.col("count") > max_list_length).select(
                _LIST_KEY_COLUMNS
            )
        )
        bounded_dfs.append(
            lookup(postings, oversized_keys, _LIST_KEY_COLUMNS, "left_anti")
        )
        temp_dfs.append(oversized_keys)
        # Safe to collect: paths are combinations of positions, so corpus size doesn't raise the bound.
        paths = [row.path for row in oversized_keys.select("path").distinct().collect()]
        if not paths:
            break
        postings = materialize(
            lookup(postings, oversized_keys, _LIST_KEY_COLUMNS, "left_semi")
        )
        temp_dfs.append(postings)

    posting_lists = reduce(DataFrame.union, bounded_dfs).groupBy(_LIST_KEY_COLUMNS)
    edges_df = materialize(
        posting_lists.applyInArrow(
            find_list_edges, "low bigint, high bigint"
        ).distinct()
    )
    discard(*temp_dfs)
    return edges_df


@dataclass(frozen=True)
class ByteIndex:
    """Searches posting lists within a task. A list's ``path`` has one digit per shared position."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < _NUM_BYTE_POSITIONS:
            raise ValueError("only distances from 0 to 7 guarantee a shared byte")

    @property
    def min_shared(self) -> int:
        return _NUM_BYTE_POSITIONS - self.max_distance

    def branches(self, path: str) -> list[str]:
        """Return the child paths, one for each position that a matching pair could share next."""
        n_shared = len(path) % self.min_shared
        start = int(path[-1]) + 1 if n_shared else 0
        return [
            f"{path}{position}"
            for position in range(start, self.max_distance + n_shared + 1)
        ]

    def mask(self, path: str) -> int:
        """Return the mask of the bits on which all members of a posting list agree.

        Once the guaranteed bytes are used, the remaining bits are split into eight smaller blocks.
        The same guarantee holds for those, so even a very large cluster can be split across tasks.
        """
        shared_bits = np.zeros(64, bool)
        for start in range(0, len(path), self.min_shared):
            blocks = np.array_split(np.flatnonzero(~shared_bits), _NUM_BYTE_POSITIONS)
            for digit in path[start : start + self.min_shared]:
                shared_bits[blocks[int(digit)]] = True
        return np.packbits(shared_bits, bitorder="little").view("<i8").item()

    def links(self, path: str, fingerprints: np.ndarray) -> np.ndarray:
        """Return a 2 x N edge array connecting matching pairs in complete lists of one ``path``."""
        mask = self.mask(path)
        fingerprints = fingerprints[np.argsort(fingerprints & mask)]
        list_ids = np.cumsum(run_start_mask(fingerprints & mask))
        is_short = np.bincount(list_ids)[list_ids] <= _SHORT_LIST_LENGTH
        edges = [self._close_pairs(fingerprints[is_short], list_ids[is_short])]
        remaining = fingerprints[~is_short]
        if len(path) >= self.min_shared:
            for cluster in np.split(
                remaining, np.flatnonzero(run_start_mask(remaining & mask))[1:]
            ):
                edges.extend(self._grown_links(cluster))
        elif len(remaining):
            edges.extend(
                self.links(branch, remaining) for branch in self.branches(path)
            )
        return reduce_to_star_edges(np.hstack(edges))

    def close(self, xors: np.ndarray) -> np.ndarray:
        """Return indices of the pairs (as XORs) that pass the count filter and distance check."""
        shared_bytes = np.bitwise_count((xors.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= self.min_shared)
        distances = np.bitwise_count(xors[candidates].view(np.uint64))
        return candidates[distances <= self.max_distance]

    def _close_pairs(
        self, fingerprints: np.ndarray, list_ids: np.ndarray
    ) -> np.ndarray:
        indices = np.arange(len(list_ids))
        list_ids = np.append(list_ids, 0)
        edges, offset = [np.zeros((2, 0), np.int64)], 1
        while len(indices := indices[list_ids[indices + offset] == list_ids[indices]]):
            pairs = fingerprints[[indices, indices + offset]]
            edges.append(pairs[:, self.close(pairs[0] ^ pairs[1])])
            offset += 1
        return np.hstack(edges)

    def _grown_links(self, cluster: np.ndarray) -> Iterator[np.ndarray]:
        """Yield spanning forest edges, comparing the frontier only with unvisited fingerprints."""
        frontier, unvisited = cluster[:1], cluster[1:]
        while len(unvisited):
            probes, frontier = np.split(
                frontier, [max(_PAIR_BATCH_SIZE // len(unvisited), 1)]
            )
            matches = self.close((unvisited[:, None] ^ probes).ravel())
            neighbor_idx, probe_idx = np.divmod(
                matches[run_start_mask(matches // len(probes))], len(probes)
            )
            yield np.stack([probes[probe_idx], unvisited[neighbor_idx]])
            frontier = np.append(unvisited[neighbor_idx], frontier)
            unvisited = np.delete(unvisited, neighbor_idx)
            if not len(frontier):
                frontier, unvisited = unvisited[:1], unvisited[1:]


def _expand_postings(
    postings: DataFrame, paths: list[str], index: ByteIndex
) -> DataFrame:
    """Explode each posting into one row per child path, keyed by the masked fingerprint."""

    def build_map_entry(path: str) -> str:
        structs = (
            f"('{branch}' AS step, {index.mask(branch)}L AS mask)"
            for branch in index.branches(path)
        )
        return f"'{path}', array({', '.join(structs)})"

    branch_map_sql = f"map({', '.join(map(build_map_entry, paths))})"
    exploded_df = postings.selectExpr("fingerprint", f"inline({branch_map_sql}[path])")
    return exploded_df.selectExpr(
        "step AS path", "fingerprint & mask AS value", "fingerprint"
    )
