"""Unoptimized reference implementations that follow the operators' definitions directly."""

from __future__ import annotations

import hashlib
import struct
from itertools import groupby

import numpy as np
import xxhash

from tests.llm.texts import split_lowercase_words


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def spark_hash(formats: str, *values) -> int:
    """Compute Spark's ``xxhash64`` of ``values`` as an unsigned integer.

    ``formats`` has one `struct` format code per value, with ``s`` denoting a string.
    """
    state = 42
    for code, value in zip(formats, values, strict=True):
        if value is not None:
            data = value.encode() if code == "s" else struct.pack(f"<{code}", value)
            state = xxhash.xxh64_intdigest(data, state)
    return state


def hash_to_uniform(formats: str, *values) -> float:
    return ((spark_hash(formats, *values) >> 12) + 0.5) / 2**52


def leaf_digest(fields) -> str:
    return sha256(
        *("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields)
    )


def build_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each leaf's inclusion proof as (slot, siblings) per level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, pos in zip(proofs, positions):
            group, slot = groups[pos // fan_out], pos % fan_out
            proof.append((slot, group[:slot] + group[slot + 1 :]))
        nodes, positions = [sha256(*group) for group in groups], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], proofs


def build_manifest_rows(rows, fan_out: int = 3) -> list[tuple]:
    """Return (row, leaf digest, subroot, root, proof) for each row.

    The first two fields of each row must be its ID and source.
    """

    def sort_key(row):
        source_key = (row[1] is not None, (row[1] or "").encode())
        return source_key, row[0] is None, row[0], leaf_digest(row)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_digest, group)), fan_out)
        for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (row, leaf_digest(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def compute_root_from_proof(digest: str, proof) -> str:
    for slot, siblings in proof:
        digest = sha256(*siblings[:slot], digest, *siblings[slot:])
    return digest


def simhash(text: str | None, shingle_words: int) -> int:
    words = split_lowercase_words(text)
    starts = range(max(len(words) - shingle_words, 0) + 1) if words else []
    shingles = (" ".join(words[start : start + shingle_words]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_hamming_components(fingerprints, max_distance: int) -> set[frozenset[int]]:
    """Find connected components of unsigned fingerprints using pairwise Hamming distances."""
    unvisited = np.array(sorted(set(fingerprints)), np.uint64)
    components = set()
    while len(unvisited):
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        for member in component:
            is_neighbor = np.bitwise_count(unvisited ^ member) <= max_distance
            component += list(unvisited[is_neighbor])
            unvisited = unvisited[~is_neighbor]
        components.add(frozenset(map(int, component)))
    return components


def find_periodic_runs(
    words, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by checking every period at every position."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = np.concatenate(
            [[False], word_ids[:-period] == word_ids[period:], [False]]
        )
        spans = np.flatnonzero(np.diff(match_mask)).reshape(-1, 2) + [0, period]
        for start, stop in spans[
            np.diff(spans).ravel() >= max(min_words, min_repeats * period)
        ]:
            run = words[start:stop]
            if not any(run[:-shift] == run[shift:] for shift in range(1, period)):
                runs.append((int(start), len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(words, runs) -> str:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
