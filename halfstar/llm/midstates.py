"""The Merkle subtree held by a single task, with a cached SHA-256 midstate per child slot.

A hex digest fills exactly one SHA-256 block. The parent's hash state just before a child therefore
captures all of that child's left siblings, so they don't need to be rehashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

# A node's index among its parent's children, and its siblings from left to right.
ProofStep = tuple[int, Sequence[str]]


class InnerNode:
    """An inner Merkle node that caches its hash state before each child."""

    def __init__(self, children: Sequence[str]):
        state = hashlib.sha256()
        self._midstates = []
        for child in children:
            self._midstates.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()
        slots = range(len(children))
        self._right_siblings = [
            "".join(children[slot + 1 :]).encode() for slot in slots
        ]
        self.steps = [
            (slot, [*children[:slot], *children[slot + 1 :]]) for slot in slots
        ]

    def fold(self, slot: int, child_digest: str) -> str:
        """Recompute this node's digest with the child at ``slot`` replaced by ``child_digest``."""
        state = self._midstates[slot].copy()
        state.update(child_digest.encode() + self._right_siblings[slot])
        return state.hexdigest()


class Tile:
    """A subtree of ``n_levels`` over consecutive nodes, plus ancestors rebuilt from its proof."""

    def __init__(
        self,
        digests: Sequence[str],
        n_levels: int,
        fan_out: int,
        proof: Iterable[ProofStep],
    ):
        self._fan_out, self._levels = fan_out, []
        for _ in range(n_levels):
            groups = (
                digests[start : start + fan_out]
                for start in range(0, len(digests), fan_out)
            )
            self._levels.append([InnerNode(children) for children in groups])
            digests = [parent.digest for parent in self._levels[-1]]

        # ``tops`` holds the digest of the tile root, followed by those of its ancestors.
        self.tops, self._ancestors = list(digests), []
        for slot, siblings in proof:
            parent = InnerNode([*siblings[:slot], self.tops[-1], *siblings[slot:]])
            self._ancestors.append((parent, slot))
            self.tops.append(parent.digest)

    def proof(self, node_idx: int) -> list[ProofStep]:
        """Return the inclusion proof from the node at ``node_idx`` up to the Merkle root."""
        return [parent.steps[slot] for parent, slot in self._path(node_idx)]

    def fold(self, node_idx: int, digest: str) -> str:
        """Recompute the Merkle root with the node at ``node_idx`` replaced by ``digest``."""
        for parent, slot in self._path(node_idx):
            digest = parent.fold(slot, digest)
        return digest

    def _path(self, node_idx: int) -> list[tuple[InnerNode, int]]:
        local_path = []
        for parents in self._levels:
            node_idx, slot = divmod(node_idx, self._fan_out)
            local_path.append((parents[node_idx], slot))
        return local_path + self._ancestors
