"""Locality-sensitive hashing for edit distance, on sequences of word hashes.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence.
Each step emits the current word, then advances or stays based on a hash of the step and the word.
Two walks that diverge at an edit soon realign, so a small edit distance becomes a small Hamming
distance. Sampling a few steps of a walk gives an LSH key that near-duplicates are likely to share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from halfstar.llm.arrays import HashFilter, mix64, lengths_to_offsets

_SAMPLES_PER_WALK = 4
_STEPS_PER_SAMPLE = 4
# Windows are embedded in batches of about this many keys.
_KEY_BATCH_SIZE = 1 << 17


class CGKIndex:
    """LSH index of sequences of at least ``window`` words, keyed by ``n_walks`` CGK embeddings."""

    def __init__(
        self, sequences: Sequence[np.ndarray], window: int, n_walks: int, seed: int
    ):
        rng = np.random.default_rng([seed, window])
        self.window, self.n_walks = window, n_walks
        self._coins = (
            rng.integers(2**64, size=(2 * window, n_walks, 1), dtype=np.uint64) | 1
        )
        # For each step, the keys that sample it. Key j samples walk j % n_walks.
        step_ranks = rng.random((2 * window, n_walks * _SAMPLES_PER_WALK)).argsort(
            axis=0
        )
        self._sampled = [
            np.flatnonzero(ranks < _STEPS_PER_SAMPLE) for ranks in step_ranks
        ]

        prefixes = np.concatenate([words[:window] for words in sequences])
        keys = self._keys(prefixes, np.arange(len(sequences)) * window)
        self._filed, buckets = np.unique(keys, return_inverse=True)
        self._buckets_of = buckets.reshape(keys.shape).T.astype(np.int32)
        self._filter = HashFilter(self._filed, sparseness=16)

    def collisions(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the non-empty buckets each window hashes to, as sorted ``bucket << 32 | start``.

        Bucket members are not enumerated, so the cost is independent of bucket size.
        """
        results = [np.zeros(0, np.int64)]
        for batch in self._batches(len(starts)):
            keys = self._keys(words, starts[batch]).ravel()
            candidates = np.flatnonzero(self._filter.may_contain(keys))
            buckets = np.searchsorted(self._filed, keys[candidates])
            is_hit = self._filed.take(buckets, mode="clip") == keys[candidates]
            results.append(
                (buckets << 32 | starts[batch][candidates % len(starts[batch])])[is_hit]
            )
        return np.sort(np.concatenate(results))

    def collide(
        self,
        collisions: np.ndarray,
        sequence_ids: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
    ) -> np.ndarray:
        """Return whether each sequence shares a bucket with a window starting in [low, high)."""
        results = [np.zeros(0, bool)]
        for batch in self._batches(len(sequence_ids)):
            buckets = self._buckets_of[sequence_ids[batch]].astype(np.int64) << 32
            starts = np.searchsorted(collisions, buckets | lows[batch, None])
            stops = np.searchsorted(collisions, buckets | highs[batch, None])
            results.append((starts < stops).any(axis=1))
        return np.concatenate(results)

    def recall(self, queries: Sequence[np.ndarray]) -> float:
        """Given one query per indexed sequence, return the fraction that collide with it."""
        offsets = lengths_to_offsets(np.array([len(words) for words in queries]))
        collisions = self.collisions(np.concatenate(queries), np.arange(offsets[-1]))
        return self.collide(
            collisions, np.arange(len(queries)), offsets[:-1], offsets[1:]
        ).mean()

    def _batches(self, n_rows: int) -> Iterator[slice]:
        batch_size = max(_KEY_BATCH_SIZE // (self.n_walks * _SAMPLES_PER_WALK), 1)
        return (
            slice(start, start + batch_size) for start in range(0, n_rows, batch_size)
        )

    def _keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one column of LSH keys per window. Walks are clamped to its last word."""
        positions = np.tile(starts, (self.n_walks, 1))
        last_positions = starts + self.window - 1
        n_keys = self.n_walks * _SAMPLES_PER_WALK
        keys = np.repeat(mix64(np.arange(n_keys))[:, None], len(starts), axis=1)
        for multipliers, key_indices in zip(self._coins, self._sampled):
            step_hashes = words.take(positions, mode="clip") * multipliers
            keys[key_indices] += step_hashes[key_indices % self.n_walks]
            positions += (step_hashes >> 63).view(np.int64)
            np.minimum(positions, last_positions, out=positions)
        return keys


def best_match(pattern: Sequence[int], words: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a span of ``words``, and the span's end.

    Uses the bit-parallel algorithm of Myers (1999), which stores a column of the distance matrix
    as bit vectors of positive and negative vertical deltas (``vp``, ``vn``). ``hp`` and ``hn`` are
    the horizontal deltas, and ``d0`` marks the zero diagonal deltas.
    """
    position_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for stop, word in enumerate(words, 1):
        eq = position_masks.get(word, 0) | vn
        d0 = (((eq & vp) + vp) ^ vp | eq) & full_mask
        hp, hn = vn | full_mask & ~(d0 | vp), vp & d0
        distance += (hp >> last_bit) - (hn >> last_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0
        if distance < best[0]:
            best = (distance, stop)
    return best
