"""Word shingling, MinHash signatures and Jaccard similarity checks."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    distinct,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    run_start_mask,
)
from halfstar.llm.words import TokenizedTexts

SKETCH_TYPE = (
    "n_shingles bigint, digest binary, signature array<int>, short_signature binary"
)
# Permute shingles in batches of about this size so that they stay in the CPU cache.
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash parameters. Texts match if their Jaccard similarity is at least ``min_percent``.

    Each signature has ``coordinates`` values. ``miss_rate`` bounds the false negative probability
    for a pair exactly at the threshold; more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.min_collisions < 1
        ):
            raise ValueError(
                "need shingles of a word or more, a percentage and enough coordinates"
            )

    @property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates for a pair to be a candidate."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(binomial_cdf)
            if probability > self.miss_rate
        )

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than ``shingle_words`` yields one shingle. A text without words yields none.
        """
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        widths = np.minimum(words.lengths, self.shingle_words)
        counts = np.where(widths > 0, words.lengths - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        shingles = hash_spans(
            words.hashes(), starts, starts + np.repeat(widths, counts)
        )
        return [
            distinct(shingles[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        ]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute a `SKETCH_TYPE` struct for each text.

        Identical shingle sets have the same digest, and an empty set has a null digest. The short
        signature keeps one byte of each value; accidental byte collisions only add candidates.
        """
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        signatures = np.zeros((len(sets), self.coordinates), np.int32)
        signatures[sizes > 0] = self._signatures(
            [shingles for shingles in sets if len(shingles)]
        )
        digests = pa.array(
            list(map(xxhash.xxh3_128_digest, sets)), pa.binary(), mask=sizes == 0
        )
        offsets = np.arange(len(sets) + 1) * self.coordinates
        fields = {
            "n_shingles": sizes,
            "digest": digests,
            "signature": list_array(offsets, signatures.ravel()),
            "short_signature": list(map(bytes, (signatures >> 24).astype(np.uint8))),
        }
        return pa.record_batch(fields).to_struct_array()

    def largest_partner(self, n_shingles: Column, n_shared: Column) -> Column:
        """Return the maximum size of a matching set, given an overlap of ``n_shared`` shingles."""
        return (
            F.floor(n_shared * (100 + self.min_percent) / self.min_percent) - n_shingles
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty sets from `shingle_sets` meet the Jaccard threshold."""
        n_shared = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * n_shared >= self.min_percent * (len(left) + len(right) - n_shared)

    def _signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the low 32 bits of each set's minimum per permutation (high bits are near 0)."""
        multipliers = mix64(np.arange(self.coordinates)) | 1
        offsets = lengths_to_offsets(
            np.array([len(shingles) for shingles in sets], np.int64)
        )[:-1]
        min_hashes = np.empty((self.coordinates, len(sets)), np.uint64)
        batch_starts = np.flatnonzero(run_start_mask(offsets // _SHINGLE_BATCH_SIZE))
        for start, end in pairwise([*batch_starts, len(sets)]):
            shingles, set_starts = (
                np.concatenate(sets[start:end]),
                offsets[start:end] - offsets[start],
            )
            for multiplier, row in zip(multipliers, min_hashes):
                np.minimum.reduceat(
                    shingles * multiplier, set_starts, out=row[start:end]
                )
        return min_hashes.T.astype(np.int32)
