"""Exact substring deduplication using fixed-size blocks as anchors.

With a block size of half the minimum repeat length, every occurrence of a repeat contains one of
its document's non-overlapping blocks, so only those blocks are indexed:

1. Every block-sized rolling window probes the index in a join on its hash. A block that also occurs
   at another position is an anchor, and each of its occurrences is a hit.
2. Each hit is extended to the minimum repeat length at every possible alignment. An extension is
   confirmed if another has the same 128-bit digest, so false positives from the probe are harmless.
3. Overlapping confirmed extensions are merged into maximal spans, which are removed.

Hits and extensions are counted rather than paired, so a passage shared by a third of the corpus
costs no more per occurrence than one that occurs twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from halfstar.llm.arrays import (
    HashFilter,
    factorize,
    coverage_mask,
    distinct,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
)
from halfstar.llm.bundles import BUNDLE_BYTES, Bundle, BundleTable, HashPass
from halfstar.llm.words import TokenizedTexts
from halfstar.scratch import discard, materialize


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the corpus.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (words
    joined by single spaces) and the removed ``spans`` (``start`` and exclusive ``stop``, in words).
    All occurrences are removed, including the first, so duplicate rows lose all their words. Texts
    shorter than ``min_words`` are kept in full, and a null text becomes an empty string.
    ``bundle_bytes`` affects only performance.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    bundles = BundleTable(docs.select("doc_id", "text"), bundle_bytes)
    search = _PassageSearch(min_words)
    index_df = materialize(bundles.visit(search.index, "key bigint"))
    bundles.count_elsewhere("probes", search.probes, max_waves=2, among=index_df)
    discard(index_df)
    bundles.store(extended=search.extend)
    bundles.count_elsewhere(
        "extensions", search.extensions, max_waves=2, keys=["high", "low"]
    )
    return bundles.visit(
        search.cut,
        f"doc_id {docs.select('doc_id').dtypes[0][1]}, n_words bigint, n_removed bigint,"
        " kept_text string, spans array<struct<start: bigint, stop: bigint>>",
    )


class _Occurrences:
    """Word positions in a bundle, grouped by content, with their group ids in ``numbers``.

    A group's first position is its slot in the partial counts, ``tally``.
    """

    def __init__(
        self, positions: np.ndarray, content_keys: np.ndarray, **keys: np.ndarray
    ):
        self.places, (self.numbers, first_indices) = positions, factorize(content_keys)
        self.tally = {
            name: values[first_indices]
            for name, values in {**keys, "slot": positions}.items()
        }
        self.tally["count"] = np.bincount(self.numbers)

    def repeated(
        self, bundle: Bundle, name: str, eligible: np.ndarray | bool = True
    ) -> np.ndarray:
        """Return positions whose content recurs in another bundle or, if ``eligible``, this one."""
        is_shared = bundle.shared(name, self.tally["slot"])
        return self.places[
            (is_shared | eligible & (self.tally["count"] > 1))[self.numbers]
        ]


@dataclass(frozen=True)
class _PassageSearch:
    """Executor-side steps of the search. A position is a word's index within its bundle."""

    min_words: int

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    def index(self, bundle: Bundle) -> pa.RecordBatch:
        """Return the distinct hashes of the bundle's blocks."""
        _, hashes = self._windows(bundle.words, step=self.block)
        return pa.record_batch({"key": distinct(hashes).view(np.int64)})

    def probes(self, bundle: Bundle, hash_pass: HashPass) -> dict[str, np.ndarray]:
        """Count the hashes of the bundle's rolling windows for this pass."""
        starts, hashes = self._windows(bundle.words)
        selected = hash_pass.select(hashes)
        return _Occurrences(
            starts[selected], hashes[selected], key=hashes[selected]
        ).tally

    def extend(self, bundle: Bundle) -> np.ndarray:
        """Return the start positions of all ``min_words``-word windows that contain a hit."""
        words, (starts, hashes) = bundle.words, self._windows(bundle.words)
        block_starts = self._window_starts(words, step=self.block)
        shared_hashes = hashes[bundle.shared("probes", starts)]
        anchor_hashes = np.append(
            shared_hashes, hashes[starts.searchsorted(block_starts)]
        )
        candidates = np.flatnonzero(
            HashFilter(anchor_hashes, sparseness=16).may_contain(hashes)
        )
        windows = _Occurrences(starts[candidates], hashes[candidates])
        is_block = np.zeros(len(windows.tally["slot"]), bool)
        is_block[windows.numbers[windows.places.searchsorted(block_starts)]] = True
        hits = windows.repeated(bundle, "probes", eligible=is_block)

        min_starts = np.maximum(hits + self.block - self.min_words, 0)
        starts = words.window_starts(self.min_words)
        return starts[coverage_mask(min_starts, hits + 1, len(words.ids))[starts]]

    def extensions(self, bundle: Bundle, hash_pass: HashPass) -> dict[str, np.ndarray]:
        """Count the digests of the bundle's extended hits for this pass."""
        return self._extended_hits(bundle, hash_pass).tally

    def cut(self, bundle: Bundle) -> pa.RecordBatch:
        """Return the bundle's documents with the confirmed extensions removed."""
        starts = self._extended_hits(bundle, HashPass()).repeated(bundle, "extensions")
        is_removed = coverage_mask(
            starts, starts + self.min_words, len(bundle.words.ids)
        )
        remaining_words = bundle.words.only(~is_removed)
        return pa.record_batch(
            {
                "doc_id": bundle.docs["doc_id"],
                "n_words": bundle.words.lengths,
                "n_removed": bundle.words.lengths - remaining_words.lengths,
                "kept_text": remaining_words.joined(),
                "spans": _mask_to_spans(is_removed, bundle.words.offsets),
            }
        )

    def _window_starts(self, words: TokenizedTexts, step: int = 1) -> np.ndarray:
        """Return block-sized window starts at stride ``step``, skipping texts under ``min_words``."""
        counts = ((words.lengths - self.block) // step + 1) * (
            words.lengths >= self.min_words
        )
        return np.repeat(words.offsets[:-1], counts) + step * concat_ranges(
            np.zeros_like(counts), counts
        )

    def _windows(
        self, words: TokenizedTexts, step: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self._window_starts(words, step)
        return starts, hash_spans(words.hashes(), starts, starts + self.block)

    def _extended_hits(self, bundle: Bundle, hash_pass: HashPass) -> _Occurrences:
        starts = bundle.places("extended")
        is_covered = coverage_mask(
            starts, starts + self.min_words, len(bundle.words.ids)
        )
        words = bundle.words.only(is_covered)
        local_starts = lengths_to_offsets(is_covered)[starts]
        # Equal passages have equal byte lengths, so hashing the length puts them in the same pass.
        byte_offsets = lengths_to_offsets(
            pc.binary_length(words.vocabulary).to_numpy()[words.ids]
        )
        selected = hash_pass.select(
            mix64(
                byte_offsets[local_starts + self.min_words] - byte_offsets[local_starts]
            )
        )
        starts = starts[selected]
        local_starts = local_starts[selected]

        passages = chain.from_iterable(
            words.passages(local_starts, local_starts + self.min_words)
        )
        digests = b"".join(map(xxhash.xxh3_128_digest, passages))
        high, low = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        content_keys = factorize(high)[0] * len(starts) + factorize(low)[0]
        return _Occurrences(starts, content_keys, high=high, low=low)


def _mask_to_spans(is_removed: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the maximal spans of removed words in each text."""
    # A span continues to the next word if both words are removed and belong to the same text.
    continues_span = np.append(is_removed, False) & np.insert(is_removed, 0, False)
    continues_span[offsets] = False
    starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    stops = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    return list_array(span_offsets, spans)
