"""Benchmark decontamination by fuzzy matching of benchmark items against documents.

Items are bucketed by length, and each bucket gets a `CGKIndex` whose window is the bucket's minimum
length. The number of walks is doubled until the index reaches the target recall on synthetic copies
with the maximum allowed edits. Document windows are embedded in the same way, and each collision is
verified by the exact edit distance between the whole item and the surrounding text.

Items over 100 words are indexed in parts. At least one part has no more than its proportional share
of the edits.

Two lossless filters reduce the work. An edit changes at most three of an item's trigrams, so
windows with too few benchmark trigrams are not embedded. Items that start with the same instruction
share LSH buckets, so only those with a nearby `RarePieceIndex` hit are verified.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import SEED
from halfstar.llm.arrays import (
    HashFilter,
    distinct,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    run_start_mask,
)
from halfstar.llm.batches import apply_text_udf
from halfstar.llm.cgk import CGKIndex, best_match
from halfstar.llm.rare_pieces import RarePieceIndex
from halfstar.llm.rows import row_key, unique_column_name
from halfstar.llm.words import PUNCTUATION_PATTERN, TokenizedTexts
from halfstar.scratch import discard, materialize

MAX_INDEX_BYTES = 128 << 20
# Estimated index size per item and per byte of item text.
_BYTES_PER_ITEM, _BYTES_PER_BYTE = 4096, 24
_MATCH_FIELDS = ("item_id", "distance", "start", "stop")
_MATCHES_TYPE = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _MATCH_FIELDS)}>>"
)
# Items in the same length bucket differ in length by less than this factor.
_LENGTH_BUCKET_FACTOR = 1.25
_MAX_WINDOW = 100
_NUM_TRIAL_COPIES = 400
_NGRAM_SIZE = 3
# Scripts that are written without spaces, in which each character counts as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


@dataclass(frozen=True)
class MatchTolerance:
    """Edit distance threshold and target recall for fuzzy matching.

    A passage matches if at most ``edit_percent`` of the item's words are substituted, inserted or
    deleted. ``recall`` is the fraction of passages detected with that many edits at random
    positions. Recall is higher with fewer edits, and exact matches are always detected.
    """

    edit_percent: int = 20
    recall: float = 0.99

    def __post_init__(self):
        if not (0 <= self.edit_percent < 50 and 0 < self.recall < 1):
            raise ValueError(
                "edit_percent must be below 50, and recall between 0 and 1"
            )

    def edits(self, n_words: int) -> int:
        return n_words * self.edit_percent // 100


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    output_col: str = "matches",
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add a sorted array with the best match of each ``benchmark`` item that a document contains.

    A match has the nullable ``item_id``, the edit ``distance`` in words, and the passage's
    ``start`` and ``stop`` word offsets in the document. Case and punctuation are ignored. Texts
    and items that are null or have no words match nothing, and duplicate items count once.

    The documents are not shuffled unless the index would exceed ``max_index_bytes``. In that case
    the benchmark is sharded, the documents are scanned once per shard, and the matches from all
    shards are joined back to them.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    index_bytes = F.sum(
        F.octet_length("text").cast("bigint") * _BYTES_PER_BYTE + _BYTES_PER_ITEM
    )
    n_shards = math.ceil((items.agg(index_bytes).first()[0] or 0) / max_index_bytes)

    def find_matches(shard: DataFrame) -> Column:
        return apply_text_udf(
            BenchmarkIndex(shard.toArrow(), tolerance).search, _MATCHES_TYPE
        )

    if n_shards <= 1:
        match_array = find_matches(items) if n_shards else F.array().cast(_MATCHES_TYPE)
        return docs.withColumn(output_col, F.sort_array(match_array))

    key_col = unique_column_name(docs, f"{output_col}_key")
    shard_matches = []
    for shard_id in range(n_shards):
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard_id
        )
        exploded_match = F.explode(find_matches(shard)).alias("match")
        shard_matches.append(
            materialize(docs.select(row_key().alias(key_col), exploded_match))
        )
    by_document = reduce(DataFrame.union, shard_matches).groupBy(key_col)
    matches = materialize(
        by_document.agg(F.sort_array(F.collect_set("match")).alias(output_col))
    )
    discard(*shard_matches)
    joined = (
        docs.drop(output_col)
        .join(matches, row_key() == F.col(key_col), "left")
        .drop(key_col)
    )
    return joined.withColumn(output_col, F.coalesce(output_col, F.array()))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop documents in which `with_benchmark_matches` finds a match, preserving all columns."""
    matches_col = unique_column_name(docs, "matches")
    annotated = with_benchmark_matches(docs, benchmark, tolerance, matches_col)
    return annotated.filter(F.size(matches_col) == 0).drop(matches_col)


class BenchmarkIndex:
    """Fuzzy search index over benchmark items, built from a table of ``item_id`` and ``text``."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        items = items.sort_by([("text", "ascending"), ("item_id", "ascending")])
        words = _tokenize_normalized(items["text"])
        hashes = words.hashes()
        self._tolerance = tolerance
        self._ids = items["item_id"].to_pylist()
        self._items = np.split(hashes, words.offsets[1:-1])
        starts = words.window_starts(_NGRAM_SIZE)
        self._trigrams = HashFilter(hash_spans(hashes, starts, starts + _NGRAM_SIZE))

        self._longest_match = words.lengths + tolerance.edits(words.lengths)
        by_length = defaultdict(dict)
        for item in np.flatnonzero(words.lengths):
            n_parts = math.ceil(words.lengths[item] / _MAX_WINDOW)
            for part in np.array_split(self._items[item], n_parts):
                by_length[_length_bucket(len(part))][item, part.tobytes()] = part
        self._groups = [
            (
                np.array([item for item, _ in parts]),
                _LengthGroup(list(parts.values()), tolerance),
            )
            for parts in by_length.values()
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return a list of matches for each text."""
        words = _tokenize_normalized(texts)
        hashes = words.hashes()
        best_matches = [{} for _ in range(len(texts))]
        for text_idx, item, low, high in self._candidates(words, hashes):
            pattern = self._items[item].tolist()
            text_start = int(words.offsets[text_idx])
            distance, length = best_match(pattern, hashes[low:high].tolist())
            if distance <= self._tolerance.edits(len(pattern)):
                stop = low + length
                _, length = best_match(pattern[::-1], hashes[low:stop][::-1].tolist())
                match = (distance, stop - length - text_start, stop - text_start)
                best_matches[text_idx][item] = min(
                    match, best_matches[text_idx].get(item, match)
                )
        matches = [
            [(self._ids[item], *match) for item, match in by_item.items()]
            for by_item in best_matches
        ]
        return pa.array(
            matches, pa.list_(pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.int64())))
        )

    def _candidates(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text, item, low, high) word ranges covering any match near a colliding window."""
        starts = words.window_starts(_NGRAM_SIZE)
        trigram_hits = np.zeros(len(hashes), bool)
        trigram_hits[starts] = self._trigrams.may_contain(
            hash_spans(hashes, starts, starts + _NGRAM_SIZE)
        )
        cumulative_hits = lengths_to_offsets(trigram_hits)
        candidates = set()
        for members, group in self._groups:
            max_span = group.reach
            hits_in_span = (
                np.pad(cumulative_hits, (0, max_span), "edge")[max_span:]
                - cumulative_hits
            )
            starts = np.flatnonzero(hits_in_span[:-1] >= group.least_trigrams)
            candidates.update(self._colliding(group, members, words, hashes, starts))
        for text_idx, item, cell in candidates:
            cell_size, (text_start, text_end) = (
                int(self._longest_match[item]),
                words.offsets[text_idx : text_idx + 2],
            )
            yield text_idx, item, int(max((cell - 1) * cell_size, text_start)), int(
                min((cell + 2) * cell_size, text_end)
            )

    def _colliding(
        self,
        group: _LengthGroup,
        members: np.ndarray,
        words: TokenizedTexts,
        hashes: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text, item, cell) for each cell with a rare piece of an item that collides nearby.

        Word positions are binned into cells the size of the item's longest match, so that nearby
        hits are verified together.
        """
        collisions = group.index.collisions(hashes, starts)
        max_span = group.reach
        window_starts = distinct(collisions & 0xFFFFFFFF)
        scan_stops = np.minimum(window_starts + max_span, len(hashes))
        scan_starts = np.maximum(
            window_starts - max_span, np.append(0, scan_stops)[:-1]
        )
        parts, positions = group.pieces.find(
            hashes, concat_ranges(scan_starts, scan_stops - scan_starts)
        )
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        cells = positions // self._longest_match[members[parts]]
        is_first = run_start_mask(parts, text_indices, cells)
        parts, text_indices, cells = (
            parts[is_first],
            text_indices[is_first],
            cells[is_first],
        )

        cell_sizes = self._longest_match[members[parts]]
        lows = np.maximum(cells * cell_sizes - max_span, words.offsets[text_indices])
        highs = np.minimum(
            (cells + 1) * cell_sizes + max_span, words.offsets[text_indices + 1]
        )
        has_collision = group.index.collide(collisions, parts, lows, highs)
        return zip(
            *(
                column[has_collision].tolist()
                for column in (text_indices, members[parts], cells)
            )
        )


class _LengthGroup:
    """Indexes for the items in one length bucket.

    Any match contains at least ``least_trigrams`` item trigrams within ``reach`` words.

    The number of walks is tuned on random sequences of the bucket's lengths rather than on the
    items, so an item's keys do not depend on which other items are indexed with it.
    """

    def __init__(self, items: list[np.ndarray], tolerance: MatchTolerance):
        bucket = _length_bucket(len(items[0]))
        lengths = [n for n in range(1, _MAX_WINDOW + 1) if _length_bucket(n) == bucket]
        self.reach = max(n + tolerance.edits(n) for n in lengths)
        self.least_trigrams = min(
            n + 1 - _NGRAM_SIZE * (tolerance.edits(n) + 1) for n in lengths
        )
        self.pieces = RarePieceIndex(
            items, [tolerance.edits(len(words)) for words in items]
        )

        rng = np.random.default_rng(SEED)
        sizes = np.resize(lengths, _NUM_TRIAL_COPIES)
        trials = [rng.integers(2**64, size=size, dtype=np.uint64) for size in sizes]
        edited_trials = [
            _apply_random_edits(words, tolerance.edits(len(words)), rng)
            for words in trials
        ]
        n_walks = 1
        while (
            CGKIndex(trials, lengths[0], n_walks, SEED).recall(edited_trials)
            < tolerance.recall
        ):
            n_walks *= 2
        self.index = CGKIndex(items, lengths[0], n_walks, SEED)


def _length_bucket(n_words: int) -> int:
    return int(math.log(n_words, _LENGTH_BUCKET_FACTOR))


def _apply_random_edits(
    words: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with ``n_edits`` random substitutions, deletions or insertions."""
    edited = words.tolist()
    for edit_type in rng.integers(3, size=n_edits):
        position = rng.integers(len(edited))
        n_deleted, n_inserted = [(1, 1), (1, 0), (0, 1)][edit_type]
        edited[position : position + n_deleted] = [
            int(rng.integers(2**63))
        ] * n_inserted
    return np.array(edited, np.uint64)


def _tokenize_normalized(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Tokenize into runs of letters and digits, with NFKC normalization and case folding."""
    words = TokenizedTexts.of(texts)
    vocabulary = pc.utf8_upper(pc.utf8_normalize(words.vocabulary, "NFKC"))
    vocabulary = pc.replace_substring(vocabulary, "ẞ", "SS")
    vocabulary = pc.replace_substring_regex(
        vocabulary, f"({_UNSPACED_SCRIPT_PATTERN})|{PUNCTUATION_PATTERN}", r" \1 "
    )
    return words.respelled(vocabulary)
