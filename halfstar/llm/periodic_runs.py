"""Detect periodic runs (tandem repeats) in text using seed-and-extend along diagonals.

A run of period q matches itself shifted by the lag q. That overlap has a guaranteed minimum length,
so the run contains a k-gram (a seed) that occurs twice in the same text, q words apart. Each such
pair is extended along its diagonal until the words differ. The furthest position covered is stored
for each lag, so later pairs in the same span cost one lookup each.

Lags are searched in bands, and a band's seed length is its minimum guaranteed overlap. That is at
least one full period, so the next occurrence of a seed within a run is exactly one period later.
As a result only consecutive occurrences are paired, their lag is always the smallest period, and a
text of n words takes O(n log n) steps even if it consists of a single repeated word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import coverage_mask, list_array
from halfstar.llm.batches import apply_text_udf
from halfstar.llm.rows import unique_column_name
from halfstar.llm.words import TokenizedTexts

_RUN_FIELDS = ("start", "length", "period")
_ADDED_COLUMNS = {
    "n_words": "bigint",
    "runs": "array<struct<start: bigint, length: bigint, period: bigint>>",
    "n_dropped": "bigint",
    "collapsed_text": "string",
}
_INITIAL_STRIDE = 64


@dataclass(frozen=True)
class PeriodicRunConfig:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("a run must repeat at least three times")

    def least_length(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    def bands(self) -> Iterator[tuple[int, int]]:
        """Yield each band's minimum lag and its seed length, which is also its maximum lag."""
        min_lag = 1
        while True:
            lags = range(min_lag, max(min_lag, self.min_words) + 1)
            overlap = min(self.least_length(lag) - lag for lag in lags)
            yield min_lag, overlap
            min_lag = overlap + 1


def with_periodic_runs(
    docs: DataFrame, config: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Add the ``n_words``, ``runs``, ``n_dropped`` and ``collapsed_text`` columns.

    A run is a maximal periodic span of words, reported with its smallest ``period``. Its ``start``
    and ``length`` are measured in words, which must match exactly. Runs may overlap or be nested,
    and are sorted by start and period. ``collapsed_text`` drops every word after the first period
    of any run and joins the remaining words with single spaces.

    A null or empty text has no runs and collapses to an empty string. Rows are processed
    independently, without a shuffle, so duplicate rows and null ids do not affect the result.
    """
    result_col = unique_column_name(docs, "periodic")
    result_type = ", ".join(map(" ".join, _ADDED_COLUMNS.items()))
    annotated = docs.withColumn(
        result_col,
        apply_text_udf(lambda texts: _build_run_columns(texts, config), result_type),
    )
    return annotated.withColumns(
        {column: F.col(result_col)[column] for column in _ADDED_COLUMNS}
    ).drop(result_col)


def _build_run_columns(texts: pa.Array, config: PeriodicRunConfig) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    runs = np.fromiter(_find_runs(words, config), (np.int64, len(_RUN_FIELDS)))
    starts, lengths, periods = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
    collapsed = words.only(
        ~coverage_mask(starts + periods, starts + lengths, len(words.ids))
    )

    run_offsets = np.searchsorted(starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(run_offsets))
    run_structs = pa.StructArray.from_arrays(
        [starts - text_starts, lengths, periods], _RUN_FIELDS
    )
    runs_by_text = list_array(run_offsets, run_structs)
    n_dropped = words.lengths - collapsed.lengths
    columns = [words.lengths, runs_by_text, n_dropped, collapsed.joined()]
    return pa.StructArray.from_arrays(columns, list(_ADDED_COLUMNS))


def _find_runs(
    words: TokenizedTexts, config: PeriodicRunConfig
) -> Iterator[tuple[int, int, int]]:
    """Yield a `_RUN_FIELDS` tuple for each run, with starts indexing the concatenated texts."""
    seeds = _SeedIndex(words)
    end_by_lag: dict[int, int] = {}
    for min_lag, seed_length in config.bands():
        seeds.lengthen(seed_length)
        if not len(seeds.places):
            return
        for start, lag in seeds.pairs(min_lag, greatest_lag=seed_length):
            if start < end_by_lag.get(lag, 0):
                continue
            # Every seed in a span has a match, so the first pair is at the start of the span.
            end_by_lag[lag] = _end_of_agreement(words, start, lag)
            length = end_by_lag[lag] + lag - start
            if length >= config.least_length(lag):
                yield start, length, lag


def _end_of_agreement(words: TokenizedTexts, place: int, lag: int) -> int:
    """Return the first position from ``place`` with no match ``lag`` words later in its text."""
    limit = int(words.offsets[np.searchsorted(words.offsets, place, "right")]) - lag
    stride = _INITIAL_STRIDE
    while place < limit:
        stop = min(place + stride, limit)
        mismatches = words.ids[place:stop] != words.ids[place + lag : stop + lag]
        if mismatches.any():
            return place + int(mismatches.argmax())
        place, stride = stop, 2 * stride
    return limit


class _SeedIndex:
    """Index of the positions (``places``) of k-grams that occur more than once in the same text.

    Identical k-grams within a text share an id. A longer k-gram's id is derived from the two
    shorter ones that cover it (prefix doubling), so there are no hash collisions. The index shrinks
    as the seed length grows.
    """

    def __init__(self, words: TokenizedTexts):
        self._length, self._n_words = 1, len(words.ids)
        self._file(
            np.arange(self._n_words), words.owners() * len(words.vocabulary) + words.ids
        )

    def lengthen(self, length: int) -> None:
        while self._length < length:
            step = min(self._length, length - self._length)
            id_by_position = np.full(self._n_words + 1, -1)
            id_by_position[self.places] = self._numbers
            suffix_ids = id_by_position[self.places + step]
            is_repeated = suffix_ids >= 0
            self._file(
                self.places[is_repeated],
                self._numbers[is_repeated] * self._n_words + suffix_ids[is_repeated],
            )
            self._length += step

    def pairs(self, min_lag: int, greatest_lag: int) -> Iterator[tuple[int, int]]:
        """Yield each seed's position and lag to its next occurrence, if in range, left to right."""
        order = np.argsort(self._numbers, kind="stable")
        lags = np.zeros(len(order), np.int64)
        lags[order[:-1]] = np.diff(self.places[order]) * (
            np.diff(self._numbers[order]) == 0
        )
        in_band = (min_lag <= lags) & (lags <= greatest_lag)
        return zip(self.places[in_band].tolist(), lags[in_band].tolist())

    def _file(self, positions: np.ndarray, kgram_keys: np.ndarray) -> None:
        kgram_ids = pd.factorize(kgram_keys)[0]
        is_repeated = np.bincount(kgram_ids)[kgram_ids] > 1
        self.places, self._numbers = positions[is_repeated], kgram_ids[is_repeated]
