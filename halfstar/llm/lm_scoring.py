"""Score texts with an n-gram model encoded as a weighted backoff automaton (Allauzen et al., 2003).

Each state is a token history. Each n-gram seen in training is an arc weighted by its smoothed log
probability, and each state has a failure arc that backs off by dropping the oldest token. A text
is scored in a single left-to-right pass by summing the weights along its path.

The model is unpruned, so it is too large for a single task. Spark counts n-grams by 64-bit hash,
lower orders first. Each bundle of documents is then joined to the counts of its own n-grams and
builds only the part of the automaton reachable from its texts.

Smoothing uses Witten-Bell-style interpolation with the backoff history h':

    P(w | h) = (c(h w) + m P(w | h')) / (c(h) + m),    m = novelty * c(h) ** growth

``m`` is the number of distinct tokens that follow h, estimated by Heaps' law. Unigrams use add-one
smoothing, with one extra token for all out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_duplicates,
)
from halfstar.llm.bundles import BUNDLE_BYTES, Bundle, BundleTable, HashPass

# Tokens per segment and segments per batch. Traversal is vectorized across a batch's segments, and
# batches are sized so that their arcs fit in the CPU cache.
_STRETCH, _SIDE_BY_SIDE = 15, 2048
_NO_ARC = -1


@dataclass(frozen=True)
class Smoothing:
    """Parameters controlling how much probability mass a history reserves for backoff."""

    novelty: float = 5.0
    growth: float = 0.8

    def mass(self, counts: np.ndarray) -> np.ndarray:
        return self.novelty * np.maximum(counts, 1) ** self.growth


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Train on documents where ``held_out`` is false or null, then score every document.

    Each text is split into ASCII-lowercased words followed by an end-of-text token, so a null or
    empty text has one token. Rows are not deduplicated.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and the text's log10 probability under add-one unigrams (``base_score``) and
    under the full model (``score``). Both scores are 0 if there is no training data. Scores do not
    depend on ``bundle_bytes`` or partitioning.
    """
    if order < 1:
        raise ValueError("order must be positive")
    df = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    bundles = BundleTable(df, bundle_bytes, lower_case=True)
    bundles.count_elsewhere(
        _count_table_name(0), partial(_count_short_ngrams, order > 1), max_waves=2
    )
    bundles.store(**_candidate_position_finders(2, order))
    n_tokens, vocab_size = _count_tokens_and_types(bundles)
    for k in range(2, order):
        bundles.count_elsewhere(
            _count_table_name(k), partial(_count_long_ngrams, k), max_waves=2
        )
        if finders := _candidate_position_finders(k + 1, order):
            bundles.store(**finders)

    def score_bundle(bundle: Bundle) -> pa.RecordBatch:
        ngrams = _BundleNgrams(bundle, order)
        counts = [ngrams.counts(k) for k in range(order)]
        unigram_probs = (counts[0] + 1) / (n_tokens + vocab_size + 1)
        log_probs = _Automaton(ngrams, counts, unigram_probs, smoothing).traverse()
        tokens = ngrams.stream.tokens[1:]
        starts = ngrams.stream.offsets[:-1]
        return pa.record_batch(
            {
                "doc_id": bundle.docs["doc_id"],
                "held_out": bundle.docs["held_out"],
                "n_tokens": np.diff(ngrams.stream.offsets),
                "n_known": np.add.reduceat(
                    counts[0][tokens] > 0, starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(starts), n_tokens),
                "base_score": np.add.reduceat(np.log10(unigram_probs)[tokens], starts),
                "score": np.add.reduceat(log_probs, starts),
            }
        )

    return bundles.visit(
        score_bundle,
        f"doc_id {df.dtypes[0][1]}, held_out boolean, n_tokens bigint, n_known bigint,"
        " train_tokens bigint, base_score double, score double",
    )


def _count_table_name(k: int) -> str:
    """Return the name of the count table for (k + 1)-grams.

    Unigrams and bigrams are counted together: few words are unique to one bundle, so counting
    unigrams first would prune few bigrams.
    """
    return f"grams_{max(k, 1)}"


def _count_short_ngrams(
    with_bigrams: bool, bundle: Bundle, wave: HashPass
) -> dict[str, np.ndarray]:
    stream = _TokenStream(bundle)
    hashes = stream.token_hashes()
    slots = wave.select(hashes)
    unigrams = {
        "key": hashes[slots],
        "slot": slots,
        "count": stream.token_counts()[slots],
    }
    if not with_bigrams:
        return unigrams
    bigrams = stream.tally(1, stream.ends(1), hashes, wave)
    return {name: np.append(unigrams[name], bigrams[name]) for name in unigrams}


def _candidate_position_finders(
    k: int, order: int
) -> dict[str, Callable[[Bundle], np.ndarray]]:
    """Return the finder of the positions to store for `_count_long_ngrams`, if ``k < order``.

    These are the end positions of the (k + 1)-grams that may occur in other bundles, because both
    their k-token prefix and suffix do.
    """

    def find_candidate_ends(bundle: Bundle) -> np.ndarray:
        ngrams = _BundleNgrams(bundle, order=k)
        is_shared = bundle.shared(_count_table_name(k - 1), ngrams.slots[-1])[
            ngrams.ending_at[-1]
        ]
        ends = ngrams.stream.ends(k)
        return ends[is_shared[ends - 1] & is_shared[ends]]

    return {f"ends_{k}": find_candidate_ends} if k < order else {}


def _count_long_ngrams(k: int, bundle: Bundle, wave: HashPass) -> dict[str, np.ndarray]:
    stream = _TokenStream(bundle)
    return stream.tally(k, bundle.places(f"ends_{k}"), stream.token_hashes(), wave)


def _count_tokens_and_types(bundles: BundleTable) -> tuple[int, int]:
    """Return the number of training tokens and the vocabulary size.

    Each bundle reports its share of every token's global count. A token's shares sum to one, so
    the sum of all shares is the distinct count.
    """

    def compute_partial_sums(bundle: Bundle) -> pa.RecordBatch:
        local = _TokenStream(bundle).token_counts()
        share = local / np.maximum(
            local + bundle.elsewhere(_count_table_name(0), np.arange(len(local))), 1
        )
        return pa.record_batch({"n": [local.sum()], "share": [share.sum()]})

    sums = (
        bundles.visit(compute_partial_sums, "n bigint, share double")
        .groupBy()
        .sum()
        .first()
    )
    return tuple(round(value or 0) for value in sums)


class _TokenStream:
    """A bundle's texts concatenated into ``tokens``, with ``end`` first and after each text.

    Each text's end token doubles as the start token of the next. In a count table, a unigram's
    slot is its token id, and a longer n-gram's slot is ``end`` plus the end position of its first
    occurrence.
    """

    def __init__(self, bundle: Bundle):
        words = self._words = bundle.words
        self.end = len(words.vocabulary)
        self.offsets = lengths_to_offsets(words.lengths + 1)
        self.tokens = np.insert(words.ids, words.offsets, self.end)
        held_out = bundle.docs["held_out"].to_numpy(zero_copy_only=False)
        self.learned = np.append(False, np.repeat(~held_out, words.lengths + 1))

    def token_counts(self) -> np.ndarray:
        return np.bincount(self.tokens[self.learned], minlength=self.end + 1)

    def token_hashes(self) -> np.ndarray:
        return np.append(self._words.vocabulary_hashes(), mix64(np.zeros(1, np.uint64)))

    def ends(self, k: int) -> np.ndarray:
        """Return the end positions of all (k + 1)-grams."""
        return concat_ranges(
            self.offsets[:-1] + k, np.maximum(np.diff(self.offsets) + 1 - k, 0)
        )

    def tally(
        self, k: int, ends: np.ndarray, token_hashes: np.ndarray, wave: HashPass
    ) -> dict[str, np.ndarray]:
        """Return the distinct (k + 1)-grams ending at ``ends`` and their training counts."""
        position_hashes = token_hashes.take(self.tokens)
        hashes = position_hashes[ends - k]
        for lag in reversed(range(k)):
            hashes = mix64(hashes) + position_hashes[ends - lag]
        selected = wave.select(hashes)
        hashes, ends = hashes[selected], ends[selected]
        dup_idx, first_idx = find_duplicates(hashes)
        counts = self.learned[ends].astype(np.int64)
        np.add.at(counts, first_idx, counts[dup_idx])
        unique = np.delete(np.arange(len(ends)), dup_idx)
        return {
            "key": hashes[unique],
            "slot": self.end + ends[unique],
            "count": counts[unique],
        }


class _BundleNgrams:
    """The n-grams in a bundle's ``stream``, identified by the end of their first occurrence.

    ``ending_at[k]`` maps each position to the id of the (k + 1)-gram ending there; unigrams use
    their token ids. Most n-grams occur once, so lookups by id are nearly sequential.
    """

    def __init__(self, bundle: Bundle, order: int):
        self._bundle = bundle
        stream = self.stream = _TokenStream(bundle)
        positions = np.arange(len(stream.tokens))
        self.ending_at = np.stack([stream.tokens, *[positions] * (order - 1)])
        self.slots = [
            np.arange(stream.end + 1),
            *[stream.end + positions] * (order - 1),
        ]
        is_repeated = np.ones(len(positions), bool)
        for k in range(1, order):
            # A (k + 1)-gram can repeat only if both its k-token prefix and suffix do.
            ends, lower_order_ids = stream.ends(k), self.ending_at[k - 1]
            ends = ends[is_repeated[ends - 1] & is_repeated[ends]]
            ngram_keys = (
                lower_order_ids[ends - 1] * (stream.end + 1) + stream.tokens[ends]
            )
            dup_ends, first_ends = (ends[idx] for idx in find_duplicates(ngram_keys))
            self.ending_at[k, dup_ends] = first_ends
            is_repeated[:] = False
            is_repeated[dup_ends] = is_repeated[first_ends] = True

    def counts(self, k: int) -> np.ndarray:
        """Return the training count of each (k + 1)-gram, summed across all bundles."""
        local = np.bincount(
            self.ending_at[k][self.stream.learned], minlength=len(self.slots[k])
        )
        return local + self._bundle.elsewhere(_count_table_name(k), self.slots[k])


class _Automaton:
    """The states and arcs reachable from a bundle's texts. State 0 is the empty history.

    Arcs are indexed by n-gram id, so finding the arc for the next token is a direct lookup.
    """

    def __init__(
        self,
        ngrams: _BundleNgrams,
        counts: list[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ):
        self._history = len(counts) - 1
        self._ending_at = ngrams.ending_at
        sizes = [len(order_counts) for order_counts in counts]
        start_state = 1 + ngrams.stream.end
        self._first_arc = lengths_to_offsets(np.array(sizes))
        self._depth = np.repeat(np.arange(len(sizes)), [1, *sizes[:-1]])
        # The empty history has an arc for every token, so it never backs off.
        targets = (1 + np.arange(len(unigram_probs))) * (self._history > 0)
        arcs = [(targets, np.log10(unigram_probs))]
        failures = [(np.zeros(1, np.int64), np.zeros(1))]
        backoff_states = np.zeros_like(targets)
        probs = unigram_probs
        for k in range(1, len(counts)):
            mass = smoothing.mass(counts[k - 1])
            denominator = counts[k - 1] + mass
            failures.append((backoff_states, np.log10(mass / denominator)))
            history = np.roll(ngrams.ending_at[k - 1], 1)
            suffix = ngrams.ending_at[k - 1]
            probs = (counts[k] + mass[history] * probs[suffix]) / denominator[history]

            backoff_states = 1 + self._first_arc[k - 1] + suffix
            ngram_states = 1 + self._first_arc[k] + np.arange(len(suffix))
            next_states = ngram_states if k < self._history else backoff_states
            targets = np.where(targets[suffix] == start_state, start_state, next_states)
            arcs.append((np.where(counts[k] > 0, targets, _NO_ARC), np.log10(probs)))

        self._arc_target, self._arc_weight = map(np.concatenate, zip(*arcs))
        self._failure_target, self._failure_weight = map(np.concatenate, zip(*failures))

    def traverse(self) -> np.ndarray:
        """Return the log10 probability of each token given its history."""
        n_tokens = self._ending_at.shape[1]
        starts = np.arange(1, n_tokens, _STRETCH)
        batches = np.split(starts, range(_SIDE_BY_SIDE, len(starts), _SIDE_BY_SIDE))
        return np.concatenate([self._stretches(batch) for batch in batches])[
            : n_tokens - 1
        ]

    def _stretches(self, starts: np.ndarray) -> np.ndarray:
        """Score the token segments beginning at ``starts``.

        A state depends only on the last few tokens, so each segment replays those first.
        """
        n_tokens = self._ending_at.shape[1]
        steps = np.add.outer(np.arange(-self._history, _STRETCH), starts)
        states = np.zeros(len(starts), np.int64)
        weights = np.zeros(steps.shape)
        for pos, step_weights in zip(steps, weights):
            active = np.flatnonzero((0 <= pos) & (pos < n_tokens))
            current = states[active]
            pos = pos[active]
            backoff = np.zeros(len(active))
            while len(active):
                depths = self._depth[current]
                arcs = self._first_arc[depths] + self._ending_at.take(
                    depths * n_tokens + pos
                )
                targets = states[active] = self._arc_target[arcs]
                step_weights[active] = backoff + self._arc_weight[arcs]
                unmatched = np.flatnonzero(targets == _NO_ARC)
                active = active[unmatched]
                current = current[unmatched]
                pos = pos[unmatched]
                current, backoff = (
                    self._failure_target[current],
                    backoff[unmatched] + self._failure_weight[current],
                )
        return weights[self._history :].T.ravel()
