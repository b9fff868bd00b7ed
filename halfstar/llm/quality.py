"""Data selection via importance resampling (DSIR; Xie et al., 2023).

One generative model is fitted on the target corpus (the texts labelled as good) and one on the raw
corpus. Each is a bag of hashed unigrams and bigrams, counting every n-gram of every distinct text.
A document's importance weight is the ratio of its probabilities under the target and raw models.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement,
in proportion to their weights.

The target corpus is smaller, so its model is smoothed towards the raw model. For a bucket with t
target n-grams, where the raw model expects e,

    P_target(bucket) is proportional to P_raw(bucket) * (t + baseline_ratio * prior) / (e + prior).

``baseline_ratio`` is the leave-one-out mean of t / e over the target's n-grams. It exceeds 1 by
roughly the fraction of low-quality text, so rarely seen words score as typical, not as low quality.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import SEED
from halfstar.llm.batches import aggregate_text_counts, apply_text_udf
from halfstar.llm.hashed_grams import HashedNgrams
from halfstar.llm.labelled import (
    MAX_LABELS,
    deduplicate_labelled_texts,
    fit_rejection_threshold,
    with_labels,
)
from halfstar.llm.rows import filter_by_keys, row_key
from halfstar.llm.toxicity import fit_toxicity_model, is_toxic
from halfstar.operators.ranking import order_statistics
from halfstar.scratch import materialize

BUCKET_BITS = 18
PRIOR_COUNT = 50


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labels: int = MAX_LABELS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``log_weight``, ``toxic`` and ``selected`` for each document.

    ``labels`` has ``doc_id``, plus ``quality`` and ``toxic`` values of 0, 1 or null (unknown).
    Conflicting labels resolve to the worse one. The target model is fitted on at most
    ``max_labels`` labelled ids, and the raw model on all distinct texts. Documents flagged by the
    `ToxicityModel` are excluded from sampling. By default ``k`` is the estimated number of good
    non-toxic documents: those above the weight threshold that best separates good labels from bad
    ones. If there are no bad examples, nothing is rejected.

    The log weight is 0 for a text without words, and for all texts if there are no labels. Rows
    with the same id and text get the same noise and are selected together, even if that exceeds
    ``k``. ``key`` is the `row_key`.
    """
    labelled = with_labels(docs, labels, max_labels, seed)
    log_ratios = fit_log_ratios(deduplicate_labelled_texts(labelled))
    toxicity_model = fit_toxicity_model(labelled)

    def score_batch(texts: pa.Array) -> pa.Array:
        ngrams = HashedNgrams(texts)
        log_weights = ngrams.sum_by_text(log_ratios[ngrams.buckets(BUCKET_BITS)])
        fields = {"log_weight": log_weights, **toxicity_model.measure(ngrams)}
        return pa.record_batch(fields).to_struct_array()

    scores = apply_text_udf(
        score_batch, "log_weight double, toxicity double, toxicity_if_unseen double"
    )
    scored = labelled.withColumns({"key": row_key(), "measures": scores})
    scored = materialize(
        scored.select("doc_id", "key", "is_good", "is_toxic", "measures.*")
    )

    log_weight = F.col("log_weight")
    priority = log_weight + _gumbel_noise(seed)
    flagged = scored.withColumns({"toxic": is_toxic(scored), "priority": priority})
    eligible = flagged.filter("NOT toxic")
    if k is None:
        k = eligible.filter(
            log_weight
            >= -fit_rejection_threshold(scored, -log_weight, ~F.col("is_good"))
        ).count()
    is_selected = ~F.col("toxic") & (F.col("priority") >= _kth_priority(eligible, k))
    return flagged.select(
        "doc_id", "key", "log_weight", "toxic", is_selected.alias("selected")
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, k: int | None = None
) -> DataFrame:
    """Return the documents selected by `score_quality`, with all their columns."""
    return filter_by_keys(
        docs, score_quality(docs, labels, k).filter("NOT selected"), "left_anti"
    )


def fit_log_ratios(texts: DataFrame) -> np.ndarray:
    """Return each bucket's log probability ratio between the ``is_good`` texts and all texts."""

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        ngrams = HashedNgrams(batch["text"])
        is_good = batch["is_good"].fill_null(False).to_numpy(False)
        buckets = ngrams.buckets(BUCKET_BITS)
        np.add.at(counts[0], buckets, 1)
        np.add.at(counts[1], buckets[is_good[ngrams.owners]], 1)

    raw_counts, target_counts = aggregate_text_counts(
        texts, update_counts, (2, 1 << BUCKET_BITS)
    )
    if not target_counts.any():
        return np.zeros(len(raw_counts))
    target_fraction = target_counts.sum() / raw_counts.sum()
    bucket_weights = target_counts / (raw_counts * target_fraction + PRIOR_COUNT)
    baseline_ratio = (bucket_weights @ (target_counts - 1) + 1) / (
        bucket_weights @ (raw_counts - 1) * target_fraction + 1
    )
    smoothed_ratios = (target_counts + baseline_ratio * PRIOR_COUNT) / (
        raw_counts * target_fraction + PRIOR_COUNT
    )
    return np.log(smoothed_ratios / np.average(smoothed_ratios, weights=raw_counts))


def _gumbel_noise(seed: int) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 12) + 0.5) / 2.0**52
    return -F.log(-F.log(uniform))


def _kth_priority(df: DataFrame, k: int) -> float:
    """Return the k-th highest ``priority`` without collecting the top k rows on a single node."""
    rank = df.count() - k + 1
    if k < 1 or rank <= 1:
        return math.inf if k < 1 else -math.inf
    (row,) = order_statistics(df.groupBy("priority").count(), ["priority"], [rank])
    return row.priority
