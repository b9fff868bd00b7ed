"""Toxicity filter that excludes toxic documents from the quality sample.

A toxic text is ordinary prose with a few insults, which barely affect its importance weight. The
model therefore compares n-gram frequencies in texts labelled toxic and harmless, and scores a text
by the mean evidence of its n-grams. Duplicates labelled toxic also raise each other's scores: a
text scores higher if most of its bigrams are typical of toxic documents.

Evidence is stored under two independent hash functions. An n-gram takes the minimum of its two
buckets, so a harmless word is not penalized for a single hash collision with an insult.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import distinct
from halfstar.llm.batches import aggregate_text_counts
from halfstar.llm.hashed_grams import HashedNgrams
from halfstar.llm.labelled import deduplicate_labelled_texts, fit_rejection_threshold

_BUCKET_BITS = 20
_N_HASHINGS, _N_BUCKETS = 2, 1 << _BUCKET_BITS
# Prior probability that an n-gram is an insult.
_INSULT_PRIOR = 1e-3
# Assumed rate of an insult in toxic texts, relative to harmless and to unlabelled texts.
_OVER_HARMLESS, _OVER_UNLABELLED = 100, 10
# Fixed-point weight of one text. Near duplicates each get a fraction of it.
_WHOLE_TEXT = 1 << 20
# Harmless pseudo-counts added to every text, so that a single n-gram can't flag a short text.
_SMOOTHING_NGRAMS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Per-bucket ``evidence``, leave-one-out evidence (one harmless text fewer) and bigram votes."""

    evidence: np.ndarray
    evidence_if_unseen: np.ndarray
    votes: np.ndarray

    def measure(self, ngrams: HashedNgrams) -> dict[str, np.ndarray]:
        """Return each text's ``toxicity`` and the leave-one-out score for texts labelled harmless."""
        buckets = [
            ngrams.buckets(_BUCKET_BITS, hash_index)
            for hash_index in range(_N_HASHINGS)
        ]

        def sum_weights(weights: np.ndarray) -> np.ndarray:
            return ngrams.sum_by_text(np.minimum(*map(np.take, weights, buckets)))

        vote_margin = np.maximum(sum_weights(self.votes), 0)
        smoothed_counts = ngrams.sum_by_text() + _SMOOTHING_NGRAMS
        weight_tables = {
            "toxicity": self.evidence,
            "toxicity_if_unseen": self.evidence_if_unseen,
        }
        return {
            name: (sum_weights(weights) + vote_margin) / smoothed_counts
            for name, weights in weight_tables.items()
        }


def fit_toxicity_model(labelled_df: DataFrame) -> ToxicityModel:
    """Fit a model on the output of `with_labels`. Without toxic examples, every score is 0.

    If no text is labelled harmless, the unlabelled texts are used as negative examples.
    """
    zero_model = ToxicityModel(*[np.zeros((_N_HASHINGS, _N_BUCKETS), np.float32)] * 3)
    if labelled_df.where("is_toxic").isEmpty():
        return zero_model
    if labelled_df.where("NOT is_toxic").isEmpty():
        texts = deduplicate_labelled_texts(labelled_df)
        rate_ratio = _OVER_UNLABELLED
    else:
        texts = deduplicate_labelled_texts(labelled_df.where("is_toxic IS NOT NULL"))
        rate_ratio = _OVER_HARMLESS
    toxic_counts, harmless_counts = aggregate_text_counts(
        texts, _count_documents, (2, _N_HASHINGS, _N_BUCKETS)
    )
    if not (toxic_counts.any() and harmless_counts.any()):
        return zero_model

    cluster_counts = _count_near_duplicate_clusters(
        texts.where("is_toxic"), toxic_counts, harmless_counts
    )
    votes = (
        2 * np.tanh(_compute_evidence(toxic_counts, harmless_counts, rate_ratio)) - 1
    )
    votes[:, : _N_BUCKETS // 2] = 0
    leave_one_out_evidence = _compute_evidence(
        cluster_counts, harmless_counts, rate_ratio, left_out=1
    )
    return ToxicityModel(
        _compute_evidence(cluster_counts, harmless_counts, rate_ratio),
        leave_one_out_evidence,
        votes,
    )


def is_toxic(scored_df: DataFrame) -> Column:
    """Return a predicate for toxicity above the threshold that best separates the labelled rows."""
    # Use leave-one-out scores for harmless texts, as label leakage would hide false positives.
    score = F.expr("if(is_toxic, toxicity, toxicity_if_unseen)")
    return F.col("toxicity") > fit_rejection_threshold(
        scored_df, score, bad=F.col("is_toxic")
    )


def _filled(ngrams: HashedNgrams, hash_index: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, bucket) pairs of the n-grams as two arrays."""
    packed_pairs = distinct(
        ngrams.buckets(_BUCKET_BITS, hash_index) << 32 | ngrams.owners
    )
    return packed_pairs & 0xFFFFFFFF, packed_pairs >> 32


def _count_documents(counts: np.ndarray, texts: pa.RecordBatch) -> None:
    """Accumulate per-bucket document frequencies for toxic (with duplicates) and harmless texts."""
    ngrams = HashedNgrams(texts["text"])
    n_toxic = texts["n_toxic"].to_numpy()
    for hash_index, (toxic_counts, harmless_counts) in enumerate(counts.swapaxes(0, 1)):
        text_indices, buckets = _filled(ngrams, hash_index)
        np.add.at(toxic_counts, buckets, n_toxic[text_indices])
        np.add.at(harmless_counts, buckets[n_toxic[text_indices] == 0], 1)


def _count_near_duplicate_clusters(
    texts: DataFrame, toxic_counts: np.ndarray, harmless_counts: np.ndarray
) -> np.ndarray:
    """Return per-bucket document frequencies in the toxic ``texts``, counting near duplicates once.

    Otherwise every word in a large cluster would look like an insult. A text's cluster size is
    estimated as the median, over its bigrams, of the toxic document frequency in excess of what the
    harmless texts predict.
    """
    excess_counts = (
        toxic_counts - harmless_counts * (toxic_counts.sum() / harmless_counts.sum())
    ).astype(np.float32)

    def accumulate(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        ngrams = HashedNgrams(batch["text"])
        n_toxic = batch["n_toxic"].to_numpy()
        for hash_index, (bucket_counts, excess) in enumerate(
            zip(counts, excess_counts)
        ):
            text_indices, buckets = _filled(ngrams, hash_index)
            is_bigram = buckets >= _N_BUCKETS // 2
            medians = (
                pd.Series(excess[buckets[is_bigram]])
                .groupby(text_indices[is_bigram])
                .median()
            )
            cluster_sizes = np.maximum(
                medians.reindex(range(len(batch)), fill_value=0).to_numpy(), n_toxic
            )
            np.add.at(
                bucket_counts,
                buckets,
                np.ceil(_WHOLE_TEXT * n_toxic / cluster_sizes).astype(np.int64)[
                    text_indices
                ],
            )

    return (
        aggregate_text_counts(texts, accumulate, (_N_HASHINGS, _N_BUCKETS))
        / _WHOLE_TEXT
    )


def _compute_evidence(
    toxic_counts: np.ndarray,
    harmless_counts: np.ndarray,
    rate_ratio: int,
    left_out: int = 0,
) -> np.ndarray:
    """Return each bucket's weighted log ratio of toxic to harmless frequency, clipped at 0.

    The weight is the posterior probability that the bucket contains an insult, given its counts. An
    insult in a low-resource language thus has some weight from its first occurrence, and gains more
    with each additional one.
    """
    class_odds = toxic_counts.sum() / harmless_counts.sum()
    harmless_counts = np.maximum(harmless_counts - left_out, 0)
    log_ratios = np.maximum(
        np.log((toxic_counts + 0.5) / (harmless_counts * class_odds + 0.5)), 0
    )
    log_normalizer = math.log((1 + rate_ratio * class_odds) / (1 + class_odds))
    log_likelihood_ratio = (
        toxic_counts * math.log(rate_ratio)
        - (toxic_counts + harmless_counts) * log_normalizer
    )
    posterior = np.exp(
        -np.logaddexp(0, -log_likelihood_ratio - math.log(_INSULT_PRIOR))
    )
    return (posterior * log_ratios).astype(np.float32)
