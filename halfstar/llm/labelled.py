"""Prepare labelled documents for training and calibrate a rejection threshold on them."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.rows import is_broadcastable
from halfstar.scratch import materialize

MAX_LABELS = 200_000
# Cost of a false positive (rejecting a clean document) relative to a false negative.
_FALSE_POSITIVE_COST = 3


def with_labels(
    docs: DataFrame, labels: DataFrame, max_labels: int, seed: int
) -> DataFrame:
    """Return ``doc_id`` and ``text`` with ``is_good`` and ``is_toxic`` (null if unlabelled).

    At most ``max_labels`` ids are sampled by hash, which bounds the size of the broadcast.
    """
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(max(labels.count(), 1)))
    grouped = labels.filter(
        F.col("doc_id").isNotNull() & (bucket < max_labels)
    ).groupBy("doc_id")
    classes = grouped.agg(
        *map(F.expr, ["min(quality) = 1 is_good", "max(toxic) = 1 is_toxic"])
    )
    sample = materialize(classes.orderBy(bucket, "doc_id").limit(max_labels))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left")


def deduplicate_labelled_texts(labelled: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the worst labels and counting toxic rows in ``n_toxic``.

    If the hashes of the duplicated texts are small enough to broadcast, unique texts are not
    shuffled.
    """
    labelled = labelled.withColumn("n_toxic", F.expr("if(is_toxic, 1L, 0L)")).drop(
        "doc_id"
    )
    agg_funcs = {"is_good": F.min, "is_toxic": F.max, "n_toxic": F.sum}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    hashed = labelled.withColumn("tag", F.xxhash64("text"))
    dup_hashes = materialize(
        hashed.groupBy("tag").count().filter("count > 1").select("tag")
    )
    if not is_broadcastable(dup_hashes):
        return labelled.groupBy("text").agg(*agg_exprs)
    dups, unique = (
        hashed.join(F.broadcast(dup_hashes), "tag", how) for how in ("semi", "anti")
    )
    return dups.groupBy("text").agg(*agg_exprs).unionByName(unique.drop("tag"))


def fit_rejection_threshold(df: DataFrame, score: Column, bad: Column) -> float:
    """Return the positive ``score`` threshold that minimizes misclassification cost.

    Texts scoring above the threshold are rejected. ``df`` must have ``doc_id`` and its `row_key`
    as ``key``. Collects up to one row per labelled id to the driver.
    """
    candidates = df.filter(bad.isNotNull() & (score > 0)).groupBy(
        "doc_id", bad.alias("bad")
    )
    max_scores = candidates.agg(
        F.max(F.struct(score.alias("evidence"), "key.tag")).alias("text")
    )
    texts = max_scores.groupBy("text").agg(F.max("bad").alias("bad"))
    sample = texts.select("text.evidence", "bad").toArrow()
    unique_scores, inverse = np.unique(
        sample["evidence"].to_numpy(), return_inverse=True
    )
    gains = np.bincount(
        inverse, np.where(sample["bad"].to_numpy(), 1, -_FALSE_POSITIVE_COST)
    )
    cumulative_gains = np.cumsum(gains[::-1])[::-1]
    if not (cumulative_gains > 0).any():
        return math.inf
    best_idx = int(np.argmax(cumulative_gains))
    return float(np.append(0.0, unique_scores)[best_idx : best_idx + 2].mean())
