"""Test multi-step operators under cluster conditions: nondeterministic row order and shuffle loss."""

from contextlib import nullcontext
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm.lm_scoring import score_texts
from halfstar.llm.manifest import MerkleLayout, build_manifest
from halfstar.llm.near_dedup import mark_near_duplicates
from halfstar.llm.simhash import mark_simhash_duplicates
from halfstar.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_DOCUMENTS, apply_random_edits, generate_text

BUNDLE_BYTES = 60_000


def cut(docs):
    return remove_repeated_passages(docs, bundle_bytes=BUNDLE_BYTES).drop("spans")


def scored(docs):
    return score_texts(docs, F.col("doc_id") % 7 == 2, bundle_bytes=BUNDLE_BYTES)


def grouped(docs):
    return mark_near_duplicates(docs).drop("key")


def fingerprinted(docs):
    return mark_simhash_duplicates(docs).drop("key")


def audited(docs):
    docs = docs.withColumn("source", F.col("doc_id") % 3)
    manifest = build_manifest(
        docs, MerkleLayout(fields=("doc_id", "text"), tile_levels=2)
    )
    return manifest.audit(docs).drop("proof")


@pytest.fixture(scope="module")
def docs(documents):
    shared_passage_rows = [
        (n, f"{generate_text(n, 10 + n)} {generate_text(1000 + n % 20, 40)}")
        for n in range(60)
    ]
    near_duplicate_rows = [
        (100 + n, apply_random_edits(generate_text(2000, 200), 1, seed=n))
        for n in range(10)
    ]
    return documents([*EDGE_CASE_DOCUMENTS, *shared_passage_rows, *near_duplicate_rows])


@pytest.fixture(scope="module")
def undisturbed(docs):
    return cache(lambda operator: operator(docs).collect())


@pytest.mark.parametrize("operator", [cut, scored, grouped, fingerprinted, audited])
def test_tolerates_nondeterministic_row_order(docs, undisturbed, operator):
    def permute_rows(batches):
        return (
            batch.take(np.random.default_rng().permutation(len(batch)))
            for batch in batches
        )

    input_df = docs.select("doc_id", "text")
    assert_same_rows(
        operator(input_df.mapInArrow(permute_rows, input_df.schema)),
        undisturbed(operator),
    )


@pytest.mark.parametrize("operator", [cut, scored, audited])
def test_recovers_from_lost_shuffle_files(
    spark, docs, undisturbed, monkeypatch, operator
):
    expected, n_lost = undisturbed(operator), 0
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker, shuffle_server_id = (
        spark_env.mapOutputTracker(),
        spark_env.blockManager().shuffleServerId(),
    )
    original_write = type(docs).write.fget

    def write_after_shuffle_loss(df):
        """Evaluate ``df``, drop one map output per new shuffle, and return a writer for the recomputed rows."""
        nonlocal n_lost
        first_shuffle_id = spark._jsc.sc().newShuffleId()
        df.toArrow()
        for shuffle_id in range(first_shuffle_id, spark._jsc.sc().newShuffleId()):
            shuffle_status = tracker.shuffleStatuses().get(shuffle_id)
            if (
                shuffle_status.isDefined()
                and shuffle_status.get().numAvailableMapOutputs()
            ):
                shuffle_status.get().removeMapOutput(0, shuffle_server_id)
                n_lost += 1
        return original_write(spark.createDataFrame(df.toArrow(), df.schema))

    monkeypatch.setattr("halfstar.llm.bundles.freeing_shuffles", nullcontext)
    monkeypatch.setattr(type(docs), "write", property(write_after_shuffle_loss))
    assert_same_rows(operator(docs), expected)
    assert n_lost
