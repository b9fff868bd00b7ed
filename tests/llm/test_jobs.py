"""Test the jobs on the sample tables against reference SQL or values derived from the inputs."""

import math
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.llm import jobs, jobs_sql
from halfstar.llm.corpus import SCHEMAS
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.texts import split_words

SQL_BY_JOB = {
    jobs.substring_dedup: jobs_sql.SUBSTRING_DEDUP_SQL,
    jobs.exact_dedup: jobs_sql.EXACT_DEDUP_SQL,
    jobs.lm_scoring: jobs_sql.TRIGRAM_SCORES_SQL,
    jobs.near_dedup: jobs_sql.NEAR_DEDUP_SQL,
    jobs.warc_round_trip: jobs_sql.ARCHIVED_PAGES_SQL,
}


def stored(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def corpus_dir(larger_dir, tmp_path_factory):
    """Copy the sample tables, adding null, empty and single-word texts and duplicate pages."""
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [None, "", " ", "Word", "word"]
    html_pages = [None, *stored(larger_dir, "pages")["html"].to_pylist()[:20] * 2]
    extra_rows = {
        "documents": [
            {"doc_id": 10**6 + i, "text": text} for i, text in enumerate(texts)
        ],
        "pages": [
            {"page_id": 10**6 + i, "html": html} for i, html in enumerate(html_pages)
        ],
    }
    for name in SCHEMAS:
        base_table = stored(larger_dir, name)
        extra_table = pa.Table.from_pylist(extra_rows.get(name, []), base_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, extra_table]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def docs(corpus_dir):
    return {doc["doc_id"]: doc for doc in stored(corpus_dir, "documents").to_pylist()}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    expected = connection.sql(SQL_BY_JOB[job])
    actual_df = job(spark, corpus_dir)
    types = [
        str(dtype).lower().replace("varchar", "string") for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(actual_df, expected.fetchall())


def test_sharding_reports_size_and_checksum_for_every_document(spark, corpus_dir, docs):
    assignments = jobs.sharding(spark, corpus_dir).collect()
    encoded_texts = {
        doc_id: (doc["text"] or "").encode() for doc_id, doc in docs.items()
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in encoded_texts.items()
    ]
    assert sorted(row[:4] for row in assignments) == sorted(expected)
    assert {row.shard for row in assignments} == set(range(40))
    assert {row.grown_shard for row in assignments if row.grown_shard != row.shard} == {
        40
    }


def test_trigrams_outperform_unigrams_on_held_out_texts(spark, corpus_dir):
    held_out = jobs.lm_scoring(spark, corpus_dir).filter("held_out").collect()
    assert sum(row.score > row.base_score for row in held_out) > 0.85 * len(held_out)


def test_quality_classifier_classifies_every_document(spark, corpus_dir, docs):
    predictions = {
        row.doc_id: row.kept
        for row in jobs.quality_classifier(spark, corpus_dir).collect()
    }
    labels = stored(corpus_dir, "labels").to_pylist()
    n_correct = sum(
        predictions[row["doc_id"]] == (row["quality"] > row["toxic"]) for row in labels
    )
    assert predictions.keys() == docs.keys() and n_correct > 0.95 * len(labels)


def test_packing_sequence_count_is_near_optimal(spark, corpus_dir, docs):
    chunks = jobs.best_fit_packing(spark, corpus_dir).collect()
    assert {row.doc_id for row in chunks} == docs.keys()
    min_sequences = math.ceil(sum(row.length for row in chunks) / 2048)
    assert len({row.sequence_id for row in chunks}) <= 1.01 * min_sequences


def test_decontamination_detects_quoted_benchmark_items(spark, corpus_dir, docs):
    items = stored(corpus_dir, "benchmark").to_pylist()
    item_ids_by_doc = {
        doc_id: [item["item_id"] for item in items if item["text"].upper() in text]
        for doc_id, text in (
            (doc_id, (doc["text"] or "").upper()) for doc_id, doc in docs.items()
        )
    }
    actual_df = jobs.decontamination(spark, corpus_dir).select(
        "doc_id", "contaminated", "item_ids"
    )
    assert any(item_ids_by_doc.values())
    assert_same_rows(
        actual_df,
        [(i, bool(ids), ",".join(map(str, ids))) for i, ids in item_ids_by_doc.items()],
    )


def test_language_id_is_accurate_on_held_out_texts(spark, corpus_dir, docs):
    predictions = jobs.language_id(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    eval_rows = [
        row for row in predictions if row.held_out and docs[row.doc_id]["lang"]
    ]
    assert sum(
        row.lang_pred == docs[row.doc_id]["lang"] for row in eval_rows
    ) >= 0.99 * len(eval_rows)


def test_simhash_groups_match_brute_force(spark, corpus_dir, docs):
    fingerprints = {
        doc_id: plain.simhash(doc["text"], 4) for doc_id, doc in docs.items()
    }
    expected = []
    for component in plain.find_hamming_components(fingerprints.values(), 4):
        ids = [
            doc_id
            for doc_id, fingerprint in fingerprints.items()
            if fingerprint in component
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(ids)) for doc_id in ids
        ]
    assert_same_rows(jobs.simhash_dedup(spark, corpus_dir), expected)


def test_longest_run_ties_are_broken_by_earliest_start(documents):
    text = "x " + "a b " * 4 + "a y " + "c " * 9
    runs_digest = plain.sha256("1,9,2\n11,9,1\n")
    collapsed_digest = plain.sha256("x a b y c")
    expected = [
        (1, 2, 1, 9, 2, 4500, runs_digest, collapsed_digest),
        (2, 0, *[None] * 4, *[plain.sha256()] * 2),
    ]
    assert_same_rows(
        jobs.summarize_periodic_runs(documents([(1, text), (2, None)])), expected
    )


def test_periodic_runs_are_counted_in_every_document(spark, sample_dir):
    docs = stored(sample_dir, "documents").to_pylist()
    expected = [
        (doc["doc_id"], len(plain.find_periodic_runs(split_words(doc["text"]))))
        for doc in docs
    ]
    assert_same_rows(
        jobs.periodic_runs(spark, sample_dir).select("doc_id", "n_runs"), expected
    )


def test_rerun_verifies_documents_against_stored_manifest(
    spark, corpus_dir, larger_dir, tmp_path
):
    assert (
        jobs.dataset_manifest(spark, corpus_dir, tmp_path)
        .filter("NOT verified")
        .isEmpty()
    )
    missing_df = jobs.dataset_manifest(spark, larger_dir, tmp_path).filter(
        "NOT verified"
    )
    assert_same_rows(
        missing_df.select("doc_id", "folded_root"),
        [(10**6 + i, None) for i in range(5)],
    )
