import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from halfstar.llm.corpus import read_corpus_table
from halfstar.scratch import materialize
from tests.compare import assert_same_rows
from tests.faults import stopped_at_commit
from tests.llm.texts import EDGE_CASE_DOCUMENTS, apply_random_edits, generate_text


def test_each_filter_stage_removes_only_its_target_document(
    spark, larger_dir, documents
):
    benchmark_text = read_corpus_table(spark, larger_dir, "benchmark").first().text
    clean_text = generate_text(1, 300)
    # All injected documents are synthetic, including the low-quality one.
    injected_docs = {
        "quality_classifier": (5001, generate_text(2, 100).replace(" ", "### ")),
        "exact_dedup": (5002, clean_text.replace(" ", "\n")),
        "near_dedup": (5003, apply_random_edits(clean_text, 2, seed=1)),
        "decontamination": (
            5004,
            f"{generate_text(3, 50)} {apply_random_edits(benchmark_text, 1, seed=1)}",
        ),
    }
    sample = (
        read_corpus_table(spark, larger_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    docs = documents(
        [
            *map(tuple, sample),
            *EDGE_CASE_DOCUMENTS,
            (5000, clean_text),
            *injected_docs.values(),
        ]
    )

    def get_tracked_ids(df):
        return {
            row.doc_id for row in df.filter("doc_id >= 5000").select("doc_id").collect()
        }

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, larger_dir))
        assert filtered_df.dtypes == docs.dtypes
        assert get_tracked_ids(docs) - get_tracked_ids(filtered_df) == {
            injected_docs[name][0]
        }
        docs = filtered_df
    assert pack(spark, docs, larger_dir).filter("piece = 0").count() == docs.count()


def test_resumed_run_matches_uninterrupted_run(spark, sample_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, sample_dir).collect()
    n_docs = read_corpus_table(spark, sample_dir, "documents").count()
    assert 0.6 * n_docs < len({row.doc_id for row in pieces}) < n_docs
    assert all(
        len(row.ids) == 4 * row.length <= 4 * (2048 - row.offset) for row in pieces
    )

    with stopped_at_commit(4):
        corpus_pipeline.run_stored(spark, sample_dir, tmp_path)
    assert_same_rows(corpus_pipeline.run_stored(spark, sample_dir, tmp_path), pieces)
    assert len(list((tmp_path / "near_dedup").iterdir())) == 1


def test_rerun_recomputes_only_stages_with_changed_inputs(
    spark, sample_dir, tmp_path, monkeypatch
):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    executed_stages = []

    def record_stage(name, spark, docs, sf_dir):
        executed_stages.append(name)
        return docs

    def truncate_and_rerun(filename):
        if filename:
            pq.write_table(pq.read_table(tmp_path / filename)[:7], tmp_path / filename)
        executed_stages.clear()
        return (
            corpus_pipeline.run_stored(
                spark, str(tmp_path), tmp_path / "stages"
            ).count(),
            executed_stages,
        )

    stages = [(name, partial(record_stage, name)) for name in stage_names]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    for table in ("documents", "labels", "benchmark"):
        shutil.copyfile(f"{sample_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    n_docs = read_corpus_table(spark, sample_dir, "documents").count()
    assert truncate_and_rerun(None) == (n_docs, stage_names)
    assert truncate_and_rerun(None) == (n_docs, [])
    assert truncate_and_rerun("benchmark.parquet") == (n_docs, stage_names[3:])
    assert truncate_and_rerun("labels.parquet") == (n_docs, stage_names)
    assert truncate_and_rerun("documents.parquet") == (7, stage_names)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_table(spark, sample_dir, documents, name, stage):
    assert stage(spark, documents([]), sample_dir).count() == 0
