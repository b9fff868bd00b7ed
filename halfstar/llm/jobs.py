"""Ready-to-run jobs. Each applies one operator to a full table in a data directory.

Jobs return digests instead of texts, so that their results are small and easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.corpus import read_corpus_table
from halfstar.llm.decontamination import with_benchmark_matches
from halfstar.llm.exact_dedup import mark_copies, normalized_text
from halfstar.llm.language_id import fit_language_model, with_language
from halfstar.llm.lm_scoring import score_texts
from halfstar.llm.manifest import Manifest, build_manifest
from halfstar.llm.minhash import MinHashConfig
from halfstar.llm.near_dedup import mark_near_duplicates
from halfstar.llm.packing import SEQUENCE_TOKENS, pack_pieces
from halfstar.llm.periodic_runs import with_periodic_runs
from halfstar.llm.quality import score_quality
from halfstar.llm.sharding import assign_shards, build_uniform_layout, assign_slots
from halfstar.llm.simhash import SimHashConfig, mark_simhash_duplicates
from halfstar.llm.substring_dedup import remove_repeated_passages
from halfstar.llm.tokens import tokenize_into_pieces
from halfstar.llm.warc import read_archives, write_archives
from halfstar.scratch import new_scratch_path
from halfstar.sources.store import Store

# Storage overhead per row, excluding its text.
_ROW_BYTES = 16


def default_tokenizer_file() -> str:
    """Return the path of the word-level BPE tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 35 words and summarize each document's remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words=35
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and mark one per group to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    marked = mark_copies(docs, carry={"text_sha256": F.sha2(normalized_text(), 256)})
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def sharding(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, and report its shard with ``n_shards + 1`` shards.

    The sharding strategy (``law``) is ``key``: placement depends only on the id and the shard
    count, so identical texts may end up in different shards.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(text_bytes).cast("bigint") + _ROW_BYTES
    rows = docs.select(
        "doc_id", size.alias("size"), F.crc32(text_bytes).alias("text_crc32")
    )
    scaled_out = assign_shards(
        rows, build_uniform_layout(n_shards + 1)
    ).withColumnRenamed("shard", "grown_shard")
    slots = assign_slots(
        assign_shards(scaled_out, build_uniform_layout(n_shards)), order=rows.columns
    )
    strategy = F.lit("key").alias("law")
    return slots.select(
        *rows.columns, strategy, "shard", "slot", "grown_shard", "region", "rack"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on 6 of 7 folds."""
    return score_texts(
        read_corpus_table(spark, data_dir, "documents"), held_out=_in_fold(2, of=7)
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, toxicity flag and selection flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(docs, labels)
    return scored.selectExpr("doc_id", "selected AS kept", "log_weight", "toxic")


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token training sequences and return their positions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, tokenizer_file or default_tokenizer_file(), SEQUENCE_TOKENS
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linked by at least 80% similarity of their word bigrams."""
    docs = read_corpus_table(spark, data_dir, "documents")
    marked = mark_near_duplicates(docs, MinHashConfig(shingle_words=2, min_percent=80))
    kept_expr = "doc_id <=> keep_id AS kept"
    return marked.selectExpr(
        "doc_id", "n_shingles", "keep_id AS component_id", kept_expr
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents, with the matched benchmark items and minimum edit distance."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_matches(docs, items).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "array_join(CAST(matches.item_id AS array<string>), ',') AS item_ids",
        "array_min(matches.distance) AS edit_distance",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read the records back."""
    archive_dir = output_dir or new_scratch_path(spark, "warc")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).selectExpr(
        "page_id",
        "coalesce(length(payload), payload_bytes) AS payload_bytes",
        "coalesce(sha1(payload), payload_digest) AS payload_digest",
        "record_type",
        "refers_to",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 4 of 5 folds."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    predicted = with_language(docs, fit_language_model(docs.filter("NOT held_out")))
    return predicted.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def dataset_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify the documents against their Merkle manifest, which is saved on the first run."""
    docs = read_corpus_table(spark, data_dir, "documents")
    store = Store(spark, output_dir)
    return build_audit_report(
        Manifest.load(store.latest() or build_manifest(docs).save(store)), docs
    )


def build_audit_report(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Report, per manifest row, whether its row in ``docs`` verifies against the Merkle root."""
    proof_digest = F.sha2(F.array_join(F.flatten("proof.siblings"), ""), 256).alias(
        "proof_sha256"
    )
    audited = manifest.audit(docs)
    return audited.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHashes of four-word shingles and cluster documents within Hamming distance 4."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mark_simhash_duplicates(
        docs, SimHashConfig(shingle_words=4, max_distance=4)
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "keep_id AS component_id",
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's periodic runs: word sequences repeated at least four times."""
    return summarize_periodic_runs(read_corpus_table(spark, data_dir, "documents"))


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run (first on ties), and collapsed-text digest."""
    longest_run = F.expr(
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    run_lines = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return (
        with_periodic_runs(docs.select("doc_id", "text"))
        .withColumn("run", longest_run)
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "run.*",
            "1000 * run.length div run.period AS exponent_milli",
            f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
            "sha2(collapsed_text, 256) AS collapsed_sha256",
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test whether the CRC32 of the id string, modulo ``of``, is ``fold``. False for null ids."""
    return F.expr(f"crc32(string(doc_id)) % {of} <=> {fold}")
