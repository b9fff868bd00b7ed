"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the data directory, which holds the ``labels`` and
``benchmark`` tables. Every stage but the last returns the retained documents with all their
columns, regardless of column names. Texts are never truncated, and empty input gives empty output.
"""

from __future__ import annotations

import argparse
import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.corpus import read_corpus_table
from halfstar.llm.decontamination import drop_contaminated
from halfstar.llm.exact_dedup import drop_copies
from halfstar.llm.jobs import default_tokenizer_file
from halfstar.llm.minhash import MinHashConfig
from halfstar.llm.near_dedup import drop_near_duplicates
from halfstar.llm.packing import SEQUENCE_TOKENS, pack_pieces
from halfstar.llm.quality import filter_by_quality
from halfstar.llm.tokens import tokenize_into_pieces
from halfstar.scratch import discard, materialize
from halfstar.session import build_session
from halfstar.sources.store import Store
from halfstar.sources.tables import table_digest


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents classified as high quality and non-toxic, based on the labelled examples.

    A null or empty text gives no evidence for either class, and a null id is unlabelled. Identical
    rows are kept or dropped together.
    """
    return filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the smallest id.

    Null and empty texts are duplicates of each other. Null ids sort last, and only one row is kept
    in a tie.
    """
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts that share 80% of their five-word shingles and keep each cluster's smallest id.

    A text under five words is a single shingle. A null or empty text matches nothing and is kept.
    Null ids sort last, and only one row is kept in a tie.
    """
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, min_percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item with up to 20% of its words edited.

    Only the text is checked, so duplicate rows are kept or dropped together. A null or empty text
    is kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, its sequence and its offset.

    A null or empty text becomes one piece containing only the end token. Every row is packed,
    including duplicates and rows with a null id.
    """
    pieces = tokenize_into_pieces(docs, default_tokenizer_file(), SEQUENCE_TOKENS)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        discard(previous_docs)
    return docs


def run_stored(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like `run`, but publish each stage's output table to a store.

    A rerun skips a completed stage if its inputs and those of all upstream stages are unchanged.
    """
    store = Store(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    side_input_digests = {
        "quality_classifier": table_digest(spark, sf_dir, "labels"),
        "decontamination": table_digest(spark, sf_dir, "benchmark"),
        "best_fit_packing": hashlib.sha256(
            Path(default_tokenizer_file()).read_bytes()
        ).hexdigest(),
    }
    version = store.latest()
    input_digests = [table_digest(spark, sf_dir, "documents")]
    for name, stage in STAGES:
        input_digests = [*input_digests, side_input_digests.get(name)]
        if version is None or version.notes.get(name) != input_digests:
            version = store.publish(
                {name: stage(spark, docs, sf_dir)}, notes={name: input_digests}
            )
        docs = version.read(name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("input", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="the folder that gets a table for each stage")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args()
    run_stored(build_session(args.master), args.input, args.output)


if __name__ == "__main__":
    main()
