from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import substring_dedup
from halfstar.llm.bundles import Bundle, HashPass
from halfstar.llm.substring_dedup import remove_repeated_passages
from halfstar.llm.words import TokenizedTexts
from tests.llm.texts import EDGE_CASE_DOCUMENTS, generate_text, split_words


def brute_force_dedup(rows, window_size):
    tokenized_docs = [split_words(text) for _, text in rows]
    windows = [
        list(zip(*(words[i:] for i in range(window_size)))) for words in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, tokenized_docs, windows):
        removed_indices = {
            i + j
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for j in range(window_size)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), deduped_text, tuple(
            (run[0], run[-1] + 1) for run in runs
        )


def cut(docs_df, window_size, **options):
    rows = remove_repeated_passages(docs_df, window_size, **options).collect()
    return Counter((*row[:4], tuple(map(tuple, row.spans))) for row in rows)


def test_min_passage_length_applies_at_every_alignment(documents, either_summing):
    rows = []
    for offset in range(19):
        for length in (34, 35):
            passage = generate_text(1000 * length + offset, length)
            rows.append(
                (
                    len(rows),
                    f"{generate_text(len(rows), offset)} {passage} end{len(rows)}",
                )
            )
            rows.append(
                (
                    len(rows),
                    f"start{len(rows)}\n\n{passage}\t{generate_text(len(rows), 40)}",
                )
            )
    result = cut(documents(rows), 35, bundle_bytes=3000)
    assert result == Counter(brute_force_dedup(rows, 35))
    assert Counter(row[2] for row in result) == {0: 38, 35: 38}


@pytest.mark.parametrize(
    "size, bundle_bytes", [(1, 700), (2, 700), (9, 700), (12, 700), (12, 1)]
)
def test_small_vocabulary_dedup_matches_brute_force(documents, size, bundle_bytes):
    vocab_size = {1: 3000, 2: 60}.get(size, 2)
    rows = [(seed, generate_text(seed, seed, vocab_size)) for seed in range(50)]
    result = cut(documents(rows), size, bundle_bytes=bundle_bytes)
    assert result == Counter(brute_force_dedup(rows, size))


def test_hot_anchor_is_aggregated_to_one_row_per_bundle():
    texts = [
        f"{generate_text(2 * i + 1, 18)} {generate_text(0, 18)} {generate_text(2 * i + 2, 18)}"
        for i in range(300)
    ]
    bundle = Bundle(0, docs=None, words=TokenizedTexts.of(pa.array(texts)), notes=None)
    probes_by_pass = [
        substring_dedup._PassageSearch(35).probes(bundle, HashPass(pass_index, 3))
        for pass_index in range(3)
    ]
    keys, counts = (
        np.concatenate([probes[name] for probes in probes_by_pass])
        for name in ("key", "count")
    )
    assert (
        len(set(keys)) == len(keys) and counts.max() == 300 and counts.sum() == 37 * 300
    )


def test_multi_megabyte_document_is_fully_scanned(documents):
    words = split_words(generate_text(1, 1_000_000))
    rows = [(1, " ".join(words + words[500:540])), (2, " ".join(["x", *words[-35:]]))]
    deduped_text = " ".join(words[:500] + words[540:-35])
    spans = (500, 540), (999_965, 1_000_040)
    expected = [(1, 1_000_040, 115, deduped_text, spans), (2, 36, 35, "x", ((1, 36),))]
    assert cut(documents(rows), 35) == Counter(expected)


def test_handles_edge_cases_periodic_texts_and_hot_passage(documents, either_summing):
    hot_passage = generate_text(1, 45)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(
            (doc_id, f"{generate_text(doc_id, doc_id % 7)} {hot_passage}")
            for doc_id in range(10, 200)
        ),
        (1, "la " * 35),
        (2, "do " * 36),
        (3, f"{generate_text(2, 20)} " * 3),
    ]
    result = cut(documents(rows), 35, bundle_bytes=40_000)
    assert result == Counter(brute_force_dedup(rows, 35))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(documents, rows):
    assert cut(documents(rows), 35) == Counter(brute_force_dedup(rows, 35))


def test_input_is_scanned_once(spark, documents):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(EDGE_CASE_DOCUMENTS).select("doc_id", "text")
    cut(docs_df.mapInArrow(count_rows, docs_df.schema), 35)
    assert rows_read.value == len(EDGE_CASE_DOCUMENTS)
