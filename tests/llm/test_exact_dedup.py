import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from halfstar.llm import exact_dedup
from halfstar.llm.exact_dedup import drop_copies, mark_copies
from tests.compare import get_executed_plan
from tests.llm.texts import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    min_non_null_id,
)


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            min_non_null_id(ids),
            len(ids),
            index == ids.index(min_non_null_id(ids)),
        )
        for ids in ids_by_text.values()
        for index, doc_id in enumerate(ids)
    )


def run_exact_dedup(docs_df, **options):
    result_df = mark_copies(docs_df, **options).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    return Counter(map(tuple, result_df.collect()))


def test_distinguishes_texts_with_shared_blocks(documents):
    blocks = ["aaaa", "bbbb", "aaé"]
    texts = [
        a + b + c for a in blocks for b in ["", *blocks] for c in ["", "a", *blocks]
    ]
    texts += ["a" * length for length in range(20)]
    texts += ["a b", "a  b", "a\t\r\n b", " a b", "a b ", "a b\n", "A b", "a b"]
    rows = list(enumerate(texts + texts[::3]))
    assert run_exact_dedup(documents(rows), block_bytes=4) == brute_force_dedup(rows)


def test_handles_edge_case_rows(documents):
    long_text = generate_text(905, 30_000)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, long_text.replace(" ", "\n")),
        (8, f"{long_text}."),
        (None, generate_text(901, 60)),
    ]
    assert run_exact_dedup(documents(rows), block_bytes=16_384) == brute_force_dedup(
        rows
    )


def test_hot_key_is_deduplicated_without_partition_skew(
    documents, nothing_is_small, configure
):
    rows = [
        (i, "same words again" if i % 3 else f"same words {i // 2:05d}")
        for i in range(6000)
    ]
    assert run_exact_dedup(documents(rows), block_bytes=4) == brute_force_dedup(rows)

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    blocks_df = exact_dedup._blocks(documents(rows), 16)
    value_ids_df = exact_dedup._assign_value_ids(
        blocks_df, exact_dedup._assign_hot_value_ids(blocks_df)
    )
    partition_sizes = (
        value_ids_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("name"))
        .collect()
    )
    assert max(size for _, size, _ in partition_sizes) < len(rows) / 4


def test_drop_copies_keeps_one_row_per_group_and_preserves_columns(documents):
    docs_df = documents(
        [(2, "a b"), (1, "a  b"), (1, "a  b"), (3, None), (None, ""), (None, "c")]
    )
    deduplicated_df = drop_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (*row, *CLASHING_COLUMNS) for row in [(1, "a  b"), (3, None), (None, "c")]
    ]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(expected)


def test_drop_copies_avoids_text_shuffle_for_few_duplicates_with_unique_ids(
    documents, nothing_is_small
):
    deduplicated_df = drop_copies(documents([(i, f"text {i % 40}") for i in range(50)]))
    assert "hashpartitioning" not in get_executed_plan(deduplicated_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(40))


@pytest.mark.parametrize("operator", [mark_copies, drop_copies])
def test_empty_table(documents, operator):
    assert operator(documents([])).count() == 0
