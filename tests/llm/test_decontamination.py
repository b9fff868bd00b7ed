import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import decontamination
from halfstar.llm.cgk import best_match
from halfstar.llm.corpus import SCHEMAS
from halfstar.llm.decontamination import (
    BenchmarkIndex,
    MatchTolerance,
    drop_contaminated,
    with_benchmark_matches,
)
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    generate_text,
    split_words,
)

BENCHMARK_ITEMS = [
    (item_id, generate_text(item_id, 8 + 2 * item_id)) for item_id in range(40)
]


def reference_best_match(pattern, words):
    column = list(range(len(pattern) + 1))
    best = (column[-1], 0)
    for stop, word in enumerate(words, 1):
        prev_column, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_word != word),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], stop))
    return best


def search(items, texts):
    benchmark = pa.table(dict(zip(["item_id", "text"], map(list, zip(*items)))))
    results = (
        BenchmarkIndex(benchmark, MatchTolerance()).search(pa.array(texts)).to_pylist()
    )
    return [[tuple(match.values()) for match in matches] for matches in results]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, words):
    assert best_match(pattern, words) == reference_best_match(pattern, words)


@pytest.mark.parametrize(
    "edit_percent, least_recall", [(0, 1), (10, 0.995), (20, 0.98), (45, 0)]
)
def test_recall_and_precision_against_brute_force(edit_percent, least_recall):
    injected_items = [
        BENCHMARK_ITEMS[seed % len(BENCHMARK_ITEMS)] for seed in range(600)
    ]
    texts, expected = [], []
    for seed, (item_id, item_text) in enumerate(injected_items, 1000):
        n_words = len(split_words(item_text))
        passage = apply_random_edits(item_text, n_words * edit_percent // 100, seed)
        texts.append(
            f"{generate_text(seed, seed % 20)} {passage} {generate_text(-seed - 5000, seed % 3)}"
        )
        distance, _ = reference_best_match(
            split_words(item_text), split_words(texts[-1])
        )
        expected.append([(item_id, distance)] * (distance <= n_words // 5))

    actual = [
        [match[:2] for match in matches] for matches in search(BENCHMARK_ITEMS, texts)
    ]
    assert all(
        matches in (expected_matches, [])
        for matches, expected_matches in zip(actual, expected)
    )
    assert sum(map(len, actual)) >= least_recall * sum(map(len, expected))


@pytest.mark.parametrize("n_own_words", [10, 20])
def test_shared_instruction_does_not_trigger_verification_of_all_items(
    monkeypatch, n_own_words
):
    verified_pairs = []
    instruction = generate_text(0, 20)
    monkeypatch.setattr(
        decontamination,
        "best_match",
        lambda *pair: verified_pairs.append(pair) or best_match(*pair),
    )
    items = [
        (i, f"{instruction} {generate_text(i, n_own_words)}") for i in range(1, 5001)
    ]
    clean_texts = [
        f"{generate_text(6000 + n, 100)} {instruction} {generate_text(7000 + n, 100)}"
        for n in range(50)
    ]
    assert search(items, clean_texts) == [[]] * len(clean_texts)
    assert len(verified_pairs) < len(clean_texts)

    n_edits = (20 + n_own_words) // 5
    contaminated_texts = [
        f"{generate_text(30_000 + i, 9)} {apply_random_edits(text, n_edits, i)}"
        for i, text in items[:400]
    ]
    matched_ids = [
        [match[0] for match in matches] for matches in search(items, contaminated_texts)
    ]
    assert sum(ids == [i] for i, ids in enumerate(matched_ids, 1)) >= 0.98 * len(
        contaminated_texts
    )


def test_multi_pass_matches_single_pass_without_materializing_text(
    documents, table, monkeypatch
):
    original_materialize = decontamination.materialize
    materialized_columns = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_columns.extend(df.columns) or original_materialize(df),
    )
    item_texts = [BENCHMARK_ITEMS[n % len(BENCHMARK_ITEMS)][1] for n in range(400)]
    edited_texts = (
        apply_random_edits(text, len(split_words(text)) // 5, seed)
        for seed, text in enumerate(item_texts)
    )
    docs_df = documents(enumerate(edited_texts))
    single_pass_df, multi_pass_df = (
        with_benchmark_matches(
            docs_df, table(BENCHMARK_ITEMS, SCHEMAS["benchmark"]), max_index_bytes=size
        )
        for size in (1 << 27, 150_000)
    )
    match_exprs = "doc_id", "inline(matches)"
    assert_same_rows(
        multi_pass_df.selectExpr(*match_exprs), single_pass_df.selectExpr(*match_exprs)
    )
    assert materialized_columns and "text" not in materialized_columns


def test_search_ignores_case_and_punctuation_and_returns_match_offsets():
    items = [
        (1, "Wie groß ist die Straße, bitte?"),
        (2, "今天天气很好我们去公园"),
        (3, "zyx"),
    ]
    texts = [
        'x y {"q":"WIE GROSS IST DIE STRASSE -- BITTE"}',
        "他说今天天气不好我们去公园吧",
        "a ZYX!",
        "zy x",
    ]
    assert search(items, texts) == [[(1, 0, 3, 9)], [(2, 1, 2, 13)], [(3, 0, 1, 2)], []]


def test_long_items_are_verified_in_full():
    long_text = generate_text(50, 5000)
    repetitive_text = "la " * 5000
    edited_text = apply_random_edits(long_text, 900, seed=1)
    texts = [
        f"{generate_text(51, 300)} {edited_text}",
        long_text[: len(long_text) * 3 // 4],
        f"do {repetitive_text}",
    ]
    results = search([(1, long_text), (2, repetitive_text)], texts)
    assert [[match[0] for match in matches] for matches in results] == [[1], [], [2]]
    assert 700 < results[0][0][1] <= 900 and results[2] == [(2, 0, 1, 5001)]


def test_matches_do_not_cross_document_boundaries():
    words = split_words(BENCHMARK_ITEMS[20][1])
    assert search(
        BENCHMARK_ITEMS[20:21], [" ".join(words[:24]), " ".join(words[24:])]
    ) == [[], []]


@pytest.mark.parametrize("max_index_bytes", [1 << 27, 20_000])
def test_handles_edge_cases_in_single_and_multi_pass(documents, table, max_index_bytes):
    items = [
        *BENCHMARK_ITEMS[:4],
        BENCHMARK_ITEMS[0],
        (None, generate_text(77, 20)),
        (50, None),
        (51, ""),
        (52, "?!"),
    ]
    rows = [
        (
            1,
            f"{BENCHMARK_ITEMS[3][1]} and {BENCHMARK_ITEMS[0][1]}, again {BENCHMARK_ITEMS[0][1]}",
        ),
        (2, f"{generate_text(906, 30_000)} {generate_text(77, 20)}"),
        (None, BENCHMARK_ITEMS[2][1]),
    ]
    result_rows = with_benchmark_matches(
        documents(EDGE_CASE_DOCUMENTS + rows),
        table(items, SCHEMAS["benchmark"]),
        max_index_bytes=max_index_bytes,
    ).collect()
    assert len(result_rows) == len(EDGE_CASE_DOCUMENTS + rows)
    item_ids_by_doc = {
        row.doc_id: [match.item_id for match in row.matches]
        for row in result_rows
        if row.matches
    }
    assert item_ids_by_doc == {1: [0, 3], 2: [None], None: [2]}


def test_drop_contaminated_preserves_columns_and_avoids_shuffle(documents, table):
    docs_df = documents(
        [(1, BENCHMARK_ITEMS[1][1]), (2, "clean"), (2, "clean"), (3, None)]
    )
    clean_df = drop_contaminated(
        docs_df, table(BENCHMARK_ITEMS[:2], SCHEMAS["benchmark"])
    )
    assert "Exchange" not in get_executed_plan(clean_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 2, 3]


def test_empty_tables(documents, table):
    assert (
        drop_contaminated(
            documents([]), table(BENCHMARK_ITEMS[:1], SCHEMAS["benchmark"])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents([(1, "a")]), table([], SCHEMAS["benchmark"])
        ).count()
        == 1
    )
