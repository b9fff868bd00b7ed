import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import periodic_runs
from halfstar.llm.periodic_runs import PeriodicRunConfig, with_periodic_runs
from tests.compare import get_executed_plan
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_DOCUMENTS, generate_text, split_words


def build_expected_report(text, *thresholds):
    words = split_words(text)
    runs = plain.find_periodic_runs(words, *thresholds)
    collapsed_text = plain.collapse_runs(words, runs)
    return (
        len(words),
        runs,
        len(words) - len(split_words(collapsed_text)),
        collapsed_text,
    )


def collect_reports(texts, *thresholds):
    rows = periodic_runs._build_run_columns(
        pa.array(texts, pa.string()), PeriodicRunConfig(*thresholds)
    ).to_pylist()
    return [
        tuple({**row, "runs": [tuple(run.values()) for run in row["runs"]]}.values())
        for row in rows
    ]


def apply_rewrite_rules(rules, n_iterations):
    letters = "a"
    for _ in range(n_iterations):
        letters = letters.translate(str.maketrans(rules))
    return " ".join(letters)


nested_repeats = st.recursive(
    st.sampled_from(["a ", "b ", "A\n"]),
    lambda inner: st.builds(
        lambda parts, n_repeats: "".join(parts) * n_repeats,
        st.lists(inner, max_size=4),
        st.integers(1, 6),
    ),
    max_leaves=12,
).filter(lambda text: len(text) < 1500)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(nested_repeats, min_size=1, max_size=3),
    st.integers(1, 30),
    st.integers(3, 6),
)
def test_nested_and_overlapping_runs_match_brute_force(texts, min_words, min_repeats):
    thresholds = min_words, min_repeats
    assert collect_reports(texts, *thresholds) == [
        build_expected_report(text, *thresholds) for text in texts
    ]


@pytest.mark.parametrize("period", [1, 2, 5, 6, 18, 19, 57, 58, 174, 175, 600])
def test_minimum_run_length_boundary_in_each_period_band(period):
    words = [f"u{i % period}" for i in range(max(6, 4 * period))]
    full_report, truncated_report = collect_reports(
        [" ".join(["x", *words, "y"]), " ".join(["x", *words[:-1], "y"])]
    )
    assert full_report[1] == [(1, len(words), period)] and truncated_report[1] == []


def test_square_rich_and_rolling_hash_collision_texts_match_brute_force():
    fibonacci = apply_rewrite_rules({"a": "ab", "b": "a"}, 13)
    thue_morse = apply_rewrite_rules({"a": "ab", "b": "ba"}, 11)
    for text in (fibonacci, f"{thue_morse} " * 3):
        assert collect_reports([text], 6, 3) == [build_expected_report(text, 6, 3)]


def test_runs_do_not_cross_document_boundaries():
    assert [
        report[1] for report in collect_reports(["a b " * 3, "a b " * 3, "a b " * 4])
    ] == [
        [],
        [],
        [(0, 8, 2)],
    ]


def test_long_run_of_identical_words_is_extended_once(monkeypatch):
    original_extend = periodic_runs._end_of_agreement
    calls = []
    monkeypatch.setattr(
        periodic_runs,
        "_end_of_agreement",
        lambda *args: calls.append(args) or original_extend(*args),
    )
    assert collect_reports(["la " * 10**6]) == [
        (10**6, [(0, 10**6, 1)], 10**6 - 1, "la")
    ]
    assert len(calls) == 1


def test_handles_edge_cases_and_preserves_columns_without_shuffle(documents):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(1, f"{generate_text(1, 9)}\t" * 5)] * 2,
        (None, "go " * 7 + "Go"),
    ]
    docs = (
        documents(rows)
        .withColumnRenamed("key", "runs")
        .withColumnRenamed("row", "periodic")
    )
    actual_df = with_periodic_runs(docs)
    assert actual_df.columns == [
        *docs.columns,
        "n_words",
        "n_dropped",
        "collapsed_text",
    ]
    assert "Exchange" not in get_executed_plan(actual_df)
    assert [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.runs)),
            row.n_dropped,
            row.collapsed_text,
        )
        for row in actual_df.collect()
    ] == [(doc_id, *build_expected_report(text)) for doc_id, text in rows]


def test_empty_table_has_no_runs(documents):
    assert with_periodic_runs(documents([])).collect() == []


def test_rejects_min_repeats_of_two():
    with pytest.raises(ValueError):
        PeriodicRunConfig(min_repeats=2)
