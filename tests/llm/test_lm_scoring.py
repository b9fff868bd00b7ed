import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.llm import lm_scoring
from halfstar.llm.bundles import Bundle, HashPass
from halfstar.llm.lm_scoring import Smoothing, score_texts
from halfstar.llm.words import TokenizedTexts
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_DOCUMENTS, split_lowercase_words, generate_text

START, END = "< start >", "< end >"


class ReferenceLanguageModel:
    """Reference n-gram model that applies the smoothing formula without automaton states or hashing."""

    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter()
        self.histories = Counter()
        for history, token in (event for text in texts for event in self.events(text)):
            for start in range(len(history) + 1):
                self.grams[history[start:], token] += 1
                self.histories[history[start:]] += 1
        self.vocabulary = [token for history, token in self.grams if not history]

    def events(self, text):
        tokens = (START, *split_lowercase_words(text), END)
        return [
            (tokens[max(i + 1 - self.order, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, history, token):
        ngram_count = self.grams[history, token]
        history_count = self.histories[history]
        if not history:
            return (ngram_count + 1) / (history_count + len(self.vocabulary) + 1)
        backoff_mass = Smoothing.novelty * max(history_count, 1) ** Smoothing.growth
        return (ngram_count + backoff_mass * self.chance(history[1:], token)) / (
            history_count + backoff_mass
        )

    def figures(self, text):
        events = self.events(text)
        return (
            len(events),
            sum(self.grams[(), token] > 0 for _, token in events),
            self.histories[()],
            sum(math.log10(self.chance((), token)) for _, token in events),
            sum(math.log10(self.chance(*event)) for event in events),
        )


def assert_matches_reference_model(docs, rows, order, **options):
    held_out = [doc_id is not None and doc_id % 4 == 0 for doc_id, _ in rows]
    model = ReferenceLanguageModel(
        [text for (_, text), is_held_out in zip(rows, held_out) if not is_held_out],
        order,
    )
    expected = [
        (i, is_held_out, *model.figures(text))
        for (i, text), is_held_out in zip(rows, held_out)
    ]
    assert_same_rows(
        score_texts(docs, F.expr("doc_id % 4 = 0"), order, **options), expected
    )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_automaton_scores_match_reference_model(documents, order):
    rows = [
        (seed, generate_text(seed, 3 * seed % 170, vocabulary=3 + seed % 9))
        for seed in range(80)
    ]
    rows += [(100, "W1 w2 unknown É"), (101, "é w1"), (104, "w1")]
    assert_matches_reference_model(documents(rows), rows, order, bundle_bytes=2000)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS, [(4, "nothing to learn from")], [(1, None)], []]
)
def test_edge_case_inputs(documents, either_summing, rows):
    assert_matches_reference_model(documents(rows), rows, order=3, bundle_bytes=30_000)


def test_bigrams_with_same_40_bit_hash_prefix_are_counted_separately(documents):
    frequent, rare = "a990 b1941", "a1302 b1510"
    words = TokenizedTexts.of(pa.array([f"{frequent} {rare}"]))
    stream = lm_scoring._TokenStream(
        Bundle(0, pa.record_batch({"held_out": [False]}), words, None)
    )
    first_key, second_key = stream.tally(
        1, np.array([2, 4]), stream.token_hashes(), HashPass()
    )["key"]
    assert first_key >> 24 == second_key >> 24
    rows = [(1, f"{frequent} " * 50), (2, rare), (4, rare)]
    assert_matches_reference_model(documents(rows), rows, order=2, bundle_bytes=1)


@pytest.mark.parametrize("n_partitions, bundle_bytes", [(1, 10**6), (13, 1)])
def test_scores_are_independent_of_partitioning(
    documents, configure, either_summing, n_partitions, bundle_bytes
):
    configure("spark.sql.shuffle.partitions", n_partitions)
    rows = [(seed, generate_text(seed, 40, vocabulary=12)) for seed in range(60)]
    docs = documents(rows).repartition(n_partitions)
    assert_matches_reference_model(docs, rows, order=3, bundle_bytes=bundle_bytes)


def test_scores_multi_megabyte_text_without_truncation(documents):
    long_text = generate_text(1, 200_000, vocabulary=50).replace(
        "w", "a_rather_long_word_number_"
    )
    rows = [(1, long_text), (4, long_text[-500:])]
    assert_matches_reference_model(documents(rows), rows, order=3)


@pytest.mark.parametrize("history", [(), (START,), ("w0", "w1"), ("w1", "unknown")])
def test_probabilities_sum_to_one(history):
    model = ReferenceLanguageModel(
        [generate_text(seed, 30, vocabulary=8) for seed in range(10)], order=3
    )
    probabilities = [
        model.chance(history, token) for token in [*model.vocabulary, "unknown"]
    ]
    assert sum(probabilities) == pytest.approx(1)
