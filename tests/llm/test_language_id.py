import math
import random
from collections import Counter
from functools import cache
from statistics import fmean

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from halfstar.llm.arrays import mix64
from halfstar.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    with_language,
)
from tests.llm.texts import EDGE_CASE_DOCUMENTS

LABELLED_SCHEMA = "text string, lang string"


def generate_language_text(language, seed, n_words=40):
    """Generate text in a synthetic language with its own syllables over a shared alphabet."""
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        "".join(language_rng.choices("aeioubdgklmnprstäß", k=3)) for _ in range(25)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(n_words))


def predictions(docs, model):
    predictions_df = with_language(docs, model).select(
        "doc_id", "lang_pred", "score", "ambiguous"
    )
    return {row.doc_id: row[1:] for row in predictions_df.collect()}


@cache
def plain_hash(gram):
    prefix_hash = plain_hash(gram[:-1]) if len(gram) > 1 else 0
    return mix64(np.array([prefix_hash ^ ord(gram[-1])], np.uint64)).item()


def reference_buckets(text):
    normalized = pc.utf8_normalize(text, "NFC").as_py().lower()
    words = {f" {word} " for word in normalized.replace(",", " ").split()}
    spans = (
        (w, i, i + n) for w in words for n in range(1, 5) for i in range(len(w) - n + 1)
    )
    return [plain_hash(word[start:stop]) >> 48 for word, start, stop in spans]


class ReferenceLanguageIdentifier:
    """Unvectorized reference model: one naive Bayes classifier per bit, with loss-weighted decoding."""

    def __init__(self, examples):
        texts_by_lang = {
            lang: [t for t, label in examples if label == lang] for _, lang in examples
        }
        self.code = dict(
            zip(sorted(texts_by_lang), build_codewords(len(texts_by_lang)).tolist())
        )
        self.shares, self.reliability = {}, {}
        for lang, texts in texts_by_lang.items():
            buckets = [bucket for text in texts for bucket in reference_buckets(text)]
            self.shares[lang] = Counter(
                {b: n / len(buckets) for b, n in Counter(buckets).items()}
            )
        for lang, texts in texts_by_lang.items():
            by_bit = zip(self.code[lang], zip(*map(self.margins, texts)))
            hits = [1 + sum(sign * m > 0 for m in margins) for sign, margins in by_bit]
            self.reliability[lang] = [n / sum(hits) for n in hits]

    def margins(self, text):
        def log_likelihood(bucket, signs, sign):
            members = (
                lang for lang, lang_sign in zip(self.code, signs) if lang_sign == sign
            )
            return math.log(
                fmean(self.shares[lang][bucket] for lang in members) + 0.1 / 2**16
            )

        buckets = reference_buckets(text)
        return [
            sum(
                log_likelihood(bucket, signs, 1) - log_likelihood(bucket, signs, -1)
                for bucket in buckets
            )
            / (len(buckets) + 20)
            for signs in zip(*self.code.values())
        ]

    def predict(self, text):
        margins, scores = self.margins(text), {}
        for lang, codeword in self.code.items():
            bits = zip(self.reliability[lang], codeword, margins)
            loss = sum(
                weight * math.log1p(math.exp(-sign * m)) for weight, sign, m in bits
            )
            scores[lang] = math.exp(-len(margins) * loss)
        best_lang = max(scores, key=scores.get)
        return best_lang, scores[best_lang] / sum(scores.values())


def test_predictions_match_reference_model(table, documents):
    examples = [
        (generate_language_text(lang, seed, 8), lang)
        for lang in "abcd"
        for seed in range(6)
    ]
    examples += [
        (generate_language_text("a", 9, 8), "b"),
        (generate_language_text("c", 9, 8), "b"),
    ]
    texts = [
        f"{generate_language_text(a, 50, 3).title()}, {generate_language_text(b, 51, 2)}"
        for a in "abcx"
        for b in "bdy"
    ]
    actual = predictions(
        documents(enumerate(texts)),
        fit_language_model(table(examples, LABELLED_SCHEMA)),
    )
    expected = map(ReferenceLanguageIdentifier(examples).predict, texts)
    for doc_id, (language, score) in enumerate(expected):
        assert actual[doc_id][:2] == (language, pytest.approx(score, abs=1e-5))


def test_ties_are_broken_alphabetically(table, documents):
    model = fit_language_model(
        table([("same words", "zu"), ("same words", "af")], LABELLED_SCHEMA)
    )
    assert predictions(documents([(1, "same words")]), model) == {1: ("af", 0.5, True)}


@pytest.mark.parametrize("n_languages", [2, 4, 12])
def test_classifies_unseen_texts(table, documents, n_languages):
    train_sizes = {f"l{i}": 200 if i == 0 else 8 for i in range(n_languages)}
    examples = [
        (generate_language_text(lang, seed), lang)
        for lang, n in train_sizes.items()
        for seed in range(n)
    ]
    model = fit_language_model(table(examples, LABELLED_SCHEMA))
    expected = dict(enumerate([*train_sizes] * 10))
    unseen_df = documents(
        [(i, generate_language_text(lang, 1000 + i)) for i, lang in expected.items()]
    )
    actual = predictions(unseen_df, model)
    assert {i: language for i, (language, _, _) in actual.items()} == expected
    assert all(
        0.75 < score <= 1 and not ambiguous for _, score, ambiguous in actual.values()
    )


def test_mixed_text_is_ambiguous_and_text_without_letters_is_undetermined(
    table, documents
):
    examples = [
        (generate_language_text(lang, seed), lang)
        for lang in "abcd"
        for seed in range(20)
    ]
    examples += [
        (None, "a"),
        ("123", "digits"),
        (generate_language_text("e", 0), None),
        examples[0],
    ]
    model = fit_language_model(table(examples, LABELLED_SCHEMA))
    assert model.languages == [*"abcd"]

    rows = [
        (1, f"{generate_language_text('a', 77)} {generate_language_text('b', 78)}"),
        (2, "12 + ½ = ́ 😀"),
        *EDGE_CASE_DOCUMENTS,
    ]
    actual = predictions(documents(rows).withColumn("score", F.lit("replaced")), model)
    assert actual[1][0] in "ab" and actual[1][2]
    assert all(actual[i] == ("und", 0.0, True) for i in (2, -5, -4, -3))
    assert all(actual[i][0] in "abcd" for i in (-2, -1, 2**41, 2**42))


@pytest.mark.parametrize(
    "examples, expected",
    [([], ("und", 0.0, True)), ([("words", "only")], ("only", 1.0, False))],
)
def test_fewer_than_two_languages(table, documents, examples, expected):
    model = fit_language_model(table(examples, LABELLED_SCHEMA))
    assert predictions(documents([(1, "text")]), model) == {1: expected}
    assert predictions(documents([]), model) == {}


@pytest.mark.parametrize("n_languages, n_errors", [(4, 1), (6, 7), (30, 7)])
def test_decode_corrects_bit_errors(n_languages, n_errors):
    code = build_codewords(n_languages)
    model = LanguageModel([], code, np.zeros(0), np.ones(code.shape) / code.shape[1])
    flips = np.tile(
        np.where(np.arange(code.shape[1]) < n_errors, -1, 1), (n_languages, 1)
    )
    margins = code * np.random.default_rng(1).permuted(flips, axis=1)
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(n_languages))


def test_decode_downweights_unreliable_bits():
    code = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -2.0]])
    for reliability, expected_index in [([0.5, 0.5], 1), ([0.9, 0.1], 0)]:
        model = LanguageModel([], code, np.zeros(0), np.array([reliability] * 2))
        assert model.decode(margins).argmax() == expected_index
