"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, so each bit defines a binary split of the languages. One naive
Bayes classifier per bit is trained on hashed character n-grams. The predicted language is the one
whose codeword minimizes the loss against the classifiers' margins, with each bit weighted by its
accuracy for that language (loss-weighted decoding; Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import SEED
from halfstar.llm.arrays import distinct, mix64, lengths_to_offsets
from halfstar.llm.batches import aggregate_text_counts, apply_text_udf
from halfstar.llm.rows import unique_column_name
from halfstar.llm.words import TokenizedTexts

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_BUCKET_BITS = 16
_MAX_NGRAM_SIZE = 4
# Pseudo-count of uninformative n-grams added to every text.
_SMOOTHING_NGRAMS = 20
# Use an exhaustive code (every possible binary split) for up to this many languages.
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_PREDICTION_TYPE = "lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``code`` and ``reliability`` have one row per language.

    ``weights`` has one row per bit, holding the log odds each n-gram bucket adds to its margin.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the mean n-gram log odds per text and bit, near 0 for mixed or short texts."""
        ngrams = _CharNgrams(texts)
        scale = (
            ngrams.sum_by_text(np.ones(1 << _BUCKET_BITS, np.float32))
            + _SMOOTHING_NGRAMS
        )
        return np.stack(
            [ngrams.sum_by_text(weights) / scale for weights in self.weights], axis=1
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of margins to per-language probabilities."""
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.code == sign)).T
            for sign in (-1, 1)
        )
        exp_scores = np.exp(
            self.code.shape[1] * (losses.min(axis=1, keepdims=True) - losses)
        )
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_language_model(docs: DataFrame, calibration_docs: int = 2000) -> LanguageModel:
    """Train on documents with a non-null ``lang`` and at least one letter in ``text``.

    Per-bit reliability is estimated on about ``calibration_docs`` documents per language. Rows are
    not deduplicated. Raises ``ValueError`` if there are more than `MAX_LANGUAGES` languages.
    """
    labelled = docs.select("text", "lang").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    sizes = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(sizes)
    code = build_codewords(len(languages))

    def encode_labels(batch: pa.RecordBatch) -> np.ndarray:
        return pc.index_in(batch["lang"], pa.array(languages)).to_numpy()

    def count_ngrams(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        lang_ids = encode_labels(batch)
        for lang_id in distinct(lang_ids):
            counts[lang_id] += _CharNgrams(
                batch["text"].filter(lang_ids == lang_id)
            ).counts()

    counts = aggregate_text_counts(
        labelled, count_ngrams, (len(languages), 1 << _BUCKET_BITS)
    )
    uncalibrated = LanguageModel(
        languages, code, _log_odds(counts, code), np.ones(code.shape)
    )

    def count_correct_bits(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        lang_ids = encode_labels(batch)
        np.add.at(
            counts[0],
            lang_ids,
            uncalibrated.margins(batch["text"]) * code[lang_ids] > 0,
        )
        np.add.at(counts[1], lang_ids, 1)

    size = F.coalesce(
        *(F.when(F.col("lang") == name, n) for name, n in sizes.items()), F.lit(1)
    )
    sample = labelled.filter(F.pmod(F.xxhash64("text"), size) < calibration_docs)
    n_correct, n_total = aggregate_text_counts(
        sample, count_correct_bits, (2, *code.shape)
    )
    accuracy = (n_correct + 1) / (n_total + 2)
    return replace(
        uncalibrated, reliability=accuracy / accuracy.sum(axis=1, keepdims=True)
    )


def with_language(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.5
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score``, and ``ambiguous``.

    Predictions depend only on the text. A prediction is ambiguous if the top two probabilities
    differ by less than ``min_gap``. Ties are broken by language name. If the text is null or has
    no letters, or the model had no training data, the result is `UNDETERMINED` with score 0 and is
    flagged as ambiguous.
    """
    names = np.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), len(names) + 1))
        if model.languages:
            has_letter = (
                pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
            )
            probs[has_letter, :-2] = model.decode(model.margins(texts))[has_letter]
        runner_up, score = np.sort(probs, axis=1)[:, -2:].T
        best = pa.array(
            names[np.where(score > 0, probs.argmax(axis=1), -1)], pa.string()
        )
        fields = {
            "lang_pred": best,
            "score": score,
            "ambiguous": score - runner_up < min_gap,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    name = unique_column_name(docs, "prediction")
    predicted = docs.withColumn(name, apply_text_udf(predict, _PREDICTION_TYPE))
    fields = predicted.schema[name].dataType.names
    return predicted.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language, approximately maximizing minimum Hamming distance."""
    if n_languages < 2:
        return np.ones((n_languages, 1), np.int64)
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(SEED)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_splits = np.tile(np.arange(n_languages)[:, None] % 2 * 2 - 1, n_bits)
    codes = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def _log_odds(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute log odds per bit and bucket, weighting languages equally regardless of data size."""
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    epsilon = 0.1 / counts.shape[1]
    masks = [(code == sign).T for sign in (1, -1)]
    mixtures = [
        mask @ freqs / np.maximum(mask.sum(axis=1, keepdims=True), 1) for mask in masks
    ]
    return np.log((mixtures[0] + epsilon) / (mixtures[1] + epsilon)).astype(np.float32)


class _CharNgrams:
    """Hashed character n-grams of each text's words (runs of letters, padded with spaces).

    Words are deduplicated within each text so that a repeated line can't dominate the prediction.
    """

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts.of(texts)
        normalized = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFC"))
        words = words.respelled(
            pc.replace_substring_regex(normalized, r"[^\pL\pM]+", " ")
        )
        pairs = distinct(words.owners() << 32 | words.ids)
        self._n_texts = len(texts)
        self._owners = pairs >> 32
        self._ids = pairs & 0xFFFFFFFF

        self._widths = pc.utf8_length(words.vocabulary).to_numpy() + 2
        padded = "".join(f" {word} " for word in words.vocabulary.to_numpy(False))
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(self._widths)
        self._starts = offsets[:-1]
        remaining_chars = np.repeat(offsets[1:], self._widths) - np.arange(
            len(code_points)
        )
        hashes = np.zeros(len(code_points), np.uint64)
        self._buckets = []
        for size in range(1, _MAX_NGRAM_SIZE + 1):
            hashes = mix64(hashes ^ np.roll(code_points, 1 - size))
            buckets = (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
            # N-grams that cross a word boundary go to a sentinel bucket, which is ignored.
            self._buckets.append(
                np.where(remaining_chars >= size, buckets, 1 << _BUCKET_BITS)
            )

    def counts(self) -> np.ndarray:
        """Return the n-gram count of each bucket across all texts."""
        doc_freqs = np.repeat(
            np.bincount(self._ids, minlength=len(self._widths)), self._widths
        )
        counts = sum(
            np.bincount(idx, doc_freqs, (1 << _BUCKET_BITS) + 1)
            for idx in self._buckets
        )
        return counts[:-1].astype(np.int64)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-bucket ``values`` over each text's n-grams."""
        padded = np.append(values, np.float32(0))
        word_sums = np.add.reduceat(
            sum(padded.take(idx) for idx in self._buckets), self._starts
        )
        return np.bincount(self._owners, word_sums[self._ids], self._n_texts)
