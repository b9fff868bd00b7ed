"""Feature hashing of unigrams and bigrams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import mix64, run_start_mask
from halfstar.llm.words import PUNCTUATION_PATTERN, TokenizedTexts

# Replaces a word that repeats the previous one, since a plain bag of n-grams misses repetition.
REPEAT_MARKER = "〃"


class HashedNgrams:
    """Hashed n-grams of lowercased words and punctuation runs, each with the index of its text."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts.of(texts)
        lowercased = pc.utf8_lower(words.vocabulary)
        vocabulary = pc.replace_substring_regex(
            lowercased, PUNCTUATION_PATTERN, r" \0 "
        )
        vocabulary = pa.concat_arrays(
            [vocabulary, pa.array([REPEAT_MARKER], vocabulary.type)]
        )
        ids = np.where(
            run_start_mask(words.ids, words.owners()), words.ids, len(vocabulary) - 1
        )
        tokens = TokenizedTexts(vocabulary, ids, words.offsets).respelled(vocabulary)

        unigrams = tokens.hashes()
        text_indices = tokens.owners()
        bigram_starts = tokens.window_starts(2)
        self._hashes = np.append(
            unigrams, mix64(unigrams[bigram_starts]) + unigrams[bigram_starts + 1]
        )
        self._n_texts = len(texts)
        self._n_unigrams = len(unigrams)
        self.owners = np.append(text_indices, text_indices[bigram_starts])

    def buckets(self, bits: int, hash_index: int = 0) -> np.ndarray:
        """Return each n-gram's bucket. Unigrams use the lower half of the range, bigrams the upper.

        Different values of ``hash_index`` give independent bucket assignments.
        """
        buckets = (self._hashes << hash_index * (bits - 1) >> 65 - bits).view(np.int64)
        buckets[self._n_unigrams :] += 1 << bits - 1
        return buckets

    def sum_by_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the n-gram ``values`` per text, or count the n-grams if no values are given."""
        return np.bincount(self.owners, values, self._n_texts).astype(float)
