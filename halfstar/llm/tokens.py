"""Tokenize texts with a ``tokenizers`` tokenizer file and split the token ids into pieces."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from halfstar.llm.arrays import list_array, concat_ranges
from halfstar.llm.batches import iter_chunk_slices, limit_arrow_batch_size
from halfstar.llm.words import TokenizedTexts

# About 20 MB per task.
_MAX_CACHED_WORDS = 500_000
_IDS_TYPE = pa.list_(pa.uint32())
_LATIN_CODEPOINT_END = 0x250
# Word-level encoding is enabled only if it matches full-text encoding on this text.
_PROBE_TEXT = (
    " It's  MIXED Case,\twith stops.\n\nAnd 12.5 more... naïve zyxwvutsrq, end. "
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into ``max_tokens`` pieces plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian 32-bit integers). A null or empty text yields one piece containing
    only ``eos_id``. The tokenizer file is read on the driver and shipped in the task closure.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(tokenizer_json)
            for chunk in iter_chunk_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][chunk])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _pieces(
                    batch["doc_id"][chunk],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select("doc_id", "text")
    schema = f"doc_id {texts_df.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    return texts_df.mapInArrow(tokenize_partition, schema)


class CachingEncoder:
    """Encoder that produces the same ids as the tokenizer, without special tokens.

    If the tokenizer drops whitespace and folds case, a word's ids are independent of its context.
    Each distinct word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._letters = _normalize_latin_letters(self._tokenizer)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _IDS_TYPE)
        probe = pa.array([_PROBE_TEXT])
        self.works_by_word = np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        return self._by_word(texts) if self.works_by_word else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids(text or "") for text in texts.to_pylist()]
        return _flatten_ids(pa.array(ids, _IDS_TYPE))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts.of(texts.cast(pa.string()))
        split_vocabulary = pc.replace_substring_regex(
            words.vocabulary, r"([a-zA-Z])([!#$%&*,.:;?])", r"\1 \2"
        )
        words = words.respelled(split_vocabulary)
        vocabulary = words.vocabulary
        lowercased = pc.if_else(
            pc.ascii_is_alpha(vocabulary), pc.ascii_lower(vocabulary), vocabulary
        )
        dict_encoded = lowercased.dictionary_encode()
        return words.expand(
            *_flatten_ids(
                self._recalled_ids(dict_encoded.dictionary).take(dict_encoded.indices)
            )
        )

    def _recalled_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        # The hash table is rebuilt for each chunk, so build it on the smaller side.
        matches = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        cache_indices[is_new] = len(self._known_words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._known_ids, self._word_ids(new_words)])
        # Keep the earliest entries, since frequent words tend to be seen first.
        self._known_words = pa.concat_arrays([self._known_words, new_words])[
            :_MAX_CACHED_WORDS
        ]
        self._known_ids = ids[:_MAX_CACHED_WORDS]
        return ids.take(cache_indices)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Encode words, calling the tokenizer's model directly for words of only Latin letters."""
        is_latin_word = frozenset(self._letters).issuperset
        tokenize = self._tokenizer.model.tokenize
        translation_table = str.maketrans(self._letters)
        ids = []
        offsets = [0]
        for word in words.to_numpy(zero_copy_only=False):
            if is_latin_word(word):
                ids += [
                    token.id for token in tokenize(word.translate(translation_table))
                ]
            else:
                ids += self._ids(word)
            offsets.append(len(ids))
        return list_array(np.array(offsets), np.array(ids, np.uint32))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _normalize_latin_letters(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each Latin letter that yields a single pre-token to the form the model receives."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    pre_tokens_by_letter = {
        letter: tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(letter)
        )
        for letter in filter(str.isalpha, map(chr, range(_LATIN_CODEPOINT_END)))
    }
    return {
        letter: tokens[0][0]
        for letter, tokens in pre_tokens_by_letter.items()
        if len(tokens) == 1
    }


def _flatten_ids(ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = (doc_lengths + max_tokens - 1) // max_tokens
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    pieces = np.split(ids.astype("<u4"), np.cumsum(piece_lengths)[:-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": piece_lengths,
            "ids": [piece.tobytes() for piece in pieces],
        }
    )
