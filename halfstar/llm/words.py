"""Tokenize a batch of texts into flat, dictionary-encoded arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from halfstar.llm.arrays import list_array, lengths_to_offsets, concat_ranges

# Matches one or more characters other than letters, combining marks and digits.
PUNCTUATION_PATTERN = r"[^\pL\pM\pN]+"
_PASSAGE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts, split on ASCII whitespace and dictionary-encoded.

    Text i consists of the ``vocabulary`` entries ``ids[offsets[i]:offsets[i + 1]]``. String
    operations run on the vocabulary, which is several times smaller than the texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        """Tokenize ``texts``. A null text yields no tokens."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        # Drop the empty tokens produced by leading or trailing whitespace.
        empty_indices = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
        offsets -= np.searchsorted(empty_indices, offsets)
        return TokenizedTexts(
            encoded.dictionary, np.delete(ids, empty_indices), offsets
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches and processes."""
        token_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = b"".join(map(xxhash.xxh3_64_digest, token_bytes))
        return np.frombuffer(digests, ">u8").astype(np.uint64)

    def hashes(self) -> np.ndarray:
        """Return the hash of each token."""
        return self.vocabulary_hashes()[self.ids]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` tokens within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.lengths - size + 1, 0))

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each occurrence of vocabulary entry v with ``values[offsets[v]:offsets[v + 1]]``.

        Returns the flattened values of all texts and each text's offset into them.
        """
        lengths = np.diff(offsets)[self.ids]
        return (
            values[concat_ranges(offsets[self.ids], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )

    def respelled(self, replacements: pa.Array) -> TokenizedTexts:
        """Return the texts with each vocabulary entry replaced by its tokenized replacement."""
        tokenized = TokenizedTexts.of(replacements)
        return TokenizedTexts(
            tokenized.vocabulary, *self.expand(tokenized.ids, tokenized.offsets)
        )

    def only(self, mask: np.ndarray) -> TokenizedTexts:
        """Return the texts filtered to the tokens where ``mask`` is true."""
        return TokenizedTexts(
            self.vocabulary, self.ids[mask], lengths_to_offsets(mask)[self.offsets]
        )

    def joined(self) -> pa.StringArray:
        """Join each text's tokens with single spaces."""
        tokens = self.vocabulary.cast(pa.string()).take(self.ids)
        return pc.binary_join(list_array(self.offsets, tokens), " ")

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[list[bytes]]:
        """Yield the given token ranges in batches, each range as space-separated UTF-8 bytes."""
        full_text = TokenizedTexts(
            self.vocabulary, self.ids, self.offsets[[0, -1]]
        ).joined()
        data = full_text.cast(pa.binary())[0].as_py()
        byte_offsets = lengths_to_offsets(
            pc.binary_length(self.vocabulary).to_numpy()[self.ids] + 1
        )
        for batch_start in range(0, len(starts), _PASSAGE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PASSAGE_BATCH_SIZE)
            bounds = zip(
                byte_offsets[starts[batch]].tolist(),
                (byte_offsets[stops[batch]] - 1).tolist(),
            )
            yield [data[start:stop] for start, stop in bounds]
