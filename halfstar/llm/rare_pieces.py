"""Pigeonhole filter for approximate sequence matching.

The filter accepts every near duplicate of a sequence and rejects texts that share only its common
words. Each sequence is split into non-overlapping pieces. An edit affects at most one piece, so a
copy with e edits contains all but e of any selected pieces, each within e words of the position
implied by the others. The rarest pieces are selected, so boilerplate shared by many sequences, such
as an instruction, does not generate candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from halfstar.llm.arrays import mix64, lengths_to_offsets, concat_ranges

_MAX_PIECE_LENGTH = 3
# Besides the e + 1 rarest pieces, select any that are at most this many times as frequent.
_FREQUENCY_FACTOR = 4


class RarePieceIndex:
    """Index of the rarest pieces of word-hash sequences, each with its own ``max_edits`` limit."""

    def __init__(self, sequences: Sequence[np.ndarray], max_edits: Sequence[int]):
        self._edits = np.array(max_edits)
        piece_lengths = range(_MAX_PIECE_LENGTH, 0, -1)
        pieces = pd.concat(
            [_pieces(sequences, length) for length in piece_lengths], ignore_index=True
        )
        pieces = pieces.sort_values("frequency", kind="stable")
        # Per sequence, use the length whose (e + 1)-th rarest piece is rarest; longest wins ties.
        ranks = pieces.groupby(["sequence", "n_words"]).cumcount()
        cutoffs = pieces[ranks == self._edits[pieces.sequence]].drop_duplicates(
            "sequence"
        )
        pieces = pieces.merge(
            cutoffs, on=["sequence", "n_words"], suffixes=("", "_limit")
        )
        selected = pieces[
            pieces.frequency <= _FREQUENCY_FACTOR * pieces.frequency_limit
        ]

        selected = selected.sort_values("key")
        self._keys = selected.key.to_numpy()
        self._sequences, self._offsets = (
            selected[["sequence", "offset"]].to_numpy(np.int32).T
        )
        self._needed = np.bincount(self._sequences) - self._edits

    def find(
        self, words: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sequences with enough piece matches at ``positions``, with a match position."""
        keys = np.concatenate(_keys(words, positions, _MAX_PIECE_LENGTH))
        starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - starts
        entries = concat_ranges(starts, counts)
        positions = np.repeat(np.tile(positions, _MAX_PIECE_LENGTH), counts)
        sequence_ids = self._sequences[entries].astype(np.int64)

        diagonals = (sequence_ids << 32) + positions - self._offsets[entries]
        order = np.argsort(diagonals)
        diagonals = diagonals[order]
        sequence_ids = sequence_ids[order]
        positions = positions[order]
        ends = np.searchsorted(
            diagonals, diagonals + self._edits[sequence_ids], "right"
        )
        is_candidate = ends - np.arange(len(ends)) >= self._needed[sequence_ids]
        return sequence_ids[is_candidate], positions[is_candidate]


def _keys(
    words: np.ndarray, positions: np.ndarray, max_length: int
) -> list[np.ndarray]:
    """Hash the pieces starting at ``positions``, one array per length from 1 to ``max_length``."""
    keys = [words[positions]]
    for step in range(1, max_length):
        keys.append(mix64(keys[-1]) + words.take(positions + step, mode="clip"))
    return keys


def _pieces(sequences: Sequence[np.ndarray], n_words: int) -> pd.DataFrame:
    lengths = np.array([len(words) for words in sequences])
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths // n_words)
    offsets = n_words * concat_ranges(np.zeros_like(lengths), lengths // n_words)
    keys = _keys(
        np.concatenate(sequences),
        lengths_to_offsets(lengths)[sequence_ids] + offsets,
        n_words,
    )[-1]
    key_ids = pd.factorize(keys)[0]
    columns = {
        "sequence": sequence_ids,
        "n_words": n_words,
        "offset": offsets,
        "key": keys,
    }
    return pd.DataFrame({**columns, "frequency": np.bincount(key_ids)[key_ids]})
