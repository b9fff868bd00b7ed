"""NumPy helpers used inside tasks: hashing, run detection and compact shuffle serialization."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_MIN_COMPRESS_SIZE = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def hash_spans(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a rolling hash of each span ``hashes[start:stop]``, in constant time per span."""
    powers = np.full(len(hashes) + 1, _GOLDEN_GAMMA, np.uint64).cumprod()
    inverse_powers = np.full(
        len(hashes) + 1, pow(_GOLDEN_GAMMA, -1, 2**64), np.uint64
    ).cumprod()
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=prefix_sums[1:])
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts])


class HashFilter:
    """A membership filter for 64-bit hashes, with a false positive rate up to 1/``sparseness``."""

    def __init__(self, hashes: np.ndarray, sparseness: int = 64):
        self._shift = 64 - (max(len(hashes), 1) * sparseness).bit_length()
        self._filled = np.zeros(1 << (64 - self._shift), bool)
        self._filled[hashes >> self._shift] = True

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        return self._filled[(hashes >> self._shift).view(np.int64)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any half-open range ``[start, stop)``."""
    start_counts, stop_counts = (
        np.bincount(ends, minlength=size + 1) for ends in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:-1] > 0


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than `np.unique` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the stable `np.argsort` of non-negative integers.

    Packing each value and its index into one sort key is faster. If that drops low bits of the
    values, a second sort resolves the few ties and takes linear time on already sorted runs.
    """
    index_bits = len(values).bit_length()
    dropped_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    keys = values.astype(np.uint64) >> dropped_bits << index_bits | np.arange(
        len(values), dtype=np.uint64
    )
    keys.sort()
    order = keys.view(np.int64) & (1 << index_bits) - 1
    return order[np.argsort(values[order], kind="stable")] if dropped_bits else order


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's integer code and the first index of each distinct value."""
    order = stable_argsort(values)
    codes = np.empty(len(values), np.int64)
    is_first = run_start_mask(values[order])
    codes[order] = np.cumsum(is_first) - 1
    return codes, order[is_first]


def find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate values and, for each, the index of its first occurrence."""
    order = stable_argsort(values)
    duplicates = np.flatnonzero(~run_start_mask(values[order]))
    run_starts = np.maximum.accumulate(
        (duplicates - 1) * (np.diff(duplicates, prepend=-1) > 1)
    )
    return order[duplicates], order[run_starts]


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow array whose i-th list is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_ints(values: np.ndarray) -> bytes:
    """Serialize non-negative integers as byte planes, so that small values take little space."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").reshape(-1, 1).view(np.uint8).T[:width]
    if values.size < _MIN_COMPRESS_SIZE:
        return bytes([width, False]) + planes.tobytes()
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width, True]), *blocks, stream.flush()])


def unpack_ints(data: bytes) -> np.ndarray:
    """Deserialize the output of `pack_ints` into a ``uint64`` array."""
    width, is_compressed = data[:2]
    planes = np.frombuffer(
        zstandard.decompress(data[2:]) if is_compressed else data[2:], np.uint8
    )
    values = np.zeros((len(planes) // width, 8), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(width, -1)):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()
