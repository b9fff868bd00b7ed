"""Helpers for running vectorized code over a DataFrame in bounded-size Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    lengths_to_offsets,
    pack_ints,
    run_start_mask,
    unpack_ints,
)

# Processing a chunk uses tens of times its size in memory.
CHUNK_BYTES = 1 << 20
_NUM_SLICES = 64
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few chunks, unless the session already sets a limit.

    With the 64 MB default, several copies of a batch are held off-heap. This setting doesn't affect
    results and is the only one that the library doesn't restore.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(4 * CHUNK_BYTES))


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_chunk_slices(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes``. A text that crosses the limit is included in full."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(run_start_mask(starts // chunk_bytes)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(texts)]))


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to chunks of ``text`` as an Arrow UDF. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)("text")


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input that is sorted by ``keys`` so that no group is split across batches."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        last_group_start = int(
            np.flatnonzero(run_start_mask(*(table[key].to_numpy() for key in keys)))[-1]
        )
        if last_group_start:
            yield table[:last_group_start].combine_chunks()
        pending = table[last_group_start:]
    if pending:
        yield pending.combine_chunks()


def aggregate_text_counts(
    df: DataFrame,
    update_counts: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Build a count array of fixed ``shape`` by calling ``update_counts`` on every chunk of ``df``.

    Each task fills its own array. These partial counts are summed by slice on the executors, so the
    driver collects only one copy.
    """

    def serialize_slices(
        slices: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for slice_id, counts in slices:
            yield pa.record_batch({"slice": [slice_id], "counts": [pack_ints(counts)]})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                update_counts(counts, batch[chunk])
        slices = enumerate(np.array_split(counts.ravel(), _NUM_SLICES))
        yield from serialize_slices(
            (slice_id, part) for slice_id, part in slices if part.any()
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        sums = {}
        for batch in batches:
            for slice_id, counts in zip(*batch.to_pydict().values()):
                sums[slice_id] = sums.get(slice_id, 0) + unpack_ints(counts)
        yield from serialize_slices(sums.items())

    limit_arrow_batch_size(df.sparkSession)
    schema = "slice bigint, counts binary"
    merged_df = (
        df.mapInArrow(count_partition, schema)
        .repartition("slice")
        .mapInArrow(merge_counts, schema)
    )
    total_counts = np.zeros(shape, np.int64)
    slices = np.array_split(total_counts.ravel(), _NUM_SLICES)
    for slice_id, counts in merged_df.collect():
        slices[slice_id][:] = unpack_ints(counts)
    return total_counts
