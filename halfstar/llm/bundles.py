"""Corpus-wide counting of high-cardinality keys, with about one key per word of the corpus.

Texts are tokenized once and stored in fixed-size bundles. Each bundle computes partial counts of
its keys, the partial counts are summed by key, and the results are joined back to the bundles.

The partial counts are several times the size of the texts. Keys are therefore counted in a few
passes, and each pass's shuffle files are freed before the next one starts.

A task needs about 40 times the bundle size in memory, regardless of corpus size. A text larger than
a bundle is not split and needs the same multiple of its own size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import list_array, lengths_to_offsets, pack_ints, unpack_ints
from halfstar.llm.batches import iter_chunk_slices, limit_arrow_batch_size
from halfstar.llm.rows import with_row_ids
from halfstar.llm.tallies import (
    lookup_external_counts,
    to_partial_count_rows,
    partial_counts_schema,
)
from halfstar.llm.words import TokenizedTexts
from halfstar.scratch import discard, freeing_shuffles, materialize

BUNDLE_BYTES = 4 << 20
# Multiple passes aren't worth the overhead on a small corpus.
_BUNDLES_PER_PASS = 20


@dataclass(frozen=True)
class HashPass:
    """One of ``n_waves`` equal ranges of the hash space. The default covers all hashes."""

    number: int = 0
    n_waves: int = 1

    def select(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that belong to this pass."""
        return np.flatnonzero((hashes >> 32) * self.n_waves >> 32 == self.number)


@dataclass(frozen=True)
class Bundle:
    """A batch of tokenized texts (``words``), other columns (``docs``) and metadata (``notes``)."""

    number: int
    docs: pa.RecordBatch
    words: TokenizedTexts
    notes: pa.RecordBatch

    def places(self, name: str) -> np.ndarray:
        """Return the positions that `BundleTable.store` saved under ``name``."""
        return unpack_ints(self.notes[name][0].as_py()).cumsum(dtype=np.int64)

    def shared(self, name: str, slots: np.ndarray) -> np.ndarray:
        """For each slot of the count ``name``, return whether another bundle emitted its key."""
        return self._answered(name, slots) >= 0

    def elsewhere(self, name: str, slots: np.ndarray) -> np.ndarray:
        """For each slot of the count ``name``, return its key's total across all other bundles."""
        return np.maximum(self._answered(name, slots), 0)

    def _answered(self, name: str, slots: np.ndarray) -> np.ndarray:
        counts = np.full(slots.max(initial=0) + 1, -1)
        for result in self.notes[name].flatten().to_pylist():
            matched_slots = unpack_ints(result["gaps"]).cumsum(dtype=np.int64)
            n_in_range = np.searchsorted(matched_slots, len(counts))
            counts[matched_slots[:n_in_range]] = unpack_ints(result["counts"])[
                :n_in_range
            ]
        return counts[slots]


class BundleTable:
    """A DataFrame with a ``text`` column, stored as bundles whose ids are stable across retries."""

    def __init__(self, rows: DataFrame, bundle_bytes: int, lower_case: bool = False):
        def build_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = pc.ascii_lower(batch["text"]) if lower_case else batch["text"]
                for chunk in iter_chunk_slices(texts, bundle_bytes):
                    yield _serialize_bundle(
                        TokenizedTexts.of(texts[chunk]),
                        batch[chunk].drop_columns("text"),
                    )

        limit_arrow_batch_size(rows.sparkSession)
        doc_schema = rows.drop("text").schema.simpleString()
        schema = (
            f"docs array<{doc_schema}>, vocabulary string, ids binary, lengths binary"
        )
        self._table = with_row_ids(rows.mapInArrow(build_bundles, schema), "bundle")
        self._n_bundles, self._inputs = self._table.count(), [self._table]

    def visit(self, func: Callable[[Bundle], pa.RecordBatch], schema: str) -> DataFrame:
        """Apply ``func`` to each bundle and return the resulting rows as a DataFrame."""
        return self._table.mapInArrow(
            lambda batches: (
                func(_deserialize_bundle(row)) for row in _iter_single_rows(batches)
            ),
            schema,
        )

    def count_elsewhere(
        self,
        name: str,
        count_keys: Callable[[Bundle, HashPass], dict[str, np.ndarray]],
        max_waves: int,
        keys: Sequence[str] = ("key",),
        among: DataFrame | None = None,
    ) -> None:
        """Compute the counts that `Bundle.elsewhere` returns for ``name`` in later `visit` calls.

        ``count_keys`` returns a bundle's distinct 64-bit ``keys`` for one pass, each with its
        ``count`` and a bundle-assigned ``slot``. If ``among`` is given, only the keys it contains
        are counted.
        """
        spark = self._table.sparkSession
        n_passes = min(1 + self._n_bundles // _BUNDLES_PER_PASS, max_waves)
        external_count_dfs = []
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Size the shards so that each holds about as many keys as one bundle.
        n_shards = max(self._n_bundles // n_passes, shuffle_partitions)

        def count_bundle(hash_pass: HashPass, bundle: Bundle) -> pa.RecordBatch:
            return to_partial_count_rows(
                bundle.number, count_keys(bundle, hash_pass), keys, n_shards
            )

        with freeing_shuffles(spark):
            for pass_index in range(n_passes):
                partial_counts = self.visit(
                    partial(count_bundle, HashPass(pass_index, n_passes)),
                    partial_counts_schema(keys),
                )
                external_count_dfs.append(
                    lookup_external_counts(partial_counts, keys, n_shards, among)
                )

        by_bundle = reduce(DataFrame.union, external_count_dfs).groupBy("bundle")
        external_counts = by_bundle.agg(
            F.collect_list(F.struct("gaps", "counts")).alias(name)
        )
        self._table = self._table.join(external_counts, "bundle", "left")
        self._inputs += external_count_dfs

    def store(self, **position_funcs: Callable[[Bundle], np.ndarray]) -> None:
        """Materialize the bundles with their counts, so later `visit` calls skip the join.

        Each of ``position_funcs`` returns ascending positions within a bundle, which are then
        available from `Bundle.places` under the same name.
        """

        def add_positions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_single_rows(batches):
                for name, func in position_funcs.items():
                    row = row.append_column(
                        name,
                        [pack_ints(np.diff(func(_deserialize_bundle(row)), prepend=0))],
                    )
                yield row

        df = self._table
        if position_funcs:
            extra_ddl = "".join(f", {name} binary" for name in position_funcs)
            df = df.mapInArrow(
                add_positions, df.schema.toNullable().toDDL() + extra_ddl
            )
        with freeing_shuffles(df.sparkSession):
            self._table = materialize(df)
        discard(*self._inputs)
        self._inputs = [self._table]


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _serialize_bundle(
    words: TokenizedTexts, doc_columns: pa.RecordBatch
) -> pa.RecordBatch:
    docs = pa.StructArray.from_arrays(doc_columns.columns, doc_columns.column_names)
    vocabulary = list_array(
        [0, len(words.vocabulary)], words.vocabulary.cast(pa.string())
    )
    return pa.record_batch(
        {
            "docs": list_array([0, len(docs)], docs),
            "vocabulary": pc.binary_join(vocabulary, " "),
            "ids": [pack_ints(words.ids)],
            "lengths": [pack_ints(words.lengths)],
        }
    )


def _deserialize_bundle(row: pa.RecordBatch) -> Bundle:
    ids, lengths = (
        unpack_ints(row[name][0].as_py()).view(np.int64) for name in ("ids", "lengths")
    )
    words = TokenizedTexts(
        pc.split_pattern(row["vocabulary"], " ").flatten(),
        ids,
        lengths_to_offsets(lengths),
    )
    docs = pa.RecordBatch.from_struct_array(row["docs"].flatten())
    return Bundle(row["bundle"][0].as_py(), docs, words, notes=row)
