"""Pack tokenized documents into as few training sequences as possible.

Spark computes a histogram of piece lengths, which has at most one row per token of sequence
capacity. `plan_bins` turns it into bin patterns for the whole corpus at once. Pieces are then
numbered in order of length, and each row number maps to one slot in one copy of a pattern.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.packing_plan import BinPattern, plan_bins
from halfstar.llm.rows import unique_column_name, with_row_ids
from halfstar.operators.ranking import with_row_number

SEQUENCE_TOKENS = 2048
_PLACEMENT_COLUMNS = (
    "length",
    "first",
    "last",
    "each",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, as produced
    by `halfstar.llm.tokens.tokenize_into_pieces`. Pieces of equal length are assigned to slots in
    id order, nulls first. Duplicate rows each get their own slot.
    """
    row_id_col = unique_column_name(pieces, "row")
    pieces_with_ids = with_row_ids(pieces.drop("sequence_id", "offset"), row_id_col)
    histogram = dict(pieces_with_ids.groupBy("length").count().collect())
    patterns = plan_bins(histogram, capacity)
    placements = [
        dict(zip(_PLACEMENT_COLUMNS, values))
        for values in _iter_placements(patterns, histogram)
    ]
    schema = pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
    plan = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(placements, schema))

    sort_cols = ["length", "doc_id", "piece", row_id_col]
    numbered = with_row_number(pieces_with_ids.select(*sort_cols), sort_cols, "number")
    assignments = (
        numbered.join(F.broadcast(plan), "length")
        .filter("number BETWEEN first AND last")
        .selectExpr(
            row_id_col,
            "first_sequence + (number - first) div each AS sequence_id",
            "first_offset + (number - first) % each * length AS offset",
        )
    )
    return pieces_with_ids.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def _iter_placements(
    patterns: Sequence[BinPattern], histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield a `_PLACEMENT_COLUMNS` tuple with the row number range for each pattern and length."""
    lengths = sorted(histogram)
    next_row_number = dict(
        zip(lengths, accumulate(map(histogram.get, lengths), initial=1))
    )
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, pieces_per_bin in pattern.items.items():
            first_row_number = next_row_number[length]
            next_row_number[length] += pieces_per_bin * pattern.copies
            yield length, first_row_number, next_row_number[
                length
            ] - 1, pieces_per_bin, sequence_id, offset
            offset += pieces_per_bin * length
        sequence_id += pattern.copies
