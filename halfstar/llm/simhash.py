"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Each of the 64 bits is a majority vote over a text's shingle hashes, so similar texts have a small
Hamming distance. Texts are read once and never shuffled. Documents with equal fingerprints share a
graph node, and `find_hamming_edges` finds the edges between nodes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import concat_ranges
from halfstar.llm.batches import apply_text_udf
from halfstar.llm.byte_index import MAX_LIST_LENGTH, find_hamming_edges
from halfstar.llm.components import label_components
from halfstar.llm.rows import (
    select_group_representatives,
    filter_to_representatives,
    row_key,
    with_row_ids,
)
from halfstar.llm.words import TokenizedTexts
from halfstar.operators.lookup import lookup
from halfstar.scratch import discard, materialize

# This seed makes shingle hashes match Spark's ``xxhash64``.
_HASH_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Near duplicates have a Hamming distance of at most ``max_distance``."""

    shingle_words: int = 5
    max_distance: int = 4

    def __post_init__(self):
        if self.shingle_words < 1:
            raise ValueError("a shingle has at least one word")

    def fingerprints(self, texts: pa.Array) -> pa.Int64Array:
        """Return the bitwise majority of each text's XXH64 shingle hashes, counting repeats.

        A shingle consists of ASCII-lowercased words joined by single spaces. A text with fewer than
        ``shingle_words`` words is a single shingle, and a text without words has fingerprint 0.
        """
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        widths = np.minimum(words.lengths, self.shingle_words)
        shingle_counts = np.where(widths > 0, words.lengths - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        shingles = chain.from_iterable(
            words.passages(starts, starts + np.repeat(widths, shingle_counts))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )

        # Per-text byte histograms take 8 passes, whereas counting individual bits would take 64.
        bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
        bit_counts = [
            np.bincount(bin_offsets + byte_values, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
            for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
        return pa.array(
            np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
        )


def mark_simhash_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    max_list_length: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``keep_id``, ``group_size`` and ``kept`` per document.

    A group is a connected component of near-duplicate pairs, and ``keep_id`` is its smallest id.
    Exactly one row per group is ``kept``, even if that id is duplicated or all ids are null. Null
    texts and texts without words have fingerprint 0 and are matched like any other. A tied vote
    leaves a bit unset. ``key`` is the `row_key`, and ``max_list_length`` affects only the plan.
    """
    fingerprint = apply_text_udf(config.fingerprints, "bigint").alias("fingerprint")
    fingerprints_df = with_row_ids(
        docs.select("doc_id", row_key().alias("key"), fingerprint)
    )
    nodes_df = materialize(fingerprints_df.select("fingerprint").distinct())
    edges_df = find_hamming_edges(nodes_df, config.max_distance, max_list_length)
    components_df = label_components(edges_df)

    labelled_df = lookup(
        fingerprints_df, components_df.toDF("fingerprint", "group"), "fingerprint"
    )
    grouped_df = materialize(
        labelled_df.withColumn("group", F.coalesce("group", "fingerprint"))
    )
    discard(fingerprints_df, nodes_df, edges_df, components_df)
    return select_group_representatives(grouped_df, "group").drop("group")


def drop_simhash_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the documents that `mark_simhash_duplicates` keeps, with all their columns."""
    return filter_to_representatives(docs, mark_simhash_duplicates(docs, config))
