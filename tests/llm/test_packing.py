import os
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm.jobs import default_tokenizer_file
from halfstar.llm.packing import assemble_sequences, pack_pieces
from halfstar.llm.packing_plan import best_fit_decreasing, fix_dominant_bins, plan_bins
from halfstar.llm.tokens import CachingEncoder, tokenize_into_pieces
from tests.llm.texts import EDGE_CASE_DOCUMENTS, generate_text

CAPACITY = 30
sizes = st.lists(st.integers(1, CAPACITY) | st.integers(7, 16), max_size=10)
thorough_settings = settings(deadline=None, database=None, max_examples=300)


def compute_min_bin_count(items):
    @cache
    def solve(remaining):
        """Return ``(bin count, last bin load)`` for ``remaining``, minimized in that order."""
        if not remaining:
            return 0, CAPACITY
        options = (
            (*solve(remaining[:i] + remaining[i + 1 :]), size)
            for i, size in enumerate(remaining)
        )
        return min(
            (n, load + s) if load + s <= CAPACITY else (n + 1, s)
            for n, load, s in options
        )

    return solve(tuple(sorted(items)))[0]


def get_remaining_capacities(patterns):
    return sorted(pattern.room for pattern in patterns for _ in range(pattern.copies))


@thorough_settings
@given(sizes)
def test_reduction_preserves_optimal_bin_count(items):
    fixed, remainder = fix_dominant_bins(Counter(items), CAPACITY)
    assert len(get_remaining_capacities(fixed)) + compute_min_bin_count(
        Counter(remainder).elements()
    ) == compute_min_bin_count(items)


def test_reduction_fixes_single_items_pairs_and_triples():
    fixed, remainder = fix_dominant_bins(
        {29: 10**9, 20: 3, 9: 5, 12: 2, 8: 2}, CAPACITY
    )
    actual = [
        (sorted(Counter(pattern.items).elements()), pattern.copies) for pattern in fixed
    ]
    assert actual[:2] == [([29], 10**9), ([9, 20], 3)]
    assert len(actual[2][0]) == 3 and not remainder


@thorough_settings
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    capacities = []
    for size in sorted(items, reverse=True):
        best_fit = min(
            (capacity for capacity in capacities if capacity >= size), default=CAPACITY
        )
        if best_fit < CAPACITY:
            capacities.remove(best_fit)
        capacities.append(best_fit - size)
    assert get_remaining_capacities(
        best_fit_decreasing(Counter(items), CAPACITY)
    ) == sorted(capacities)


@pytest.mark.parametrize("size", [0, None, CAPACITY + 1])
def test_rejects_invalid_item_sizes(size):
    with pytest.raises(ValueError):
        plan_bins({size: 1}, CAPACITY)


@cache
def encoders(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


TEXT_FRAGMENTS = [
    *"aJ.,!' \n\x0b1éàÉǅßİΣ̌ \x1c文",
    "'ll",
    "'S",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@thorough_settings
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_caching_encoder_matches_tokenizer_ids(name, texts):
    encoder, tokenizer = encoders(name)
    assert encoder.works_by_word == name.startswith("word")
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_sequences_contain_each_token_exactly_once(documents, either_size):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((seed, generate_text(seed, seed % 40)) for seed in range(300)),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(rows), default_tokenizer_file(), 64), 64
    )

    expected, (_, tokenizer) = Counter(), encoders("word_bpe_49k.json")
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 64)):
            piece_tokens = np.array(ids[start : start + 64], "<u4")
            expected[
                doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()
            ] += 1
    pieces = sorted(packed_df.collect(), key=lambda row: row.offset)
    assert Counter(row[:5] for row in pieces) == expected

    sequences = defaultdict(bytes)
    for row in pieces:
        assert (
            4 * row.offset == len(sequences[row.sequence_id]) <= 4 * (64 - row.length)
        )
        sequences[row.sequence_id] += row.ids
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.01 * sum(row.length for row in pieces) / 64
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_preserves_extra_columns_and_overwrites_existing_offset(table):
    schema = "doc_id bigint, piece int, length bigint, row string, number string, offset string"
    packed_df = pack_pieces(table([(1, 0, 3, "r", "n", "o")] * 2, schema), 6)
    assert sorted(packed_df.collect()) == [
        (1, 0, 3, "r", "n", 0, 0),
        (1, 0, 3, "r", "n", 0, 3),
    ]


def test_empty_table(documents):
    assert pack_pieces(
        tokenize_into_pieces(documents([]), default_tokenizer_file(), 64)
    ).isEmpty()
