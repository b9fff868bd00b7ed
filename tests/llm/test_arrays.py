import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import batches
from halfstar.llm.arrays import (
    factorize,
    mix64,
    pack_ints,
    find_duplicates,
    stable_argsort,
    hash_spans,
    unpack_ints,
)
from halfstar.llm.words import TokenizedTexts
from tests.llm.texts import split_words

default_settings = settings(deadline=None, database=None)
# Integers across the uint64 range that are often equal or differ only in their low-order bits.
clustered_integer_lists = st.lists(
    st.builds(
        int.__add__, st.sampled_from([0, 2**40, 2**63, 2**64 - 4]), st.integers(0, 3)
    )
)


@default_settings
@given(st.lists(st.integers(0, 2**64 - 1)), st.sampled_from([1, 600]))
def test_pack_ints_round_trips(values, n_copies):
    assert (
        unpack_ints(pack_ints(np.array(values * n_copies, np.uint64))).tolist()
        == values * n_copies
    )


@default_settings
@given(clustered_integer_lists)
def test_argsort_is_stable_and_compares_all_64_bits(values):
    expected = sorted(range(len(values)), key=values.__getitem__)
    assert stable_argsort(np.array(values, np.uint64)).tolist() == expected


@default_settings
@given(clustered_integer_lists)
def test_duplicates_map_to_first_occurrence(values):
    expected = [values.index(value) for value in values]
    codes, first_indices = factorize(np.array(values, np.uint64))
    assert first_indices[codes].tolist() == expected
    duplicates = dict(zip(*find_duplicates(np.array(values, np.uint64))))
    assert duplicates == {
        i: first_index for i, first_index in enumerate(expected) if first_index < i
    }


@default_settings
@given(st.lists(st.none() | st.text("ab é\t\n\x0b\x0c\r\x1c\x85 ")))
def test_tokenizer_splits_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts.of(pa.array(["left out", *texts], pa.string())[1:])
    tokens = tokenized.vocabulary.take(tokenized.ids).to_pylist()
    actual = [
        tokens[start:stop]
        for start, stop in zip(tokenized.offsets, tokenized.offsets[1:])
    ]
    assert actual == [split_words(text) for text in texts]


@default_settings
@given(st.lists(st.integers(0, 2), min_size=1, max_size=25))
def test_span_hashes_are_equal_iff_contents_are_equal(symbols):
    spans = [(start, stop) for stop in range(len(symbols) + 1) for start in range(stop)]
    hashes = hash_spans(mix64(np.array(symbols)), *np.array(spans).T).tolist()
    contents = [tuple(symbols[start:stop]) for start, stop in spans]
    assert len(set(hashes)) == len(set(contents)) == len(set(zip(hashes, contents)))


def test_chunk_slices_are_bounded_and_cover_all_texts():
    texts = pa.array(["123456", None, "123456", "1" * 50, "", "12"])
    assert list(batches.iter_chunk_slices(texts, 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_groups_are_not_split_across_batches():
    input_batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3], [4])
    ]
    aligned_keys = [
        batch["key"].to_pylist()
        for batch in batches.align_batches_to_groups(input_batches, ["key"])
    ]
    assert aligned_keys == [[1, 1], [2, 2, 2, 2], [3], [4]]


def test_arrow_batch_size_is_limited(spark):
    batches.limit_arrow_batch_size(spark)
    texts_df = spark.range(0, 4000, 1, 1).selectExpr("repeat(string(id), 2500) AS text")
    sizes_df = texts_df.mapInArrow(
        lambda batch_iter: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batch_iter
        ),
        "size bigint",
    )
    assert max(row.size for row in sizes_df.collect()) < 5 * batches.CHUNK_BYTES
