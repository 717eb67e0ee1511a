"""Test suffix arrays against a naive sort, and substring deduplication against a brute-force index of all windows."""

import random
import weakref
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from factorloom.llm.anchors import gather_spans
from factorloom.llm.chunks import Chunk, Chunks
from factorloom.llm.post import Post
from factorloom.llm.substring_dedup import ShardingConfig, remove_duplicate_substrings
from factorloom.llm.suffix_array import permuted_lcp, build_suffix_array
from tests.llm import brute_force
from tests.llm.made_up import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
)

SMALL_SHARDING_CONFIG = ShardingConfig(
    chunk_bytes=30_000, shard_bytes=2000, copies_per_place=3, max_fan_out=4
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=60),
    st.integers(1, 4),
    st.sampled_from([np.uint8, np.uint16, np.uint32]),
)
@example(list(random_text(600, 0).encode()), 2, np.uint8)
def test_suffix_array_and_lcp_match_naive_sort(symbols, n_repeats, dtype):
    text = bytes([*n_repeats * symbols, 0])
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    array = np.array(list(text), dtype)
    assert build_suffix_array(array).tolist() == expected
    expected_lcp = [
        0,
        *(
            len(commonprefix([text[a:], text[b:]]))
            for a, b in zip(expected, expected[1:])
        ),
    ]
    assert permuted_lcp(array, np.array(expected))[expected].tolist() == expected_lcp


def test_gathered_spans_hold_no_reference_to_source_chunk():
    data = np.arange(9, dtype=np.uint8)
    fragments = gather_spans(data, np.array([1, 2]), np.array([4, 3]))
    chunk_ref = weakref.ref(data)
    del data
    assert fragments.to_pylist() == [b"\1\2\3", b"\2"] and chunk_ref() is None


def assert_matches_brute_force(spark, rows, min_length, sharding):
    actual = remove_duplicate_substrings(
        make_documents_df(spark, [*rows, (None, "no id")]), min_length, sharding
    ).collect()
    expected = brute_force.without_repeats(rows, min_length)
    assert (
        sorted((*row[:2], list(map(tuple, row.spans)), row.kept) for row in actual)
        == expected
    )


@pytest.mark.parametrize("sharding", [ShardingConfig(), SMALL_SHARDING_CONFIG])
def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark, sharding):
    passage = random_text(60, 0)
    digits = "".join(map(str, range(100, 140)))
    texts = [
        *(
            f"{random_text(n, n)} {passage[n:]} {random_text(20, -n)}"
            for n in range(1, 40)
        ),
        *(replace_random_words(random_text(300, 1), 4, n) for n in range(20)),
        *(
            digits,
            f"-{digits[:49]}-",
            f"+{digits[:50]}+",
            digits[:50] + digits[60:110],
            digits[50:80],
            digits[80:],
        ),
        *(
            random_text(40_000, 2),
            random_text(40_000, 2)[999:],
            "a" * 9000,
            "é" * 30,
            "©" + "é" * 25,
        ),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *edge_case_rows(), (3, passage)], 50, sharding
    )


def test_long_text_is_searched_in_bounded_chunks(spark):
    text = random.Random(0).randbytes(10_000).hex()
    sharding = ShardingConfig(chunk_bytes=500)
    rows = [
        (50, text),
        (99, text[7:]),
        *((n, text[500 * n - n - 10 :][:50]) for n in range(1, 40)),
    ]
    assert_matches_brute_force(spark, rows, 50, sharding)

    stored_chunks = Chunks.of_documents(
        make_documents_df(spark, rows).selectExpr("doc_id", "binary(text) AS content"),
        500,
        49,
    )
    chunks = list(Chunk.all_of(stored_chunks.rows.toArrow()))
    assert max(len(chunk.data) for chunk in chunks) == 549
    assert sorted(chunk.number for chunk in chunks) == list(range(stored_chunks.count))


def test_messages_are_routed_to_destinations_with_bounded_row_count(spark):
    messages_by_sender = [
        pa.table({"address": range(27), "sender": 27 * [sender]})
        for sender in range(27)
    ]
    router = Post.between(messages_by_sender[0].schema, 27, max_fan_out=4)
    batches = pa.concat_tables(
        router.send(messages, sender)
        for sender, messages in enumerate(messages_by_sender)
    )
    delivered = router.deliver(spark.createDataFrame(batches)).toArrow()
    assert len(batches) == len(delivered) == 27 * 3
    for address in range(27):
        received = router.open(
            delivered.filter(delivered["address"].to_numpy() == address)
        ).sort_by("sender")
        assert received.to_pydict() == {
            "address": 27 * [address],
            "sender": list(range(27)),
        }


@pytest.mark.parametrize("length", [1, 9, 17])
def test_random_texts_with_short_repeats_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("aab", k=rng.randrange(150)))) for n in range(80)]
    assert_matches_brute_force(spark, rows, length, SMALL_SHARDING_CONFIG)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, random_text(50, 1)), (2, random_text(50, 2))]]
)
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert_matches_brute_force(spark, rows, 50, ShardingConfig())
