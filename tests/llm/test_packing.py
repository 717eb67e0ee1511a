"""Test that packed pieces concatenate to the tokenizer's token IDs and that cuts have minimal cost."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from factorloom.llm.packing import (
    DEFAULT_TOKENIZER,
    Packing,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from factorloom.llm.queries import packed_pieces
from factorloom.llm.tokenizing import WordTokenizer
from tests.llm.made_up import make_documents_df, edge_case_rows, random_text

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_JSON = (TOKENIZER_DIR / DEFAULT_TOKENIZER).read_text("utf-8")
WHOLE = Tokenizer.from_str(TOKENIZER_JSON)
BY_WORD = WordTokenizer(TOKENIZER_JSON)
TEXT_FRAGMENTS = [
    *"as .,!\n\r\t1é×÷ß%|ª'青  \u0085́🙂",
    "'ll",
    "  ",
    "<|endoftext|>",
    "the",
]
ROWS = [
    *((n, random_text(n * 7, n)) for n in range(40)),
    (40, random_text(20_000, 1)),
    (41, "x y " * 900),
    *edge_case_rows(),
]
SMALL_PACKING_CONFIG = Packing(capacity=128, shard_bytes=8000)


def ids_of(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    tokens = BY_WORD.encode(pa.array(texts))
    assert [
        tokens.ids[start:end].tolist() for start, end in pairwise(tokens.offsets)
    ] == list(map(ids_of, texts))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_cuts_minimize_cost(segments):
    penalties = dict(
        zip(
            accumulate(length for length, _ in segments),
            (penalty for _, penalty in segments),
        )
    )
    *inner_positions, end = penalties

    def compute_cost(cuts):
        return sum(
            8 - (b - a) + penalties[b] if b - a <= 8 else np.inf
            for a, b in pairwise(cuts)
        )

    candidates = (
        [0, *cuts, end]
        for n in range(len(segments))
        for cuts in combinations(inner_positions, n)
    )
    assert compute_cost(
        find_optimal_cuts(list(penalties), list(penalties.values()), 8)
    ) == min(map(compute_cost, candidates))


@pytest.fixture(scope="module")
def pieces(spark):
    packed_df = pack_documents(
        make_documents_df(spark, [*ROWS, (None, "no id")]), SMALL_PACKING_CONFIG
    )
    return sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def test_sequences_contain_every_token_once_and_in_order(pieces):
    expected = [
        token
        for _, text in sorted(ROWS, key=lambda row: row[0])
        for token in (*ids_of(text), 0)
    ]
    assert (
        np.frombuffer(b"".join(piece.token_ids for piece in pieces), "<u4").tolist()
        == expected
    )

    tokens_per_sequence = Counter()
    tokens_per_doc = Counter()
    for piece in pieces:
        assert (piece.offset, piece.start) == (
            tokens_per_sequence[piece.sequence_id],
            tokens_per_doc[piece.doc_id, piece["copy"]],
        )
        tokens_per_sequence[piece.sequence_id] += piece.length
        tokens_per_doc[piece.doc_id, piece["copy"]] += piece.length
    assert tokens_per_doc == {
        (piece.doc_id, piece["copy"]): piece.doc_tokens for piece in pieces
    }
    assert len(tokens_per_doc) == len(ROWS)
    assert max(tokens_per_sequence.values()) <= SMALL_PACKING_CONFIG.capacity


def test_sentences_within_capacity_are_not_split(spark):
    non_final_pieces = (
        pack_documents(make_documents_df(spark, ROWS[:41]))
        .filter("start + length < doc_tokens")
        .collect()
    )
    assert {
        WHOLE.decode(np.frombuffer(piece.token_ids, "<u4").tolist())[-1]
        for piece in non_final_pieces
    } == {"."}


def test_packing_is_independent_of_partitioning_and_sequences_are_padded(spark, pieces):
    repacked_df = pack_documents(
        make_documents_df(spark, ROWS[::-1], n_partitions=5), SMALL_PACKING_CONFIG
    )
    assert sorted(repacked_df.collect()) == sorted(pieces)
    token_ids_by_sequence = defaultdict(bytes)
    for piece in pieces:
        token_ids_by_sequence[piece.sequence_id] += piece.token_ids
    for sequence_id, n_tokens, token_ids in assemble_sequences(
        repacked_df, 128
    ).collect():
        assert token_ids == token_ids_by_sequence.pop(sequence_id).ljust(
            0 if n_tokens.bit_count() == 1 else 4 * 128, b"\0"
        )
    assert not token_ids_by_sequence


def test_shard_size_is_independent_of_shards_per_range(
    spark, pieces, monkeypatch, with_settings
):
    monkeypatch.setattr("factorloom.llm.packing.MAX_STRETCHES", 2)
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert sorted(
        pack_documents(make_documents_df(spark, ROWS), SMALL_PACKING_CONFIG).collect()
    ) == sorted(pieces)


def test_sample_corpus_is_fully_packed_with_little_padding(spark, tiny_dir):
    rows = (
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    token_ids_by_doc = {
        doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in rows
    }
    actual = packed_pieces(spark, tiny_dir).collect()
    assert all(
        zlib.crc32(token_ids_by_doc[p.doc_id][p.start : p.start + p.length])
        == p.ids_crc32
        for p in actual
    )
    n_sequences = len({p.sequence_id for p in actual})
    assert (
        sum(p.length for p in actual)
        == sum(map(len, token_ids_by_doc.values()))
        > 0.95 * 1024 * n_sequences
    )


def test_empty_input_returns_no_pieces_and_unsupported_tokenizer_raises(spark):
    assert pack_documents(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="byte-level BPE"):
        pack_documents(
            make_documents_df(spark, []),
            tokenizer_path=str(TOKENIZER_DIR / "word_bpe_49k.json"),
        )
