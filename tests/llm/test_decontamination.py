"""Check hits, spans and cleaned text against a brute-force n-gram scan, using synthetic benchmark items."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from factorloom.llm import decontamination, queries
from factorloom.llm.decontamination import (
    BenchmarkIndex,
    decontaminate,
    find_contamination,
)
from factorloom.operators import skew
from tests.comparing import assert_same_table
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
)

QUESTION = random_text(40, 1)
TEMPLATE = "Choose the one best answer to each of the questions below"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (9, random_text(12, 2)),
    (10, f"{TEMPLATE}: {random_text(15, 3)}"),
    *2 * [(11, f"{TEMPLATE}: {random_text(15, 4)}")],
    (12, "École 42, naïve?"),
    (13, "青石"),
    (None, "go on go"),
    *enumerate([None, "", "?!"], 14),
]
TEXTS = [
    f"{random_text(30, 5)} {QUESTION} {random_text(30, 6)} {QUESTION}",
    QUESTION.replace("a", "A").replace(" ", " -\n"),
    QUESTION.upper(),
    replace_random_words(QUESTION, 2, 0),
    " ".join(QUESTION.split()[:9]),
    " ".join(QUESTION.split()[-10:]),
    f"({TEMPLATE.upper()}) {random_text(12, 2)}",
    "école 42 naïve; ÉCOLE_42 NAïVE",
    *(f"{random_text(n, n)} {QUESTION}" for n in range(240, 260, 3)),
    f"{random_text(100_000, 7)} {QUESTION}",
    random_text(200, 8),
]
ROWS = [
    *enumerate(TEXTS),
    *edge_case_rows(),
    (0, TEMPLATE),
    (None, QUESTION),
    (1, TEXTS[1]),
]


def build_index(spark, items, n_words=10):
    return BenchmarkIndex.of(
        make_documents_df(spark, items, ("item_id", "text")), n_words
    )


def assert_matches_reference(spark, rows, items, index, n_words=10):
    result_rows = find_contamination(make_documents_df(spark, rows), index).collect()
    assert all(
        first.stop < second.start
        for row in result_rows
        for first, second in zip(row.spans, row.spans[1:])
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            [position for span in row.spans for position in range(*span)],
            row.item_ids,
            row.n_hit,
        )
        for row in result_rows
    ]
    expected = [
        (doc_id, *brute_force.contamination(text, items, n_words)[:3])
        for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(
        ((*entry, len(entry[2])) for entry in expected), key=str
    )


@pytest.mark.parametrize("n_words", [10, 2])
def test_finds_all_benchmark_ngram_occurrences(spark, n_words):
    assert_matches_reference(
        spark,
        ROWS,
        BENCHMARK_ITEMS,
        build_index(spark, BENCHMARK_ITEMS, n_words),
        n_words,
    )


def test_matches_reference_when_index_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEY_BYTES", 0)
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 3)
    index = build_index(spark, BENCHMARK_ITEMS)
    assert not index.hashes.is_broadcast
    assert_matches_reference(spark, ROWS, BENCHMARK_ITEMS, index)


def test_ignores_hash_collisions(spark):
    full_index = build_index(spark, BENCHMARK_ITEMS)
    subset_index = build_index(spark, BENCHMARK_ITEMS[2:])
    assert_matches_reference(
        spark,
        ROWS[:8],
        BENCHMARK_ITEMS[2:],
        BenchmarkIndex(subset_index.grams, full_index.hashes, full_index.lengths),
    )


def test_empty_tables(spark):
    assert_matches_reference(
        spark, [], BENCHMARK_ITEMS, build_index(spark, BENCHMARK_ITEMS)
    )
    assert_matches_reference(
        spark, list(enumerate(EDGE_CASE_TEXTS)), [], build_index(spark, [])
    )


def test_removes_only_contaminated_spans_or_documents(spark):
    docs_df = make_documents_df(spark, ROWS).withColumns(
        {"spans": F.lit(1), "n_chars": F.length("text")}
    )
    index = build_index(spark, BENCHMARK_ITEMS)
    cleaned_rows = [
        (doc_id, brute_force.contamination(text, BENCHMARK_ITEMS, 10)[3])
        for doc_id, text in ROWS
    ]
    uncontaminated_rows = [
        row for row, cleaned_row in zip(ROWS, cleaned_rows) if row == cleaned_row
    ]
    for mode, expected in (("spans", cleaned_rows), ("documents", uncontaminated_rows)):
        cleaned_df = decontaminate(docs_df, index, mode)
        assert (
            cleaned_df.dtypes == docs_df.dtypes
            and cleaned_df.filter("n_chars != length(text)").isEmpty()
        )
        assert Counter(row[:2] for row in cleaned_df.collect()) == Counter(expected)
    assert (6, "(.") in cleaned_rows and 0 < len(uncontaminated_rows) < len(ROWS)


def test_benchmark_overlap_matches_reference_sql(spark, tiny_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{tiny_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(queries.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert set(expected["contaminated"].to_pylist()) == {True, False}
    assert_same_table(queries.benchmark_overlap(spark, tiny_dir).toArrow(), expected)
