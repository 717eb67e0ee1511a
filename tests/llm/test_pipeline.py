"""Test that pipeline stages apply in sequence and that reports are correct on the sample corpus."""

import hashlib
import html
import re
import time
from collections import Counter
from functools import partial
from itertools import cycle
from threading import Timer

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from factorloom.llm import queries
from factorloom.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
)

COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def read_table_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def test_each_stage_consumes_previous_stage_output(spark):
    texts = [
        *(random_text(150, n) for n in range(30)),
        random_text(150, 0),
        f"Menu\n{random_text(150, 1)}",
        replace_random_words(random_text(150, 2), 1, 0),
    ]
    rows = [
        (n, text, None, [None, "a", "b"][n % 3])
        for n, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    docs_df = make_documents_df(spark, [*rows, rows[5]], tuple(COLUMN_TYPES))
    ids_by_stage = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        doc_level_df = docs_df.filter("start = 0") if name == "packing" else docs_df
        ids_by_stage[name] = sorted(row.doc_id for row in doc_level_df.collect())

    assert ids_by_stage["quality_rules"] == sorted([*range(33), 5])
    assert ids_by_stage["exact_dedup"] == list(range(2, 33))
    assert ids_by_stage["near_dedup"] == list(range(2, 32))
    assert set(ids_by_stage["source_mixing"]) < set(ids_by_stage["near_dedup"])
    assert len(ids_by_stage["source_mixing"]) > len(set(ids_by_stage["source_mixing"]))
    assert ids_by_stage["packing"] == ids_by_stage["source_mixing"]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 4, 5, 5, 5]),
        ("exact_dedup", [2, 3, 4, 5]),
        ("near_dedup", [1, 4, 5]),
        ("source_mixing", [None, 1, 2, 3, 4, 5, 5, 5]),
        ("packing", [1, 2, 3, 4, 5, 5, 5]),
    ],
)
def test_each_stage_handles_edge_cases_regardless_of_row_order(spark, name, ids):
    texts = [
        (None, random_text(30, 1)),
        (1, None),
        (2, ""),
        (3, " "),
        (4, random_text(100_000, 2)),
    ]
    rows = [
        *((*row, None, None) for row in texts),
        *((5, random_text(30, 3), lang, None) for lang in ("de", "en", "en")),
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    forward_result, reversed_result = (
        stage(
            spark, make_documents_df(spark, input_rows, tuple(COLUMN_TYPES), 1), ""
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert Counter(forward_result) == Counter(reversed_result)
    assert Counter(
        row.doc_id for row in forward_result if name != "packing" or row.start == 0
    ) == Counter(ids)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    pq.write_table(
        pa.schema(COLUMN_TYPES).empty_table(), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_sequences_are_unchanged_after_shuffle_output_loss(spark, tiny_dir):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    start = time.monotonic()
    baseline = sorted(corpus_pipeline.run(spark, tiny_dir).collect())
    drop_shuffle_outputs = partial(
        spark_env.mapOutputTracker().removeOutputsOnExecutor, spark_env.executorId()
    )
    failure_timers = [
        Timer(fraction * (time.monotonic() - start), drop_shuffle_outputs)
        for fraction in (0.2, 0.4, 0.6)
    ]
    for timer in failure_timers:
        timer.start()
    try:
        assert (
            baseline
            and sorted(corpus_pipeline.run(spark, tiny_dir).collect()) == baseline
        )
    finally:
        for timer in failure_timers:
            timer.cancel()


def test_exact_and_near_duplicates_on_sample_corpus(spark, tiny_dir):
    rows = sorted(read_table_rows(tiny_dir, "documents", "doc_id", "text"))
    count_by_text = Counter(text for _, text in rows)
    max_id_by_text = {text: doc_id for doc_id, text in rows}
    expected = [
        (
            n,
            max_id_by_text[text],
            count_by_text[text],
            n == max_id_by_text[text],
            brute_force.sha256(text),
        )
        for n, text in rows
    ]
    assert sorted(queries.exact_copies(spark, tiny_dir).collect()) == expected
    expected_clusters = [
        (n, root, n == root)
        for n, root in brute_force.near_duplicate_clusters(rows).items()
    ]
    assert sorted(queries.near_copies(spark, tiny_dir).collect()) == expected_clusters


def test_source_mix_on_sample_corpus(spark, small_dir):
    source_sizes, sampled_words = Counter(), Counter()
    for source, text in read_table_rows(small_dir, "documents", "source", "text"):
        source_sizes[source] += len(brute_force.split_words(text))
    targets = brute_force.source_targets(
        source_sizes, dict(zip(sorted(source_sizes), cycle([5, 2, 1])))
    )
    for row in queries.source_mix(spark, small_dir).collect():
        assert (row.source_size, row.target) == pytest.approx(
            (source_sizes[row.source], targets[row.source])
        )
        assert row.taken in [copies * row.size for copies in range(4)]
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, rel=0.1)


def test_duplicate_substrings_on_sample_corpus(spark, tiny_dir):
    deduplicated_rows = brute_force.without_repeats(
        read_table_rows(tiny_dir, "documents", "doc_id", "text"), 50
    )
    expected = [
        (
            n,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for n, size, spans, retained_bytes in deduplicated_rows
    ]
    assert sorted(queries.repeated_passages(spark, tiny_dir).collect()) == expected


def test_extracts_article_text_from_sample_pages(spark, small_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table_rows(small_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sorted(queries.page_texts(spark, small_dir).collect()) == sorted(expected)


@pytest.mark.parametrize(
    ("report", "is_right", "least"),
    [
        (queries.quality_verdicts, "kept = (quality = 1)", 0.95),
        (queries.perplexity_verdicts, "kept = (quality = 1)", 0.9),
        (queries.toxicity_scores, "IF(held_out, predicted = toxic, NULL)", 0.93),
    ],
)
def test_predictions_meet_minimum_accuracy_on_sample_labels(
    spark, small_dir, report, is_right, least
):
    predictions_df = materialize(report(spark, small_dir))
    assert predictions_df.count() == len(
        read_table_rows(small_dir, "documents", "doc_id")
    )
    labeled_df = predictions_df.join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id"
    )
    assert labeled_df.selectExpr(f"avg(int({is_right}))").first()[0] > least
