"""Test per-source targets against iterative budget redistribution, and the sampling that meets them."""

from collections import Counter
from itertools import cycle
from math import floor, sqrt

import pytest
from xxhash import xxh64_intdigest

from factorloom.llm.mixing import MixtureConfig, mix_documents, plan_sampling
from tests.llm import brute_force
from tests.llm.made_up import make_documents_df, edge_case_rows, random_text

COLUMNS = ("doc_id", "text", "source")

# Sorted by code point. The first source is small enough to be capped, and "a" holds most of the rows.
DOCS_PER_SOURCE = {
    "": 3,
    "B": 60,
    "a": 900,
    "b": 150,
    "é": 200,
    "￿": 100,
    "🙂": 120,
    None: 200,
}
SOURCES = [source for source, n in DOCS_PER_SOURCE.items() for _ in range(n)]
ROWS = [
    *((n, random_text(5 + n % 23, n), source) for n, source in enumerate(SOURCES)),
    *((doc_id, text, "a") for doc_id, text in edge_case_rows(5000)),
    (None, "no id", "a"),
]
WORDS_PER_SOURCE = {
    source: sum(len(brute_force.split_words(t)) for _, t, s in ROWS if s == source)
    for source in DOCS_PER_SOURCE
}


def sample_word_count(source, rate, seed):
    """Return the number of words sampled from a source with the given seed, and its standard deviation."""
    sampled_words = variance = 0
    for doc_id, text, _ in (row for row in ROWS if row[2] == source):
        size = len(brute_force.split_words(text))
        hash_value = 42
        for hash_input in (seed,) if doc_id is None else (seed, doc_id):
            hash_value = xxh64_intdigest(
                hash_input.to_bytes(8, "little", signed=True), hash_value
            )
        sampled_words += size * (floor(rate) + (hash_value / 2**64 < rate % 1))
        variance += size**2 * (rate % 1) * (1 - rate % 1)
    return sampled_words, sqrt(variance)


@pytest.mark.parametrize(
    ("mixture", "weights"),
    [
        (MixtureConfig(), dict(zip(DOCS_PER_SOURCE, cycle([5, 2, 1])))),
        (
            MixtureConfig({"a": 0.5, "B": 9, None: 0.25}, budget=0.5),
            Counter({"a": 0.5, "B": 9, None: 0.25}),
        ),
        (MixtureConfig([1], budget=10), dict.fromkeys(DOCS_PER_SOURCE, 1)),
    ],
)
def test_each_source_is_sampled_close_to_its_capped_target(spark, mixture, weights):
    targets = brute_force.source_targets(WORDS_PER_SOURCE, weights, mixture.budget)
    sampled_words = Counter()
    sampling_plan = plan_sampling(
        make_documents_df(spark, ROWS, COLUMNS), mixture
    ).collect()
    assert len(sampling_plan) == len(ROWS)
    for row, size, source_size, target, rate, copies in sampling_plan:
        assert (size, source_size) == (
            len(brute_force.split_words(row.text)),
            WORDS_PER_SOURCE[row.source],
        )
        assert target == pytest.approx(targets[row.source])
        assert floor(rate) <= copies <= min(floor(rate) + 1, 3)
        sampled_words[row.source] += size * copies

    for source, target in targets.items():
        samples = [
            sample_word_count(source, target / WORDS_PER_SOURCE[source], seed)
            for seed in range(mixture.n_seeds)
        ]
        closest_count, stddev = min(samples, key=lambda sample: abs(sample[0] - target))
        assert sampled_words[source] == closest_count
        assert abs(closest_count - target) <= stddev


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    sampling_plan = plan_sampling(make_documents_df(spark, ROWS, COLUMNS)).collect()
    mixed_rows = mix_documents(
        make_documents_df(spark, ROWS[::-1], COLUMNS, n_partitions=7)
    ).collect()
    assert Counter(mixed_rows) == Counter(
        entry.row for entry in sampling_plan for _ in range(entry.copies)
    )


def test_long_text_is_counted_and_replicated_without_truncation(spark):
    rows = [(1, random_text(300_000, 1), "long"), (2, random_text(300_000, 2), "other")]
    mixed_df = mix_documents(
        make_documents_df(spark, rows, COLUMNS), MixtureConfig({"long": 1})
    )
    assert mixed_df.select(*COLUMNS).collect() == 2 * rows[:1]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input_samples_nothing(spark, rows):
    plan_df = plan_sampling(make_documents_df(spark, rows, COLUMNS))
    assert plan_df.select("size", "target", "copies").collect() == len(rows) * [
        (0, 0, 0)
    ]
