"""Signatures estimate the probability Jaccard, and classes equal those of comparing all pairs."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import near_dedup
from factorloom.llm.components import connected_components
from factorloom.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from factorloom.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
)

WORD_LISTS = st.lists(
    st.sampled_from(["a", "A", "b", "longer-than-eight", "longer-than-eighty"]),
    max_size=15,
)
SMALL_TILE_CONFIG = Similarity(tile_bytes=30_000)


@settings(deadline=None)
@given(WORD_LISTS.map(" ".join), WORD_LISTS.map("\n".join))
def test_the_exact_similarity_equals_its_definition(first, second):
    shingles = Shingles.of(pa.array([first, second]), 2)
    expected = brute_force.probability_jaccard(
        brute_force.shingles(first, 2), brute_force.shingles(second, 2)
    )
    assert probability_jaccard(shingles[0], shingles[1]) == pytest.approx(expected)
    ((bound, to_itself),) = similarity_upper_bounds(
        [shingles[0]], [shingles[1], shingles[0]]
    )
    assert to_itself == pytest.approx(1)
    assert (
        bound == pytest.approx(expected)
        if shingles.weights.max() == 1
        else bound > expected - 1e-12
    )


@pytest.mark.parametrize(
    "texts",
    [
        ("a a a a a a b c", "a b b b c d"),
        (random_text(3000, 1), random_text(200, 2)),
        ("a", "b"),
    ],
)
def test_slots_agree_as_often_as_the_weighted_similarity_says(texts):
    shingles = Shingles.of(pa.array(texts), 1)
    first, second = compute_signatures(shingles, 10_000)
    assert (first == second).mean() == pytest.approx(
        probability_jaccard(shingles[0], shingles[1]), abs=0.02
    )
    assert (
        compute_signatures(Shingles.of(pa.array(texts[1:]), 1), 10_000) == second
    ).all()


@pytest.mark.parametrize("batch_links", [2, 1000])
def test_components_of_a_long_chain_a_hub_and_random_links(spark, batch_links):
    draw = random.Random(0)
    chain = draw.sample(range(60), 60)
    links = [*zip(chain, chain[1:]), *((150, n) for n in range(100, 200))]
    links += [(draw.randrange(200, 400), draw.randrange(200, 400)) for _ in range(150)]
    expected = {
        node: root
        for node, root in brute_force.components(range(400), links).items()
        if node != root
    }
    assert sorted(
        connected_components(spark.createDataFrame(links), batch_links).collect()
    ) == sorted(expected.items())


@pytest.mark.parametrize("similarity", [Similarity(), SMALL_TILE_CONFIG])
def test_classes_equal_those_of_all_pairs(spark, similarity):
    chain = [random_text(200, 1)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 3, step))
    around_the_threshold = [
        replace_random_words(random_text(150, 2), 1 + n % 4, n) for n in range(60)
    ]
    exactly_at_it = [" ".join(map(str, range(n))) for n in (24, 20, 16)]
    texts = [
        *chain,
        *around_the_threshold,
        *exactly_at_it,
        *30 * [random_text(50, 3)],
        random_text(50, 3).upper(),
    ]
    rows = [
        *enumerate(
            [
                *texts,
                random_text(30_000, 4),
                replace_random_words(random_text(30_000, 4), 90, 0),
            ]
        ),
        *edge_case_rows(),
    ]
    found = find_near_duplicate_clusters(
        make_documents_df(spark, [*rows, (None, "no id")]), similarity
    ).collect()
    assert sorted(found) == sorted(
        (n, root, n == root)
        for n, root in brute_force.near_duplicate_clusters(rows).items()
    )


def test_a_large_group_and_a_common_passage_take_few_comparisons(spark, monkeypatch):
    near_copies = [replace_random_words(random_text(200, 5), 1, n) for n in range(400)]
    mostly_one_passage = [
        f"{random_text(140, 6)} {random_text(30, 100 + n)}" for n in range(400)
    ]
    n_rows = {}

    def count_input_of(step, *groups):
        def counting(rows, *rest):
            n_rows[step.__name__] = [
                group["count"] for group in rows.groupBy(*groups).count().collect()
            ]
            return step(rows, *rest)

        monkeypatch.setattr(near_dedup, step.__name__, counting)

    count_input_of(near_dedup._verified)
    count_input_of(near_dedup._merge_in_waves, "leader")
    docs = make_documents_df(spark, list(enumerate(near_copies + mostly_one_passage)))
    kept = drop_near_duplicates(docs, SMALL_TILE_CONFIG)
    assert kept.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in kept.collect()) == [0, *range(400, 800)]
    assert sum(n_rows["_verified"]) < 5 * 800
    assert max(n_rows["_merge_in_waves"], default=0) < 10


def test_tile_rows_grow_with_the_variants_of_a_template_not_with_their_square(
    spark, monkeypatch
):
    template = random_text(220, 7)
    n_rows = []
    lay_out = near_dedup._tiles

    def count_and_lay_out(*arguments):
        n_rows[-1] += lay_out(*arguments).count()
        return lay_out(*arguments)

    monkeypatch.setattr(near_dedup, "_tiles", count_and_lay_out)
    for n_variants in (400, 1600):
        n_rows.append(0)
        docs = make_documents_df(
            spark,
            [
                (number, replace_random_words(template, 3, number))
                for number in range(n_variants)
            ],
        )
        assert (
            find_near_duplicate_clusters(docs, Similarity(tile_bytes=2**18))
            .filter("kept")
            .count()
            == 1
        )
    assert 0 < n_rows[1] < 6 * n_rows[0]


def test_no_rows_give_no_classes(spark):
    assert find_near_duplicate_clusters(make_documents_df(spark, [])).isEmpty()
