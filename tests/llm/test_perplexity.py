"""Test the sharded language model against a dict-based one, and thresholds against exact quantiles."""

import math
import random

import numpy as np
import pytest
import xxhash

from factorloom.llm.kneser_ney import Counts
from factorloom.llm.language_model import (
    FIRST_WORD,
    START,
    pack_by_shard,
    train_language_model,
)
from factorloom.llm.perplexity import (
    score_cross_fitted_perplexity,
    flag_by_perplexity,
    score_perplexity,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
)

RARE_WORDS = " ".join(random.Random(0).choices([f"rare{n}" for n in range(300)], k=700))
REFERENCE_TEXTS = [
    *(replace_random_words(random_text(80, n), 2, n) for n in range(60)),
    RARE_WORDS,
    10 * "one after another ",
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(spark, list(enumerate(REFERENCE_TEXTS)))
    )


def test_probabilities_sum_to_one_with_estimated_discounts(model):
    brute_force_model = brute_force.KneserNey(REFERENCE_TEXTS)
    for context in [("bal", "bam"), ("<.>", "<.>"), ("<?>", "bal"), ("go", "bal")]:
        assert sum(
            brute_force_model.probability(context, word)
            for word in (*brute_force_model.known, "<?>", "<!>")
        ) == pytest.approx(1)
    assert model.unigrams.sum() - model.unigrams[START] == pytest.approx(1)
    for order in (2, 3):
        assert model.discounts[order].tolist() == pytest.approx(
            brute_force_model.discounts[order]
        )
        assert brute_force_model.discounts[order][1] != 0.5


@pytest.mark.parametrize("settings", [{}, {"task_words": 300, "n_passes": 1}])
def test_perplexities_match_brute_force(spark, model, settings):
    rows = [
        *enumerate(
            [
                REFERENCE_TEXTS[0],
                "never seen words",
                *(random_text(n, -n) for n in (1, 2, 50, 20_000)),
            ]
        ),
        *edge_case_rows(),
    ]
    brute_force_model = brute_force.KneserNey(REFERENCE_TEXTS)
    expected = {
        doc_id: perplexity
        for doc_id, text in rows
        if (perplexity := brute_force_model.perplexity(text))
    }
    scores_df = score_perplexity(
        make_documents_df(spark, [*rows, (None, "no id")]), model, **settings
    )
    assert dict(scores_df.select("doc_id", "perplexity").collect()) == pytest.approx(
        expected, rel=1e-6
    )


def test_cross_fitting_scores_each_text_out_of_fold(spark):
    def get_fold(text):
        return xxhash.xxh64_intdigest((text or "").encode(), seed=42) % 2

    rows = list(
        enumerate(
            [
                *REFERENCE_TEXTS,
                REFERENCE_TEXTS[0],
                *(
                    replace_random_words(random_text(80, -n), 2, -n)
                    for n in range(100, 160)
                ),
            ]
        )
    )
    out_of_fold_models = [
        brute_force.KneserNey(
            [text for text in REFERENCE_TEXTS if get_fold(text) != fold]
        )
        for fold in (0, 1)
    ]
    expected = {
        doc_id: perplexity
        for doc_id, text in rows
        if (perplexity := out_of_fold_models[get_fold(text)].perplexity(text))
    }
    scores_df = score_cross_fitted_perplexity(
        make_documents_df(spark, rows),
        make_documents_df(spark, rows[: len(REFERENCE_TEXTS)]),
        n_passes=1,
    )
    actual = dict(scores_df.select("doc_id", "perplexity").collect())
    assert actual == pytest.approx(expected, rel=1e-6)
    reference_median, unseen_median = (
        np.median([actual[doc_id] for doc_id, _ in subset])
        for subset in (rows[:60], rows[-60:])
    )
    assert reference_median == pytest.approx(unseen_median, rel=0.1)


def test_frequent_word_bigrams_are_distributed_across_shards_without_duplicates(model):
    bigram_table = model.counts.filter(model.counts["order"] == 2).toArrow()
    shards = [
        Counts.unpack(bigram_table[n : n + 1]).grams for n in range(len(bigram_table))
    ]
    next_words_by_shard = [
        grams[2, grams[1] == FIRST_WORD].tolist() for grams in shards
    ]
    all_next_words = [word for next_words in next_words_by_shard for word in next_words]
    assert (
        len(set(all_next_words))
        == len(all_next_words)
        > 2 * max(map(len, next_words_by_shard))
    )


def test_quantile_threshold_is_computed_per_language(spark, model):
    noise_by_lang = {"en": 0, "xx": 25, None: 10}
    rows = [
        (100 * k + n, replace_random_words(random_text(40, n), noise, n), lang)
        for k, (lang, noise) in enumerate(noise_by_lang.items())
        for n in range(19)
    ]
    # Synthetic edge cases: gibberish, null and empty texts, and a language whose scores all tie.
    rows += [(900, "zq$ xk# vv%", "en"), (901, None, "en"), (902, "", "none")]
    rows += [(910 + n, "bal bam", "tie") for n in range(5)]
    docs_df = make_documents_df(spark, rows, ("doc_id", "text", "lang"))
    results = flag_by_perplexity(docs_df, score_perplexity(docs_df, model)).collect()

    assert len(results) == len(rows)
    for row in results:
        lang_scores = sorted(
            other.perplexity
            for other in results
            if other.lang == row.lang and other.perplexity
        )
        assert row.threshold == (
            lang_scores[math.ceil(9 * len(lang_scores) / 10) - 1]
            if lang_scores
            else None
        )
        assert row.kept == (
            row.perplexity is not None and row.perplexity <= row.threshold
        )
    assert {row.doc_id for row in results if row.doc_id >= 900 and not row.kept} == {
        900,
        901,
        902,
    }


def test_large_vocabulary_retains_every_repeated_word(spark):
    words = [f"w{n}" for n in range(2**17 + 1000)]
    training_texts = [
        *REFERENCE_TEXTS,
        *(2 * [" ".join(words[n : n + 500]) for n in range(0, len(words), 500)]),
    ]
    rows = list(
        enumerate(
            [
                "w7 w8 w9",
                "w9 bal w7",
                "never seen words",
                REFERENCE_TEXTS[0],
                training_texts[-1],
            ]
        )
    )
    model = train_language_model(
        make_documents_df(spark, list(enumerate(training_texts)))
    )
    brute_force_model = brute_force.KneserNey(training_texts)
    actual = dict(
        score_perplexity(make_documents_df(spark, rows), model, n_passes=1)
        .select("doc_id", "perplexity")
        .collect()
    )
    assert actual == pytest.approx(
        {doc_id: brute_force_model.perplexity(text) for doc_id, text in rows}, rel=1e-6
    )
    assert actual[0] < actual[2]


@pytest.mark.parametrize("broadcast_words", [0, 30])
def test_joined_vocabulary_scores_match_broadcast_vocabulary(spark, broadcast_words):
    rows = [
        *enumerate([*REFERENCE_TEXTS, "never seen words", random_text(2000, -1)]),
        *edge_case_rows(),
    ]
    brute_force_model = brute_force.KneserNey(REFERENCE_TEXTS)
    expected = {
        doc_id: perplexity
        for doc_id, text in rows
        if (perplexity := brute_force_model.perplexity(text))
    }
    model = train_language_model(
        make_documents_df(spark, list(enumerate(REFERENCE_TEXTS))), broadcast_words
    )
    scores_df = score_perplexity(make_documents_df(spark, rows), model, n_passes=1)
    assert dict(scores_df.select("doc_id", "perplexity").collect()) == pytest.approx(
        expected, rel=1e-6
    )
    assert len(model.vocabulary.hashes) <= broadcast_words


@pytest.mark.parametrize("step", [2**21, 2**40, 2**60])
def test_large_word_ids_do_not_collide(step):
    train_ngrams, query_ngrams = np.random.default_rng(0).integers(0, 8, (2, 3, 200))
    lower_order_probs = np.full(200, 1 / 8)
    discounts = np.array([0, 0.5, 1, 1.5])
    small_id_counts = Counts.of(train_ngrams)
    large_id_counts = Counts.unpack(
        pack_by_shard(np.zeros(200, int), train_ngrams * step, np.ones(200, int))
    )
    assert (large_id_counts.grams.tolist(), large_id_counts.counts.tolist()) == (
        (small_id_counts.grams * step).tolist(),
        small_id_counts.counts.tolist(),
    )
    expected = small_id_counts.interpolate(query_ngrams, lower_order_probs, discounts)
    assert large_id_counts.interpolate(
        query_ngrams * step, lower_order_probs, discounts
    ) == pytest.approx(expected)


def test_empty_training_set_gives_uniform_model_and_empty_input_returns_no_rows(spark):
    uniform_model = train_language_model(make_documents_df(spark, []))
    assert score_perplexity(
        make_documents_df(spark, [(1, "a b")]), uniform_model
    ).first().perplexity == pytest.approx(2)
    empty_df = make_documents_df(spark, [], ("doc_id", "text", "lang"))
    assert flag_by_perplexity(
        empty_df, score_perplexity(empty_df, uniform_model)
    ).isEmpty()
