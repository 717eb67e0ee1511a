"""Tests for the toxicity classifier: finite-difference gradient checks and held-out evaluation."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from factorloom.llm.queries import toxicity_scores
from factorloom.llm.recurrent import Reading, init_weights
from factorloom.llm.spelling import extract_feature_hashes
from factorloom.llm.toxicity import SampleLimits, fit_toxicity, score_toxicity
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    WORDS,
    make_documents_df,
    edge_case_rows,
    random_text,
)

COLUMNS = ("doc_id", "text", "toxic")


def labelled(doc_id):
    """Build a synthetic labelled row. Every fourth text gets two fake insults (a stem plus a random suffix)."""
    rng = random.Random(doc_id)
    words = random_text(20 + doc_id % 130, doc_id).split(" ")
    for _ in range(0 if doc_id % 4 else 2):
        words.insert(
            rng.randrange(len(words)), rng.choice(["brub", "snarf"]) + rng.choice(WORDS)
        )
    return doc_id, " ".join(words), int(doc_id % 4 == 0)


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [*map(labelled, range(400)), labelled(0)]
    rows += [(900, None, 1), (901, "...", 1), (902, "brubbal", None), (None, "x", 0)]
    docs_df = make_documents_df(spark, rows, COLUMNS)
    return fit_toxicity(docs_df.drop("toxic"), docs_df.select("doc_id", "toxic"))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values + rng.normal(0, 0.2, values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    word_mask = np.arange(5)[:, None] < [5, 3]
    d_logits = np.array([1.0, -2.0])
    gradients, d_inputs = Reading.of(weights, inputs, word_mask, learn=True).gradients(
        d_logits
    )

    baseline = Reading.of(weights, inputs, word_mask).logits @ d_logits
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            difference = (
                Reading.of(weights, inputs, word_mask).logits @ d_logits - baseline
            )
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(difference / 1e-7, abs=1e-5)


def test_classifies_held_out_texts_accurately(spark, classifier):
    rows = list(map(labelled, range(2000, 2400)))
    scored_df = score_toxicity(make_documents_df(spark, rows, COLUMNS), classifier)
    predictions = dict(scored_df.select("doc_id", "predicted").collect())
    assert np.mean([predictions[doc_id] == toxic for doc_id, _, toxic in rows]) > 0.98


def test_high_recall_and_precision_on_sample_corpus(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out = (
        toxicity_scores(spark, large_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    toxic_scores, clean_scores = (
        held_out.score[held_out.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.85


def test_window_logits_match_reference_bigru(classifier):
    def embed_word(word):
        embedding_by_feature = dict(zip(classifier.features, classifier.embeddings.T))
        vectors = (
            embedding_by_feature[feature]
            for feature in extract_feature_hashes(pa.array([word]))
            if feature in embedding_by_feature
        )
        return sum(vectors, np.zeros(classifier.network.n_embedding))

    passage = 3 * f"{labelled(97)[1]} {labelled(96)[1]}".replace(".", "").split()
    texts = [passage[:n_words] for n_words in (1, 64, 0, 65, 112, 250)]
    expected_indices = []
    expected_logits = []
    for text_index, words in enumerate(texts):
        for start in sorted(
            {min(start, max(len(words) - 64, 0)) for start in range(0, len(words), 48)}
        ):
            expected_indices.append(text_index)
            window = list(map(embed_word, words[start : start + 64]))
            expected_logits.append(
                brute_force.bigru_logit(classifier.weights, window, 64)
            )
    text_indices, logits = classifier.window_logits(pa.array(map(" ".join, texts)))
    assert text_indices.tolist() == expected_indices and logits == pytest.approx(
        expected_logits, abs=1e-3
    )
    assert min(expected_logits) < 0 < max(expected_logits)


def test_scores_are_constant_when_embeddings_are_zeroed(classifier):
    texts = pa.array([labelled(96)[1], labelled(97)[1]])
    assert np.ptp(classifier.scores(texts)) > 0.9
    assert (
        np.ptp(replace(classifier, embeddings=0 * classifier.embeddings).scores(texts))
        < 1e-6
    )


def test_detects_unseen_spellings_anywhere_in_long_text(classifier):
    words = random_text(30_001, 7).split(" ")
    texts = [
        " ".join([*words[:pos], "Brubzzz, snarfxy!", *words[pos:]])
        for pos in (0, 47, 63, 15_000, len(words))
    ]
    clean_score, *toxic_scores = classifier.scores(pa.array([" ".join(words), *texts]))
    assert clean_score < 0.5 <= min(toxic_scores)


def test_scores_every_edge_case_row(spark, classifier):
    rows = [*edge_case_rows(0), (None, "no id")]
    scores = score_toxicity(make_documents_df(spark, rows), classifier).collect()
    assert len(scores) == len(rows)
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in scores)
    assert {row.score for row in scores if row.doc_id in (0, 1, 2)} == {0}
    assert classifier.scores(pa.array(EDGE_CASE_TEXTS[1:3])).tolist() == [0, 0]
    assert score_toxicity(make_documents_df(spark, []), classifier).isEmpty()


@pytest.mark.parametrize(
    ("n_rows", "bounds"), [(0, SampleLimits()), (40, SampleLimits(max_toxic=0))]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, n_rows, bounds):
    docs_df = make_documents_df(spark, list(map(labelled, range(n_rows))), COLUMNS)
    assert (
        fit_toxicity(docs_df, docs_df, bounds).scores(pa.array(["brubbal snarfbam"]))[0]
        < 0.01
    )
