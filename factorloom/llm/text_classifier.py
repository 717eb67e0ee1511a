"""A text classifier that reads overlapping windows of words, each word by its identity and its characters.

A text is as positive as its most positive window, so a short passage counts wherever it stands in a long text.
Training follows suit: labels belong to texts, and each text learns through its currently highest window.

An untrained network would pick those windows at random and learn them by heart. So the embeddings are first warmed
up without the recurrence, attending over whole texts, which lets every word compete for its text's label.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from factorloom.llm.arrays import find_run_starts
from factorloom.llm.recurrent import Adam, Reading, Weights, init_weights, sigmoid
from factorloom.llm.spelling import Spelling, extract_feature_hashes

_WINDOWS_PER_INFERENCE_BATCH = 512

# Warmed-up scores are log odds. Times this they lie in the range in which the gates respond.
_INPUT_SCALE = 0.25

# AdaGrad starts from this sum of squared gradients, so that a feature of a single text takes only small steps.
_INITIAL_ACCUMULATOR = 0.2


@dataclass(frozen=True)
class WarmUpConfig:
    """The passes and step size of the warm-up, and its penalties on a feature's size and on its square.

    ``l1`` is due once for every positive text. It is phased in, because a word gets little gradient until it has
    some score. ``noise`` is the odds of a positive label that no word accounts for. Each pass hides a share
    ``dropout`` of the words, so that one telling word cannot stand in for all in its text.
    """

    n_passes: int = 100
    rate: float = 0.7
    l1: float = 0.0003
    l2: float = 0.02
    noise: float = 0.01
    dropout: float = 0.3


@dataclass(frozen=True)
class NetworkConfig:
    """The shape of the classifier and the length of its training. Windows start every ``stride`` words.

    Each of the ``n_passes`` over the sample takes ``n_batches`` steps. At most ``max_features`` get an embedding.
    """

    window: int = 64
    stride: int = 48
    n_embedding: int = 8
    n_hidden: int = 12
    max_features: int = 2**16
    warm_up: WarmUpConfig = WarmUpConfig()
    n_passes: int = 4
    n_batches: int = 40
    learning_rate: float = 0.02
    embedding_rate: float = 0.02
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "stride must be positive and at most the window, so that no word is skipped"
            )


@dataclass(frozen=True)
class TextClassifier:
    """A fitted network. A word enters as the sum of the learned ``embeddings`` of its known ``features``."""

    network: NetworkConfig
    weights: Weights
    features: np.ndarray
    embeddings: np.ndarray

    @classmethod
    def fit(
        cls,
        positives: pa.Array,
        negatives: pa.Array,
        network: NetworkConfig = NetworkConfig(),
    ) -> "TextClassifier":
        """Train on texts without nulls. Those without words are ignored, and a class without any is never predicted."""
        random = np.random.default_rng(network.seed)
        texts = pa.concat_arrays([positives, negatives])
        features = np.unique(extract_feature_hashes(positives))
        spelling = Spelling.of(texts, features)
        labels = (np.arange(len(positives) + len(negatives)) < len(positives))[
            np.diff(spelling.offsets) > 0
        ]
        weights = init_weights(network.n_embedding, network.n_hidden, random)
        if labels.all() or not labels.any():
            weights["output"][:], weights["bias"][:] = 0, 10 if labels.any() else -10
            return cls(
                network,
                weights,
                np.zeros(0, np.uint64),
                np.zeros((network.n_embedding, 0)),
            )

        scores = _pretrain_feature_scores(
            spelling, len(features), labels, network.warm_up, random
        )
        kept = np.argsort(-np.abs(scores), kind="stable")[
            : min(np.count_nonzero(scores), network.max_features)
        ]
        direction = (
            _INPUT_SCALE
            * random.choice([-1, 1], network.n_embedding)
            / np.sqrt(network.n_embedding)
        )
        model = cls(network, weights, features[kept], np.outer(direction, scores[kept]))
        model._train(spelling.with_only(kept, len(features)), labels, random)
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For texts without nulls, how likely each is positive. A text without words scores 0."""
        highest = np.full(len(texts), -np.inf)
        np.maximum.at(highest, *self.window_logits(texts))
        return sigmoid(highest)

    def window_logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For all windows in order, the number of their text and the log odds that they are positive."""
        spelling = Spelling.of(texts, self.features)
        windows, owners = spelling.windows(self.network.window, self.network.stride)
        return owners, self._logits(spelling, windows)

    def _vectors(self, spelling: Spelling) -> np.ndarray:
        """The input for each distinct word, and a last row of zeros for padding."""
        vectors = np.zeros((spelling.n_distinct + 1, len(self.embeddings)), np.float32)
        for column, values in zip(vectors.T, self.embeddings):
            column[:-1] = spelling.sum_per_word(values)
        return vectors

    def _logits(self, spelling: Spelling, windows: np.ndarray) -> np.ndarray:
        vectors = self._vectors(spelling)
        logits = np.empty(windows.shape[1])
        for start in range(0, len(logits), _WINDOWS_PER_INFERENCE_BATCH):
            some = windows[:, start : start + _WINDOWS_PER_INFERENCE_BATCH]
            reading = Reading.of(self.weights, vectors.take(some, axis=0), some >= 0)
            logits[start : start + _WINDOWS_PER_INFERENCE_BATCH] = reading.logits
        return logits

    def _train(
        self, spelling: Spelling, labels: np.ndarray, random: np.random.Generator
    ) -> None:
        """In every pass, read all windows, and then learn from each text's highest one."""
        network, adam = self.network, Adam(self.weights)
        windows, owners = spelling.windows(network.window, network.stride)
        paces = iter(
            np.linspace(1, 0, network.n_passes * network.n_batches, endpoint=False)
        )
        for _ in range(network.n_passes):
            highest = windows[
                :,
                np.lexsort([-self._logits(spelling, windows), owners])[
                    find_run_starts(owners)
                ],
            ]
            # Any part of a negative text is negative. Cutting some short teaches the network short texts.
            lengths = np.where(
                labels,
                network.window,
                random.exponential(2 * network.window, len(labels)),
            )
            highest[np.arange(network.window)[:, None] > lengths] = -1
            order = np.resize(
                random.permutation(len(labels)),
                max(len(labels), 16 * network.n_batches),
            )
            for texts, pace in zip(np.array_split(order, network.n_batches), paces):
                self._learn(
                    *spelling.narrowed(highest[:, texts]), labels[texts], adam, pace
                )

    def _learn(
        self,
        spelling: Spelling,
        windows: np.ndarray,
        labels: np.ndarray,
        adam: Adam,
        pace: float,
    ) -> None:
        """One step down the log loss of some windows, in the network's weights and in the embeddings."""
        is_word = windows >= 0
        reading = Reading.of(
            self.weights,
            self._vectors(spelling).take(windows, axis=0),
            is_word,
            learn=True,
        )
        gradients, d_inputs = reading.gradients(
            (sigmoid(reading.logits) - labels) / len(labels)
        )
        adam.step(gradients, pace * self.network.learning_rate)
        for values, d_values in zip(self.embeddings, d_inputs[is_word].T):
            d_words = np.bincount(windows[is_word], d_values, spelling.n_distinct)
            values -= (
                pace
                * self.network.embedding_rate
                * spelling.sum_per_feature(d_words, len(values))
            )


def _pretrain_feature_scores(
    spelling: Spelling,
    n_features: int,
    labels: np.ndarray,
    settings: WarmUpConfig,
    random: np.random.Generator,
) -> np.ndarray:
    """A score for each feature, mostly 0.

    A word's score is the sum of its features', and a text's odds are the sum of its words' exponentiated scores,
    so its gradient reaches them in the shares of a softmax. Steps are those of AdaGrad, each followed by shrinking.
    """
    counts = np.diff(np.unique(spelling.offsets))
    pairs = np.arange(len(labels)).repeat(counts) * spelling.n_distinct + spelling.words
    pairs, repeats = np.unique(pairs, return_counts=True)
    texts, words = np.divmod(pairs, spelling.n_distinct)

    scores = np.zeros(n_features)
    squares = np.full(n_features, _INITIAL_ACCUMULATOR)
    bias = np.log(labels.sum() / repeats.sum())
    for l1 in np.linspace(0, settings.l1 * labels.sum(), settings.n_passes):
        word_odds = np.exp(np.clip(spelling.sum_per_word(scores) + bias, -50, 50))
        word_odds *= random.random(len(word_odds)) >= settings.dropout
        odds = settings.noise + np.bincount(texts, repeats * word_odds.take(words))
        errors = odds / (1 + odds) - labels
        d_words = word_odds * np.bincount(words, repeats * (errors / odds).take(texts))
        gradient = spelling.sum_per_feature(d_words, len(scores))

        squares += gradient**2
        steps = settings.rate / np.sqrt(squares)
        moved = scores - steps * gradient
        scores = (
            np.sign(moved)
            * np.maximum(np.abs(moved) - steps * l1, 0)
            / (1 + steps * settings.l2)
        )
        bias -= np.tanh(errors.sum() / labels.sum())
    return scores
