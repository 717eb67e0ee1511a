"""Forward and backward passes of a bidirectional GRU with attention pooling.

The batch (window) dimension is the last axis so that each gate's values are contiguous. Both directions are
computed in a single loop.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. Gate matrix rows are ordered as update gate, reset gate, candidate state."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "state": (2, 3 * n_hidden, n_hidden),
        "keys": (n_hidden, 2 * n_hidden),
        "query": (1, n_hidden),
        "output": (1, 2 * n_hidden),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * n_hidden, 1)), "bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Reading:
    """The result of a forward pass over a batch of windows: ``logits`` and the activations for backpropagation."""

    weights: Weights
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    logits: np.ndarray

    @classmethod
    def of(
        cls,
        weights: Weights,
        inputs: np.ndarray,
        word_mask: np.ndarray,
        learn: bool = False,
    ) -> "Reading":
        """Run a forward pass on ``inputs`` of shape (words, windows, features), masking padding out of attention."""
        n_words, n_windows, _ = inputs.shape
        n_hidden = weights["state"].shape[2]
        state = np.zeros((2, n_hidden, n_windows), inputs.dtype)
        steps = []
        states = np.empty((n_words, 2 * n_hidden, n_windows), inputs.dtype)
        for t in range(n_words):
            input_proj = (
                weights["input"] @ inputs[[t, ~t]].transpose(0, 2, 1)
                + weights["gate_bias"]
            )
            state_proj = weights["state"] @ state
            gates = sigmoid(input_proj[:, :-n_hidden] + state_proj[:, :-n_hidden])
            update = gates[:, :n_hidden]
            reset = gates[:, n_hidden:]
            candidate_proj = state_proj[:, -n_hidden:]
            candidate = np.tanh(input_proj[:, -n_hidden:] + reset * candidate_proj)
            if learn:
                steps.append((state, update, reset, candidate_proj, candidate))
            state = candidate + update * (state - candidate)
            states[t, :n_hidden], states[~t, n_hidden:] = state

        keys = np.tanh(weights["keys"] @ states)
        scores = np.where(word_mask, (weights["query"] @ keys)[:, 0], -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        logits = (weights["output"] @ np.einsum("tb,thb->hb", attention, states))[
            0
        ] + weights["bias"]
        return cls(weights, inputs, steps, states, keys, attention, logits)

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and the inputs."""
        weights = self.weights
        n_hidden = self.states.shape[1] // 2
        gradients, d_states = self._pooling_gradients(d_logits)
        gradients |= {
            name: np.zeros_like(weights[name])
            for name in ("input", "state", "gate_bias")
        }
        d_inputs = np.zeros_like(self.inputs)
        d_state = 0.0
        for t, (state, update, reset, candidate_proj, candidate) in reversed(
            list(enumerate(self.steps))
        ):
            d_state = d_state + np.stack(
                [d_states[t, :n_hidden], d_states[~t, n_hidden:]]
            )
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (state - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_state_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )

            gradients["input"] += d_input_proj @ self.inputs[[t, ~t]]
            gradients["state"] += d_state_proj @ state.transpose(0, 2, 1)
            gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_forward, d_backward = d_input_proj.transpose(0, 2, 1) @ weights["input"]
            d_inputs[t] += d_forward
            d_inputs[~t] += d_backward
            d_state = (
                d_state * update + weights["state"].transpose(0, 2, 1) @ d_state_proj
            )
        return gradients, d_inputs

    def _pooling_gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        weights = self.weights
        step_logits = (weights["output"] @ self.states)[:, 0]
        d_step_logits = self.attention * d_logits
        d_scores = d_step_logits * (
            step_logits - (self.attention * step_logits).sum(axis=0)
        )
        d_keys = weights["query"].T * d_scores[:, None] * (1 - self.keys**2)
        gradients = {
            "bias": d_logits.sum(keepdims=True),
            "output": np.einsum("tb,thb->h", d_step_logits, self.states)[None],
            "query": np.einsum("tb,tkb->k", d_scores, self.keys)[None],
            "keys": (d_keys @ self.states.transpose(0, 2, 1)).sum(axis=0),
        }
        return (
            gradients,
            weights["output"].T * d_step_logits[:, None] + weights["keys"].T @ d_keys,
        )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._n_steps = weights, 0
        self._moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step, changing each weight by roughly ``learning_rate``."""
        self._n_steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._n_steps)) + 1e-6
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._n_steps) / denominator
            )
