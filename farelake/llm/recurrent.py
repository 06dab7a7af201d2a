"""A bidirectional GRU with attention pooling that outputs one logit per sequence.

Inputs have shape (step, batch, feature). Internal arrays have shape (step, direction, hidden unit, batch), so each
time step is vectorized over both directions and the whole batch.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. The first three arrays stack the update gate, reset gate and candidate rows."""
    shapes_and_scales = {
        "input": ((2, 3 * hidden_size, input_size), input_size**-0.5),
        "recurrent": ((2, 3 * hidden_size, hidden_size), 0.5 * hidden_size**-0.5),
        "bias": ((2, 3 * hidden_size, 1), 0.0),
        "attention": ((2 * hidden_size,), 0.1),
        "output": ((2 * hidden_size,), 0.1),
        "output_bias": ((1,), 0.0),
    }
    return {
        name: scale * rng.standard_normal(shape, np.float32)
        for name, (shape, scale) in shapes_and_scales.items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


class ForwardPass:
    """Compute ``logits`` for a batch, attending only to steps where ``mask`` is true (at least one per sequence)."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ):
        self._weights, self._trace = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        seq_len, batch_size = mask.shape
        hidden_size = weights["recurrent"].shape[-1]
        states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        for step in range(seq_len):
            input_proj = weights["input"] @ self._inputs[step].mT
            input_proj += weights["bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate_proj = hidden_proj[:, 2 * hidden_size :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :] + reset * candidate_proj
            )
            if for_training:
                self._trace.append((state, update, reset, candidate_proj, candidate))
            state = state + update * (candidate - state)
            states[step, :hidden_size], states[-1 - step, hidden_size:] = state
        attn_scores = np.where(mask, weights["attention"] @ states, -np.inf)
        attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self._states = states
        self._attention = attention / attention.sum(axis=0)
        # The output layer is linear, so it can be applied per step before pooling.
        self._votes = weights["output"] @ states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the logit gradients through time and return the weight and input gradients."""
        weights = self._weights
        d_step_logits = self._attention * d_logits
        d_attn_scores = d_step_logits * (self._votes - self._pooled)
        gradients = {name: np.zeros_like(value) for name, value in weights.items()} | {
            "attention": np.einsum("tus,ts->u", self._states, d_attn_scores),
            "output": np.einsum("tus,ts->u", self._states, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_states = (
            weights["attention"][:, None] * d_attn_scores[:, None]
            + weights["output"][:, None] * d_step_logits[:, None]
        )
        d_forward, d_backward = np.split(d_states, 2, axis=1)
        d_states = np.stack([d_forward, d_backward[::-1]], axis=1)
        d_inputs, d_state = np.empty_like(self._inputs), 0
        for step, (prev_state, update, reset, candidate_proj, candidate) in reversed(
            list(enumerate(self._trace))
        ):
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            gradients["input"] += d_input_proj @ self._inputs[step]
            gradients["bias"] += d_input_proj.sum(axis=2, keepdims=True)
            gradients["recurrent"] += d_hidden_proj @ prev_state.mT
            d_inputs[step] = d_input_proj.mT @ weights["input"]
            d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights, betas: tuple[float, float] = (0.9, 0.99)):
        self._weights = weights
        self._decays = betas
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Update each weight using bias-corrected estimates of its gradient's first and second moments."""
        self._steps += 1
        beta1, beta2 = self._decays
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - beta2**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - beta1**self._steps) / denominator
            )
