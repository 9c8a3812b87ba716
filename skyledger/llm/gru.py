"""A bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

Inputs have shape (steps, features, windows), so every operation is vectorized across windows.
The first feature is 1 for a word and 0 for padding; it serves as the attention mask and the bias.
Both directions are computed in one loop, stacked on an axis of length two.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class Trace(NamedTuple):
    """Activations cached by the forward pass for use in the backward pass."""

    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    votes: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Randomly initialize weights for `hidden_size` units in each direction."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def forward(weights: Weights, windows: np.ndarray, remember: bool = False) -> tuple:
    """Return each window's logit and a `Trace`, with per-step activations only if `remember`."""
    seq_len, _, batch_size = windows.shape
    hidden_size = weights["recurrent"].shape[-1]
    inputs = np.stack([windows, windows[::-1]], axis=1)
    state = np.zeros((2, hidden_size, batch_size), windows.dtype)
    states = np.empty((seq_len, 2 * hidden_size, batch_size), windows.dtype)
    steps = []
    for step in range(seq_len):
        input_proj = weights["input"] @ inputs[step]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
        )
        if remember:
            steps.append(
                (state, hidden_proj[:, :hidden_size], update, reset, candidate)
            )
        state = candidate + update * (state - candidate)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state

    scores = np.where(windows[:, 0] > 0, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(0))
    attention /= attention.sum(0)
    step_logits = weights["output"] @ states
    logits = (attention * step_logits).sum(0) + weights["bias"]
    return logits, Trace(inputs, steps, states, attention, step_logits)


def backward(
    weights: Weights, trace: Trace, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `d_logits`, returning the loss gradients for the weights and input windows."""
    hidden_size = weights["recurrent"].shape[-1]
    d_step_logits = trace.attention * d_logits
    d_scores = d_step_logits * (trace.votes - (trace.attention * trace.votes).sum(0))
    gradients = {
        "input": np.zeros_like(weights["input"]),
        "recurrent": np.zeros_like(weights["recurrent"]),
        "attention": np.einsum("tw,thw->h", d_scores, trace.states),
        "output": np.einsum("tw,thw->h", d_step_logits, trace.states),
        "bias": d_logits.sum(keepdims=True),
    }
    d_states = (
        weights["attention"][:, None] * d_scores[:, None]
        + weights["output"][:, None] * d_step_logits[:, None]
    )
    d_states = np.stack(
        [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
    )

    d_inputs, d_state = np.empty_like(trace.inputs), 0
    for step, (state, hidden_proj, update, reset, candidate) in reversed(
        list(enumerate(trace.steps))
    ):
        d_state = d_state + d_states[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (state - candidate) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_candidate, d_update, d_reset], axis=1)
        d_hidden_proj = np.concatenate([d_candidate * reset, d_update, d_reset], axis=1)
        gradients["input"] += d_input_proj @ trace.inputs[step].swapaxes(1, 2)
        gradients["recurrent"] += d_hidden_proj @ state.swapaxes(1, 2)
        d_inputs[step] = weights["input"].swapaxes(1, 2) @ d_input_proj
        d_state = d_state * update + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer with per-weight first and second moment estimates (Kingma and Ba, 2015)."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *array.shape)) for name, array in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Update the weights in place."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denom
            )
