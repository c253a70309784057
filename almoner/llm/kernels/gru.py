"""Forward and backward passes of a bidirectional GRU with attention pooling.

Sequences have shape ``(step, feature, window)``, so each step is vectorised across windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Parameters, np.ndarray]]

_DIRECTIONS = {"ahead": 1, "back": -1}


def init_parameters(
    n_inputs: int, n_hidden: int, rng: np.random.Generator
) -> Parameters:
    """Initialise random weights. Each direction's matrices stack the reset, update and new gates."""
    parameters = {
        "attention": np.zeros(2 * n_hidden),
        "output": rng.normal(0, 0.1, 2 * n_hidden),
        "output_bias": np.zeros(1),
    }
    for name in _DIRECTIONS:
        parameters[f"{name}_input"] = rng.normal(
            0, n_inputs**-0.5, (3 * n_hidden, n_inputs)
        )
        parameters[f"{name}_state"] = rng.normal(0, 0.1, (3 * n_hidden, n_hidden))
        parameters[f"{name}_bias"] = np.zeros((3 * n_hidden, 1))
    return {name: value.astype(np.float32) for name, value in parameters.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def forward(
    parameters: Parameters, inputs: np.ndarray, *, learning: bool = False
) -> tuple[np.ndarray, Backward]:
    """Return one logit per window and a backward function.

    The backward function maps logit gradients to parameter and input gradients. It requires
    ``learning=True``, which caches the gate activations of every step.
    """
    outputs = {
        name: _forward_direction(parameters, name, inputs[::stride], learning)
        for name, stride in _DIRECTIONS.items()
    }
    states = np.concatenate(
        [outputs[name][0][::stride] for name, stride in _DIRECTIONS.items()], axis=1
    )
    attention_scores = parameters["attention"] @ states
    step_logits = parameters["output"] @ states
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        d_step_logits = attention * d_logits
        d_heads = {
            "output": d_step_logits,
            "attention": d_step_logits * (step_logits - pooled),
        }
        gradients = {
            name: np.einsum("tfw,tw->f", states, d) for name, d in d_heads.items()
        }
        gradients["output_bias"] = d_logits.sum(keepdims=True)
        d_states = sum(
            parameters[name][:, None] * d[:, None] for name, d in d_heads.items()
        )
        d_inputs = np.zeros_like(inputs)
        for (name, stride), d_direction_states in zip(
            _DIRECTIONS.items(), np.split(d_states, 2, axis=1)
        ):
            direction_gradients, d_direction_inputs = outputs[name][1](
                d_direction_states[::stride]
            )
            gradients |= direction_gradients
            d_inputs += d_direction_inputs[::stride]
        return gradients, d_inputs

    return pooled + parameters["output_bias"], backward


def _forward_direction(
    parameters: Parameters, direction: str, inputs: np.ndarray, learning: bool
) -> tuple[np.ndarray, Backward]:
    """Return one direction's hidden states and a function for backpropagation through time."""
    names = [f"{direction}_{suffix}" for suffix in ("input", "state", "bias")]
    w_input, w_state, bias = (parameters[name] for name in names)
    n_hidden = w_state.shape[1]
    states = np.zeros((len(inputs) + 1, n_hidden, inputs.shape[2]), inputs.dtype)
    cache = []
    for step, step_inputs in enumerate(inputs):
        input_proj = w_input @ step_inputs + bias
        state_proj = w_state @ states[step]
        gates = sigmoid(input_proj[:-n_hidden] + state_proj[:-n_hidden])
        reset, update = gates[:n_hidden], gates[n_hidden:]
        new = np.tanh(input_proj[-n_hidden:] + reset * state_proj[-n_hidden:])
        states[step + 1] = new + update * (states[step] - new)
        if learning:
            cache.append((reset, update, new, state_proj[-n_hidden:]))

    def backward(d_states: np.ndarray) -> tuple[Parameters, np.ndarray]:
        d_input_proj = np.empty(
            (len(inputs), 3 * n_hidden, inputs.shape[2]), inputs.dtype
        )
        d_w_state, d_state = np.zeros_like(w_state), 0
        for step, (reset, update, new, state_proj_new) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_state + d_states[step]
            d_new = d_state * (1 - update) * (1 - new * new)
            d_update = d_state * (states[step] - new) * update * (1 - update)
            d_reset = d_new * state_proj_new * reset * (1 - reset)
            d_input_proj[step] = np.concatenate([d_reset, d_update, d_new])
            d_state_proj = np.concatenate([d_reset, d_update, d_new * reset])
            d_w_state += d_state_proj @ states[step].T
            d_state = d_state * update + w_state.T @ d_state_proj
        d_w_input = (d_input_proj @ inputs.swapaxes(1, 2)).sum(axis=0)
        d_bias = d_input_proj.sum(axis=(0, 2))[:, None]
        return (
            dict(zip(names, (d_w_input, d_w_state, d_bias))),
            w_input.T @ d_input_proj,
        )

    return states[1:], backward
