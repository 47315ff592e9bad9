"""A bidirectional GRU layer (Cho et al., 2014) with attention pooling.

Arrays are laid out as (step, direction, unit, window). Both directions are computed in the same
batched matrix multiplications, and each gate is a contiguous block.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Weights(NamedTuple):
    """Layer parameters. Gate rows are ordered as reset gate, update gate, candidate state."""

    inputs: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    bias: np.ndarray


BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(n_features: int, units: int, rng: np.random.Generator) -> Weights:
    def normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    # Attention must learn to focus on high-scoring states, so initialize it to the output weights.
    output = normal(units**-0.5, 2 * units)
    return Weights(
        inputs=normal(n_features**-0.5, 2, 3 * units, n_features),
        recurrent=normal(0.5 * units**-0.5, 2, 3 * units, units),
        gate_bias=normal(0, 2, 3 * units, 1),
        attention=output.copy(),
        output=output,
        bias=normal(0, 1),
    )


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Return one logit per window of ``inputs (step, feature, window)``, and a backward function.

    Attention is restricted to the steps where ``mask (step, window)`` is true. The backward
    function takes the gradient of the logits and returns the weight and input gradients.
    """
    n_steps, _, n_windows = inputs.shape
    units = weights.recurrent.shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((n_steps + 1, 2, units, n_windows), inputs.dtype)
    cache = []
    for step in range(n_steps):
        gates = weights.inputs @ bidir_inputs[step]
        gates += weights.gate_bias
        hidden_proj = weights.recurrent @ states[step]
        reset, update, candidate = _split_gates(gates)
        gates[:, :-units] += hidden_proj[:, :-units]
        _sigmoid_in_place(gates[:, :-units])
        candidate += reset * hidden_proj[:, -units:]
        np.tanh(candidate, out=candidate)
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        cache.append((gates, hidden_proj[:, -units:]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attn_scores = np.where(mask, weights.attention @ outputs, -np.inf)
    attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    step_logits = weights.output @ outputs
    pooled = (attn_weights * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attn_weights * d_logits
        d_attn_scores = d_step_logits * (step_logits - pooled)
        heads = np.stack([weights.output, weights.attention], axis=1)
        d_outputs = heads @ np.stack([d_step_logits, d_attn_scores], axis=1)
        d_states = np.stack([d_outputs[:, :units], d_outputs[::-1, units:]], axis=1)
        d_gates, d_hidden_proj = _backprop_through_time(
            weights, states, cache, d_states
        )
        d_bidir_inputs = weights.inputs.mT @ d_gates
        d_weights = Weights(
            inputs=(d_gates @ bidir_inputs.mT).sum(axis=0),
            recurrent=(d_hidden_proj @ states[:-1].mT).sum(axis=0),
            gate_bias=d_gates.sum(axis=0).sum(axis=-1, keepdims=True),
            attention=np.einsum("sw,suw->u", d_attn_scores, outputs),
            output=np.einsum("sw,suw->u", d_step_logits, outputs),
            bias=d_logits.sum(keepdims=True),
        )
        return d_weights, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return pooled + weights.bias, backward


def _backprop_through_time(
    weights: Weights, states: np.ndarray, cache: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the gates' input projections and hidden-state projections."""
    d_gates, d_hidden_proj = np.empty((2, len(cache), *cache[0][0].shape), states.dtype)
    d_state = np.zeros_like(states[0])
    for step in reversed(range(len(cache))):
        gates, hidden_proj = cache[step]
        reset, update, candidate = _split_gates(gates)
        d_reset, d_update, d_candidate = _split_gates(d_gates[step])
        d_state += d_states[step]
        d_new = d_state * (1 - update)
        np.multiply(d_new, 1 - candidate * candidate, out=d_candidate)
        np.multiply(d_new * update, states[step] - candidate, out=d_update)
        np.multiply(d_candidate * hidden_proj, reset * (1 - reset), out=d_reset)
        np.concatenate(
            [d_reset, d_update, d_candidate * reset], axis=1, out=d_hidden_proj[step]
        )
        d_state = d_state * update + weights.recurrent.mT @ d_hidden_proj[step]
    return d_gates, d_hidden_proj


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    units = gates.shape[1] // 3
    return gates[:, :units], gates[:, units:-units], gates[:, -units:]


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
