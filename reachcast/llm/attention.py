"""A single-block causal transformer in NumPy, with backpropagation and an Adam optimizer.

The input is windows of ``2 * stride`` tokens. The first half is context only. Each position in the
second half attends to itself and all earlier positions, and predicts the class of the next token.
Sliding by ``stride`` thus predicts every token once, with at least ``stride`` tokens of context.

A head's query and key matrices are only ever used as a product, as are its value and output
matrices. The model learns these products directly, so context tokens need no projection. Each
query position also embeds the previous token, so no head is needed to attend to it.

The output layer is a two-level hierarchical softmax (Morin and Bengio 2005): it predicts the group
and then the class within the group, so a thousand classes cost two small softmaxes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

Parameters = dict[str, np.ndarray]

# Logits are base 2 and clipped to this magnitude, so softmax can skip subtracting the maximum.
_LIMIT = 50.0
_NATS_PER_BIT = math.log(2)

# Windows per forward-pass batch, sized so that the arrays fit in one core's cache.
_CACHED_WINDOWS = 64
# Weights per optimizer chunk, also sized to fit in cache.
_CACHED_WEIGHTS = 32_768


class _ForwardPass(NamedTuple):
    """Activations of a forward pass, from the input embeddings to the final hidden states."""

    context: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    read: np.ndarray
    state: np.ndarray
    active: np.ndarray
    final: np.ndarray


class _HierarchicalSoftmaxOutput(NamedTuple):
    """Intermediate values of both softmax levels. ``order`` sorts positions by target group."""

    order: np.ndarray
    groups: list[slice]
    states: np.ndarray
    outputs: np.ndarray
    odds: np.ndarray
    chosen: np.ndarray


@dataclass(frozen=True)
class Transformer:
    """The model architecture. Weights are passed as one flat array, which is easy to average."""

    n_inputs: int = 2048
    branching: int = 32
    width: int = 32
    hidden: int = 32
    heads: int = 1
    stride: int = 16

    @property
    def n_classes(self) -> int:
        """The number of output classes: ``branching`` groups of ``branching`` classes each."""
        return self.branching**2

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The shape of each parameter, in the order stored in the flat weight array."""
        return {
            "embedding": (self.n_inputs, self.width),
            "shifted": (self.n_inputs, self.width),
            "query_key": (self.width, self.heads * self.width),
            "distance_bias": (2 * self.stride, self.heads),
            "value_output": (self.heads * self.width, self.width),
            "widen": (self.width, self.hidden),
            "narrow": (self.hidden, self.width),
            # The first matrix predicts the group; the others each predict within one group.
            "output": (1 + self.branching, self.width, self.branching),
        }

    def named(self, weights: np.ndarray) -> Parameters:
        """Return views into a flat weight array, keyed by parameter name."""
        offsets = np.cumsum([math.prod(shape) for shape in self.shapes.values()])[:-1]
        parts = zip(self.shapes.items(), np.split(weights, offsets), strict=True)
        return {name: part.reshape(shape) for (name, shape), part in parts}

    def initial(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Initialize weights to predict the class priors and bias attention to nearby tokens."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(math.prod, self.shapes.values())), np.float32)
        params = self.named(weights)
        for name in (
            "embedding",
            "shifted",
            "query_key",
            "value_output",
            "widen",
            "narrow",
        ):
            params[name][:] = rng.normal(0, self.width**-0.5, params[name].shape)
        slopes = 2 * 8.0 ** -np.arange(self.heads)
        params["distance_bias"][:] = -np.outer(
            np.abs(np.arange(2 * self.stride) - 1), slopes
        )
        priors = np.maximum(class_priors, 2**-_LIMIT).reshape(self.branching, -1)
        params["output"][:, 0] = np.log2([priors.sum(axis=1), *priors])
        return weights

    def log_probabilities(
        self, params: Parameters, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target class."""
        mask = self._causal_mask(params)
        starts = range(0, len(inputs), _CACHED_WINDOWS)
        states = [
            self._forward(params, inputs[i : i + _CACHED_WINDOWS], mask).final
            for i in starts
        ]
        softmax = self._choices(params, np.concatenate(states), targets)
        log_probs = np.log(
            softmax.odds.ravel().take(softmax.chosen) / _row_sums(softmax.odds).ravel()
        )
        result = np.empty(targets.size, log_probs.dtype)
        result[softmax.order] = log_probs[0::2] + log_probs[1::2]
        return result.reshape(targets.shape)

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of targets in ``loss_mask``."""
        gradient = np.zeros_like(weights)
        params = self.named(weights)
        grads = self.named(gradient)
        fwd = self._forward(params, inputs, self._causal_mask(params))
        softmax = self._choices(params, fwd.final, targets)

        d_logits = (softmax.odds / _row_sums(softmax.odds)).reshape(targets.size, -1)
        d_logits.ravel()[softmax.chosen] -= 1
        scale = _NATS_PER_BIT / max(int(loss_mask.sum()), 1)
        d_logits *= (
            loss_mask.reshape(-1, 1)[softmax.order].astype(weights.dtype) * scale
        )
        d_states = np.empty_like(softmax.states)
        d_outputs = np.empty(softmax.outputs.shape, weights.dtype)
        for rows, output, d_output in zip(
            softmax.groups, softmax.outputs, d_outputs, strict=True
        ):
            np.matmul(d_logits[rows], output.T, out=d_states[rows])
            np.matmul(softmax.states[rows].T, d_logits[rows], out=d_output)
        grads["output"][0] = d_outputs.sum(axis=0)[:, : self.branching]
        grads["output"][1:] = d_outputs[..., self.branching :]
        d_final = np.empty_like(d_states)
        d_final[softmax.order], d_final[:, 0] = d_states, 0

        d_active = (d_final @ params["narrow"].T) * (fwd.active > 0)
        grads["narrow"][:], grads["widen"][:] = (
            fwd.active.T @ d_final,
            fwd.state.T @ d_active,
        )
        d_state = d_final + d_active @ params["widen"].T

        grads["value_output"][:] = fwd.read.T @ d_state
        d_attended = (d_state @ params["value_output"].T).reshape(fwd.queries.shape)
        d_attention = d_attended @ fwd.context.swapaxes(1, 2)
        d_attention -= _row_sums(d_attention * fwd.attention)
        d_scores = d_attention * fwd.attention * _NATS_PER_BIT
        d_bias = d_scores.sum(axis=0).reshape(self.stride, self.heads, -1)
        np.add.at(grads["distance_bias"], self._distances(), d_bias.swapaxes(1, 2))
        d_queries = (d_scores @ fwd.context).reshape(len(fwd.own), -1)
        grads["query_key"][:] = fwd.own.T @ d_queries

        d_context = (
            d_scores.swapaxes(1, 2) @ fwd.queries
            + fwd.attention.swapaxes(1, 2) @ d_attended
        )
        d_query_embeds = d_state + d_queries @ params["query_key"].T
        d_context[:, self.stride :] += d_query_embeds.reshape(
            *targets.shape, self.width
        )
        _scatter_add_rows(grads["embedding"], inputs, d_context)
        _scatter_add_rows(
            grads["shifted"], inputs[:, self.stride - 1 : -1], d_query_embeds
        )
        return gradient

    def train(
        self, weights: np.ndarray, steps: Iterable[tuple[float, tuple]]
    ) -> np.ndarray:
        """Take an Adam step for each learning rate and ``(inputs, targets, loss_mask)`` batch."""
        weights = weights.copy()
        mean = np.zeros_like(weights)
        mean_sq = np.zeros_like(weights)
        for step, (lr, batch) in enumerate(steps, 1):
            arrays = weights, mean, mean_sq, self.gradient(weights, *batch)
            corrected_lr = lr * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for start in range(0, len(weights), _CACHED_WEIGHTS):
                _adam_step(
                    *(arr[start : start + _CACHED_WEIGHTS] for arr in arrays),
                    corrected_lr,
                )
        return weights

    def _distances(self) -> np.ndarray:
        """Return each query position minus each key position; negative for future tokens."""
        return np.arange(self.stride, 2 * self.stride)[:, None] - np.arange(
            2 * self.stride
        )

    def _causal_mask(self, params: Parameters) -> np.ndarray:
        """Return the multiplicative distance bias per query and head; 0 for future tokens."""
        distances = self._distances()
        weights = (
            _exp2_inplace(params["distance_bias"][distances])
            * (distances >= 0)[..., None]
        )
        return weights.swapaxes(1, 2).reshape(-1, 2 * self.stride)

    def _forward(
        self, params: Parameters, inputs: np.ndarray, mask: np.ndarray
    ) -> _ForwardPass:
        context = params["embedding"].take(inputs, axis=0)
        query_embeds = params["embedding"].take(
            inputs[:, self.stride :].ravel(), axis=0
        )
        query_embeds += params["shifted"].take(
            inputs[:, self.stride - 1 : -1].ravel(), axis=0
        )
        queries = (query_embeds @ params["query_key"]).reshape(
            len(inputs), -1, self.width
        )
        attention = _exp2_inplace(queries @ context.swapaxes(1, 2))
        attention *= mask
        attention /= _row_sums(attention)
        attended = (attention @ context).reshape(len(query_embeds), -1)

        state = attended @ params["value_output"]
        state += query_embeds
        active = state @ params["widen"]
        final = active.clip(0, np.inf, out=active) @ params["narrow"]
        final += state
        return _ForwardPass(
            context, query_embeds, queries, attention, attended, state, active, final
        )

    def _choices(
        self, params: Parameters, final: np.ndarray, targets: np.ndarray
    ) -> _HierarchicalSoftmaxOutput:
        """Compute both softmax levels, batching positions by target group to share one matrix."""
        group_ids = (targets.ravel() // self.branching).astype(
            np.min_scalar_type(self.branching)
        )
        order = np.argsort(group_ids, kind="stable")
        group_ids = group_ids[order]
        states = final.take(order, axis=0)
        # Reserve the first dimension for the bias term, which saves a pass over the logits.
        states[:, 0] = 1
        bounds = group_ids.searchsorted(
            np.arange(self.branching + 1, dtype=group_ids.dtype)
        ).tolist()
        groups = [slice(start, end) for start, end in pairwise(bounds)]

        outputs = _concat_level_weights(params["output"])
        logits = np.empty((len(order), 2 * self.branching), final.dtype)
        for rows, output in zip(groups, outputs, strict=True):
            np.matmul(states[rows], output, out=logits[rows])
        target_idx = np.arange(0, logits.size, self.branching)
        target_idx[0::2] += group_ids
        target_idx[1::2] += targets.ravel()[order] % self.branching
        exp_logits = _exp2_inplace(logits).reshape(-1, self.branching)
        return _HierarchicalSoftmaxOutput(
            order, groups, states, outputs, exp_logits, target_idx
        )


def _concat_level_weights(weights: np.ndarray) -> np.ndarray:
    """Concatenate the shared first-level weights with each group's second-level weights."""
    return np.concatenate(np.broadcast_arrays(weights[:1], weights[1:]), axis=2)


def _adam_step(
    weights: np.ndarray,
    mean: np.ndarray,
    mean_sq: np.ndarray,
    gradient: np.ndarray,
    lr: float,
) -> None:
    """Update the weights and both moments in place, overwriting ``gradient`` as scratch space."""
    # The tiny offset keeps the moments of unused embeddings from decaying into subnormal numbers,
    # on which arithmetic is very slow.
    gradient += 1e-12
    delta = gradient - mean
    mean += np.multiply(delta, 0.1, out=delta)
    np.subtract(np.square(gradient, out=gradient), mean_sq, out=delta)
    mean_sq += np.multiply(delta, 0.01, out=delta)
    denom = np.add(np.sqrt(mean_sq, out=gradient), 1e-6, out=gradient)
    weights -= np.divide(np.multiply(mean, lr, out=delta), denom, out=delta)


def _scatter_add_rows(
    table: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> None:
    """Scatter-add rows in place, viewing float pairs as complex numbers to halve the lookups."""
    dtype = (
        table.dtype
        if table.shape[1] % 2
        else np.promote_types(table.dtype, np.complex64)
    )
    table, values = table.view(dtype), values.astype(
        table.dtype, copy=False
    ).ravel().view(dtype)
    flat_indices = np.arange(table.size).reshape(table.shape).take(indices, axis=0)
    np.add.at(table.ravel(), flat_indices.ravel(), values)


def _exp2_inplace(logits: np.ndarray) -> np.ndarray:
    """Clip the logits and compute ``2 ** logits`` in place."""
    return np.exp2(logits.clip(-_LIMIT, _LIMIT, out=logits), out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis with a matmul, which is far faster than ``sum`` for short rows."""
    *batch_shape, length = values.shape
    return (values.reshape(-1, length) @ np.ones(length, values.dtype)).reshape(
        *batch_shape, 1
    )
