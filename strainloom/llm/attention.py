"""A small causal self-attention language model over subword ids, with backpropagation, in NumPy.

A single masked attention head attends over token and position embeddings, followed by a feed-forward layer.
The softmax is class-factored (Goodman, 2001): the network predicts the next token's class, and the probability within
that class comes from corpus counts. This keeps a pass over every token of a corpus affordable.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from strainloom.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums

# Logits are base 2, and are clipped to prevent overflow and underflow when exponentiated.
MAX_LOGIT = 40
BATCH_TOKENS = 4096


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    Windows of `context` tokens start every `stride` tokens, and each scores its last `stride` tokens. The `embedded`
    most frequent tokens each have their own `width`-dimensional embedding; all other tokens share one.
    """

    context: int = 16
    stride: int = 12
    width: int = 8
    hidden: int = 16
    classes: int = 32
    embedded: int = 4096
    learning_rate: float = 0.01


class _Activations(NamedTuple):
    """Forward pass activations. To normalise, multiply `attention` by `spread` and divide `odds` by `totals`."""

    inputs: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    spread: np.ndarray
    read: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


def _exp2_inplace(logits: np.ndarray) -> np.ndarray:
    """Clip the logits and compute `2 ** logits` in place."""
    return np.exp2(np.clip(logits, -MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)


class AttentionModel:
    """A language model initialised from training token counts. The last token id serves as both BOS and EOS."""

    def __init__(self, token_counts: np.ndarray, config: Architecture):
        self.sizes = config
        self.end = len(token_counts) - 1
        priors = (token_counts + 0.5) / (token_counts + 0.5).sum()
        order = np.argsort(-priors, kind="stable")
        ranks = np.argsort(order)
        self.rows = np.minimum(ranks, config.embedded)
        self.classes = (
            (np.cumsum(priors[order]) - priors[order]) * config.classes
        ).astype(np.int64)[ranks]
        self.classes = np.unique(self.classes, return_inverse=True)[1]
        class_priors = np.bincount(self.classes, priors)
        self.within = np.log10(priors / class_priors[self.classes])

        self.shapes = {
            "embedding": (config.embedded + 1, config.width),
            "position": (config.context, config.width),
            "query": (config.width, config.width),
            "recency": (config.stride, config.context),
            "from_token": (config.hidden, config.width),
            "from_read": (config.hidden, config.width),
            "output": (len(class_priors), config.hidden + 1),
        }
        n_params = sum(map(math.prod, self.shapes.values()))
        self.parameters = 0.2 * np.random.default_rng(0).standard_normal(
            n_params, np.float32
        )
        distances = np.arange(config.context - config.stride, config.context)[
            :, None
        ] - np.arange(config.context)
        self.visible = (distances >= 0).astype(np.float32)
        weights = self.named(self.parameters)
        weights["recency"][:], weights["output"][:, -1] = -np.abs(
            distances - 1
        ), np.log2(class_priors)

    def named(self, values: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat parameter or gradient vector into reshaped views, keyed by parameter name."""
        views, start = {}, 0
        for name, shape in self.shapes.items():
            views[name] = values[start : (start := start + math.prod(shape))].reshape(
                shape
            )
        return views

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return windows of `context + 1` tokens, their non-padding target counts, and each text's window offsets.

        The targets are a window's last `stride` tokens. Every token of a text, including EOS, is a target exactly once.
        """
        stride = self.sizes.stride
        left_pad = self.sizes.context + 1 - self.sizes.stride
        lengths = np.diff(offsets)
        n_windows = lengths // stride + 1
        starts = lengths_to_offsets(left_pad + n_windows * stride)
        shifts = concat_ranges(0, n_windows) * stride
        padded = np.full(starts[-1], self.end, np.int32)
        padded[concat_ranges(starts[:-1] + left_pad, lengths)] = ids
        windows = sliding_window_view(padded, self.sizes.context + 1)[
            np.repeat(starts[:-1], n_windows) + shifts
        ]
        return (
            windows,
            np.minimum(np.repeat(lengths + 1, n_windows) - shifts, stride),
            lengths_to_offsets(n_windows),
        )

    def _forward(self, input_ids: np.ndarray) -> _Activations:
        weights, (stride, context) = self.named(self.parameters), self.visible.shape
        inputs = weights["embedding"].take(input_ids, axis=0)
        inputs += weights["position"]
        current = inputs[:, -stride:].reshape(-1, self.sizes.width)
        queries = (current @ weights["query"]).reshape(len(input_ids), stride, -1)
        attention = queries @ inputs.transpose(0, 2, 1)
        attention += weights["recency"]
        attention = _exp2_inplace(attention)
        attention *= self.visible
        attn_scale = 1 / (
            attention.reshape(-1, context) @ np.ones(context, attention.dtype)
        )
        attn_out = (attention @ inputs).reshape(current.shape)

        # From here on, each column is a token. The last row of the hidden layer is a constant 1 for the bias term.
        hidden = np.empty((self.sizes.hidden + 1, len(attn_out)), attn_out.dtype)
        np.matmul(weights["from_read"], attn_out.T, out=hidden[:-1])
        hidden[:-1] *= attn_scale
        hidden[:-1] += weights["from_token"] @ current.T
        hidden[-1] = 1
        exps = _exp2_inplace(weights["output"] @ np.maximum(hidden, 0, out=hidden))
        return _Activations(
            inputs,
            current,
            queries,
            attention,
            attn_scale,
            attn_out,
            hidden,
            exps,
            exps.sum(axis=0),
        )

    def _targets(
        self, windows: np.ndarray, n_targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the target ids, the flat index of each target's class in `odds`, and a non-padding mask."""
        targets = windows[:, -self.sizes.stride :].ravel()
        flat_idx = self.classes.take(targets) * len(targets) + np.arange(len(targets))
        return (
            targets,
            flat_idx,
            (np.arange(self.sizes.stride) < n_targets[:, None]).ravel(),
        )

    def log_probabilities(
        self, windows: np.ndarray, n_targets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each window's targets, with zero for padding."""
        activations = self._forward(self.rows.take(windows[:, :-1]))
        targets, flat_idx, mask = self._targets(windows, n_targets)
        log_probs = np.log10(
            activations.odds.take(flat_idx) / activations.totals
        ) + self.within.take(targets)
        return (log_probs * mask).reshape(len(windows), -1)

    def gradient(self, windows: np.ndarray, n_targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss, in bits, over the non-padding targets."""
        input_ids, (_, flat_idx, mask) = self.rows.take(windows[:, :-1]), self._targets(
            windows, n_targets
        )
        (
            inputs,
            current,
            queries,
            attention,
            attn_scale,
            attn_out,
            hidden,
            exps,
            exp_sums,
        ) = self._forward(input_ids)
        weights = self.named(self.parameters)
        flat_grad = np.empty_like(self.parameters)
        width = self.sizes.width
        grads = self.named(flat_grad)

        exps.ravel()[flat_idx] -= exp_sums
        d_logits = np.multiply(exps, mask / (exp_sums * int(n_targets.sum())), out=exps)
        d_hidden = weights["output"][:, :-1].T @ d_logits
        d_hidden *= hidden[:-1] > 0
        grads["output"][:], grads["from_token"][:] = (
            d_logits @ hidden.T,
            d_hidden @ current,
        )
        d_current = d_hidden.T @ weights["from_token"]
        d_hidden *= attn_scale
        grads["from_read"][:], d_attn_out = (
            d_hidden @ attn_out,
            d_hidden.T @ weights["from_read"],
        )

        mean_grad = (
            (d_attn_out * attn_out) @ np.ones(width, attn_out.dtype) * attn_scale
        ).reshape(len(input_ids), -1, 1)
        d_attn_out = d_attn_out.reshape(queries.shape)
        d_scores = (math.log(2) * d_attn_out) @ inputs.transpose(0, 2, 1)
        d_scores -= math.log(2) * mean_grad
        d_scores *= attention
        d_queries = (d_scores @ inputs).reshape(-1, width)
        grads["recency"][:], grads["query"][:] = (
            d_scores.sum(axis=0),
            current.T @ d_queries,
        )

        d_inputs = attention.transpose(0, 2, 1) @ d_attn_out
        d_inputs += d_scores.transpose(0, 2, 1) @ queries
        d_current += d_queries @ weights["query"].T
        d_inputs[:, -self.sizes.stride :] += d_current.reshape(queries.shape)
        grads["position"][:] = d_inputs.sum(axis=0)
        for column, values in zip(grads["embedding"].T, d_inputs.reshape(-1, width).T):
            column[:] = np.bincount(input_ids.ravel(), values, len(column))
        return flat_grad

    def _batches(
        self, n_windows: int, batch_tokens: int = BATCH_TOKENS
    ) -> Iterator[slice]:
        batch_size = max(1, batch_tokens // self.sizes.stride)
        return (
            slice(start, start + batch_size)
            for start in range(0, n_windows, batch_size)
        )

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its EOS token."""
        windows, n_targets, window_offsets = self.windows(ids, offsets)
        log_probs = (
            self.log_probabilities(windows[batch], n_targets[batch])
            for batch in self._batches(len(windows))
        )
        return segment_sums(
            np.concatenate([values.sum(axis=1) for values in log_probs]), window_offsets
        )

    def train(
        self,
        blocks: Iterable[tuple[np.ndarray, np.ndarray]],
        lr: float,
        batch_tokens: int = BATCH_TOKENS,
    ) -> int:
        """Train for one epoch with Adam in mini-batches of `batch_tokens`, and return the number of target tokens."""
        momentum = np.zeros_like(self.parameters)
        variance = np.zeros_like(self.parameters)
        step = 0
        n_tokens = 0
        for ids, offsets in blocks:
            windows, n_targets, _ = self.windows(ids, offsets)
            order = np.random.default_rng(step).permutation(len(windows))
            n_tokens = n_tokens + int(n_targets.sum())
            for batch in self._batches(len(windows), batch_tokens):
                grad = self.gradient(windows[order[batch]], n_targets[order[batch]])
                step = step + 1
                momentum += 0.1 * (grad - momentum)
                variance += 0.01 * (grad * grad - variance)
                corrected_lr = lr * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                self.parameters -= corrected_lr * momentum / (np.sqrt(variance) + 1e-7)
        return n_tokens
