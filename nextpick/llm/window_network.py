"""Forward and backward passes of a network that predicts a masked word from its context window.

The output is a hierarchical softmax (Morin and Bengio, 2005): words are the leaves of a tree, and a word's probability
is the product of one softmax per level. Nodes on a level share output units (Li et al., "LightRNN", 2016), and each
node uses corpus frequencies as priors for its branches. A few dozen units can therefore cover a million-word
vocabulary, and an untrained network predicts the unigram distribution.

Parameters are stored in one flat vector, which is easy to broadcast and average. Activation arrays have words on the
last axis, so sums over units operate on whole rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BRANCH_BITS = 2
BRANCHES = 1 << BRANCH_BITS

# Terms below exp(-30) do not affect the sums, but would become subnormal floats, which are very slow to multiply.
MIN_EXPONENT = -30.0


class WindowShape(NamedTuple):
    """Network dimensions: input vocabulary size, tree depth, context words per side, and layer widths."""

    symbols: int
    levels: int
    radius: int
    embedding: int
    hidden: int

    @property
    def matrices(self) -> list[tuple[int, int]]:
        """The shapes of the embedding, hidden and output matrices. The latter two end in a bias column."""
        context_dim = 2 * self.radius * self.embedding
        output_dim = self.levels * BRANCHES
        return [
            (self.embedding, self.symbols),
            (self.hidden, context_dim + 1),
            (output_dim, self.hidden + 1),
        ]

    @property
    def size(self) -> int:
        """The length of the parameter vector."""
        return sum(rows * columns for rows, columns in self.matrices)

    @property
    def shifts(self) -> list[int]:
        """The context offsets within a window: every position except the centre."""
        return [
            offset for offset in range(2 * self.radius + 1) if offset != self.radius
        ]

    def views(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return the three matrices as writable views of a flat vector."""
        ends = np.cumsum([rows * columns for rows, columns in self.matrices])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(parameters, ends[:-1]), self.matrices)
        ]


class WordTree(NamedTuple):
    """Each node's branch log-priors (``log_shares``) in level order. A leaf id encodes its path, lowest digit first."""

    levels: int
    log_shares: np.ndarray

    @classmethod
    def of(cls, leaf_counts: np.ndarray) -> WordTree:
        """Build the smallest tree for the given leaf frequencies."""
        levels = max(-(-(len(leaf_counts) - 1).bit_length() // BRANCH_BITS), 1)
        priors = []
        totals = np.pad(
            leaf_counts.astype(np.float64), (0, BRANCHES**levels - len(leaf_counts))
        )
        for _ in range(levels):
            counts = totals.reshape(BRANCHES, -1)
            totals = counts.sum(axis=0)
            priors.insert(
                0,
                np.divide(
                    counts,
                    totals,
                    out=np.full_like(counts, 1 / BRANCHES),
                    where=totals > 0,
                ).T,
            )
        priors = np.ascontiguousarray(np.vstack(priors, dtype=np.float32))
        return cls(
            levels, np.log(priors, out=np.full_like(priors, -np.inf), where=priors > 0)
        )

    def ways(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return path log-priors, shaped (branch, level, leaf), and the target's flat index for each (level, leaf)."""
        bits = BRANCH_BITS * np.arange(self.levels)[:, None]
        leaves = leaves.astype(np.int64)
        nodes = (leaves & (1 << bits) - 1) + (1 << bits) // (BRANCHES - 1)
        target_idx = leaves >> bits & BRANCHES - 1
        target_idx *= target_idx.size
        target_idx += np.arange(target_idx.size).reshape(target_idx.shape)
        return np.moveaxis(self.log_shares.take(nodes, axis=0), -1, 0), target_idx


def init_parameters(shape: WindowShape, seed: int) -> np.ndarray:
    """Initialize the parameters with a zero output layer, so the network's logits are zero for any input."""
    rng = np.random.default_rng(seed)
    parameters = np.zeros(shape.size, np.float32)
    embeddings, hidden, _ = shape.views(parameters)
    embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
    hidden[:, :-1] = rng.normal(0, np.sqrt(2 / hidden.shape[1]), hidden[:, :-1].shape)
    return parameters


def _forward(
    shape: WindowShape,
    parameters: np.ndarray,
    symbols: np.ndarray,
    log_priors: np.ndarray,
) -> list:
    """Return both layers' inputs and the logits, minus each level's maximum, for every full window of ``symbols``."""
    embeddings, hidden, output = shape.views(parameters)
    num_windows = len(symbols) - 2 * shape.radius
    embedded = embeddings.take(symbols, axis=1)
    ones = np.ones((1, num_windows), parameters.dtype)
    context = np.vstack(
        [*(embedded[:, offset : offset + num_windows] for offset in shape.shifts), ones]
    )
    activations = np.vstack([np.maximum(hidden @ context, 0), ones])
    logits = (output @ activations).reshape(log_priors.shape)
    for branch_logits, branch_log_priors in zip(logits, log_priors):
        branch_logits += branch_log_priors
    logits -= logits.max(axis=0)
    return [context, activations, np.maximum(logits, MIN_EXPONENT, out=logits)]


def log_probabilities(
    shape: WindowShape,
    tree: WordTree,
    parameters: np.ndarray,
    symbols: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Return the log-probability of the target leaf at the centre of each window."""
    log_priors, target_idx = tree.ways(leaves)
    logits = _forward(shape, parameters, symbols, log_priors)[-1]
    return (logits.take(target_idx) - np.log(np.exp(logits).sum(axis=0))).sum(axis=0)


def loss_gradient(
    shape: WindowShape,
    tree: WordTree,
    parameters: np.ndarray,
    symbols: np.ndarray,
    leaves: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the weighted negative log-likelihood, summed over all windows."""
    _, hidden, output = shape.views(parameters)
    gradient = np.empty_like(parameters)
    grad_embeddings, grad_hidden, grad_output = shape.views(gradient)

    log_priors, target_idx = tree.ways(leaves)
    context, activations, logits = _forward(shape, parameters, symbols, log_priors)
    error = np.exp(logits, out=logits)
    error *= weights / error.sum(axis=0)
    error.ravel()[target_idx] -= weights
    error = error.reshape(len(output), -1)
    grad_output[:] = error @ activations.T
    error = output[:, :-1].T @ error
    error *= activations[:-1] > 0
    grad_hidden[:] = error @ context.T

    grad_inputs = np.zeros((shape.embedding, len(symbols)), parameters.dtype)
    for offset, grad_context in zip(
        shape.shifts, np.split(hidden[:, :-1].T @ error, len(shape.shifts))
    ):
        grad_inputs[:, offset : offset + len(leaves)] += grad_context
    for row, values in zip(grad_embeddings, grad_inputs):
        row[:] = np.bincount(symbols, values, shape.symbols)
    return gradient
