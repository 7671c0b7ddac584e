"""Network dimensions, and the forward and backward passes that a task runs on one batch of inputs.

Within a task, all parameters are stored in one flat vector. Each tensor is a view of it with a row per unit or bucket,
and the bias as its last column.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nextpick.functions.encoders import MONTH_BOUNDARIES
from nextpick.functions.matrices import to_matrix
from nextpick.operators.text_vectors import WORD_VECTOR_WIDTH

# Dimensions of the two learned embeddings and of the ReLU layers.
CONTENT_EMBEDDING_DIM = 10
AUTHOR_EMBEDDING_DIM = 3
HIDDEN_UNITS = (200, 100, 50)

# Maximum number of classes in a single output-layer matrix product: 32 MB of logits for a typical batch.
CLASSES_PER_PRODUCT = 1 << 14
# Above that limit, logits are computed twice anyway, so use smaller blocks that fit in the CPU cache.
CACHED_CLASSES = 1 << 9

# Weights are initialized in chunks of this many rows per tensor. Each chunk has its own random stream.
ROWS_PER_INIT_CHUNK = 1 << 14

# Adagrad updates this many values at a time, which keeps its temporary arrays in the CPU cache.
VALUES_PER_UPDATE = 1 << 15

# Values below exp(-60) do not affect the softmax sum, but would become subnormal floats, which are very slow to multiply.
MIN_EXPONENT = -60.0

# Takes a tensor index, an index into that tensor, and the gradient of the selected values.
GradientCallback = Callable[[int, slice | tuple, np.ndarray], None]


class Shape(NamedTuple):
    """The sizes of the three vocabularies and of the layers, from which all other dimensions are derived.

    The last ``added_classes`` content ids were added after the embeddings were created and do not affect their size.
    """

    content_ids: int
    categories: int
    authors: int
    hidden_units: tuple[int, ...] = HIDDEN_UNITS
    title_width: int = WORD_VECTOR_WIDTH
    added_classes: int = 0

    @property
    def content_buckets(self) -> int:
        """Number of content id hash buckets: the original vocabulary size plus one."""
        return self.content_ids - self.added_classes + 1

    @property
    def author_buckets(self) -> int:
        """Number of author hash buckets: the vocabulary size plus one."""
        return self.authors + 1

    @property
    def category_slots(self) -> int:
        """Width of the one-hot category encoding, including one out-of-vocabulary slot."""
        return self.categories + 1

    @property
    def cross_slots(self) -> int:
        """Number of hash slots for the category and month bucket cross. Combinations outnumber slots, so some collide."""
        return len(MONTH_BOUNDARIES) * self.category_slots

    @property
    def input_blocks(self) -> dict[str, int]:
        """Width of each feature block in the first layer's input, in order."""
        return {
            "content": CONTENT_EMBEDDING_DIM,
            "author": AUTHOR_EMBEDDING_DIM,
            "category": self.category_slots,
            "title": self.title_width,
            "cross": self.cross_slots,
        }

    @property
    def tensors(self) -> dict[str, tuple[int, int]]:
        """Row count and width, excluding the bias, of both embeddings and then of each layer."""
        tensor_shapes = {
            "content_embedding": (self.content_buckets, CONTENT_EMBEDDING_DIM),
            "author_embedding": (self.author_buckets, AUTHOR_EMBEDDING_DIM),
        }
        width = sum(self.input_blocks.values())
        for layer_no, units in enumerate(self.hidden_units, start=1):
            tensor_shapes[f"hidden{layer_no}"], width = (units, width), units
        return tensor_shapes | {"logits": (self.content_ids, width)}

    @property
    def size(self) -> int:
        """Length of the flat parameter vector."""
        return sum(rows * (width + 1) for rows, width in self.tensors.values())

    @property
    def parameter_count(self) -> int:
        """Number of trainable parameters, which excludes the embeddings' unused biases."""
        return self.size - self.content_buckets - self.author_buckets

    def stretches(self, chunk_size: int) -> int:
        """Return the number of chunks of ``chunk_size`` rows needed to cover the tensor with the most rows."""
        return -(-max(rows for rows, _ in self.tensors.values()) // chunk_size)

    def stretch(self, chunk_index: int, chunk_size: int) -> list[tuple[int, int]]:
        """Return each tensor's row count and width within the given chunk."""
        return [
            (min(max(rows - chunk_index * chunk_size, 0), chunk_size), width)
            for rows, width in self.tensors.values()
        ]

    def views(self, vector: np.ndarray) -> list[np.ndarray]:
        """Return the tensors as writable views of a flat vector."""
        matrices, offset = [], 0
        for rows, width in self.tensors.values():
            matrices.append(
                vector[offset : offset + rows * (width + 1)].reshape(rows, width + 1)
            )
            offset += matrices[-1].size
        return matrices


class Network(NamedTuple):
    """An in-memory network: 62 parameters per article with the default layers, regardless of the example count."""

    shape: Shape
    parameters: np.ndarray


class Inputs(NamedTuple):
    """Encoded articles. The fields are named after their source columns."""

    content_bucket: np.ndarray
    author_bucket: np.ndarray
    category_no: np.ndarray
    cross_slot: np.ndarray
    title_vector: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, dtype: type = np.float64) -> Inputs:
        """Build inputs from a non-empty Arrow batch of encoded articles."""
        return cls(
            *(np.asarray(batch[name]) for name in cls._fields[:-1]),
            to_matrix(batch["title_vector"], dtype),
        )

    def take(self, indices: np.ndarray) -> Inputs:
        """Select the articles at the given row indices."""
        return self._make(column[indices] for column in self)


def init_parameter_chunk(shape: Shape, seed: int, chunk_index: int) -> list[np.ndarray]:
    """Initialize one chunk of up to ``ROWS_PER_INIT_CHUNK`` rows per tensor with random weights and zero biases.

    Embeddings use a normal distribution truncated at two standard deviations, and layers are Glorot-uniform.
    """
    rng = np.random.default_rng([seed, chunk_index])
    matrices = [
        np.zeros((rows, width + 1), np.float32)
        for rows, width in shape.stretch(chunk_index, ROWS_PER_INIT_CHUNK)
    ]
    content_embedding, author_embedding, *layers = (
        matrix[:, :-1] for matrix in matrices
    )
    for embedding in (content_embedding, author_embedding):
        samples = rng.standard_normal(embedding.shape)
        while (out_of_range := np.abs(samples) > 2).any():
            samples[out_of_range] = rng.standard_normal(out_of_range.sum())
        embedding[:] = samples / np.sqrt(embedding.shape[1])
    for weights, full_shape in zip(layers, list(shape.tensors.values())[2:]):
        weights[:] = rng.uniform(-1, 1, weights.shape) * np.sqrt(6 / sum(full_shape))
    return matrices


def layer_inputs(network: Network, inputs: Inputs) -> list[np.ndarray]:
    """Return each layer's input activations, with a trailing column of ones for the bias."""
    shape = network.shape
    content_embedding, author_embedding, *layers = shape.views(network.parameters)
    features = [
        content_embedding[inputs.content_bucket, :-1],
        author_embedding[inputs.author_bucket, :-1],
        inputs.category_no[:, None] == np.arange(shape.category_slots),
        inputs.title_vector,
        inputs.cross_slot[:, None] == np.arange(shape.cross_slots),
    ]
    return forward_hidden_layers(features, layers[:-1])


def forward_hidden_layers(
    features: list[np.ndarray], hidden_layers: list[np.ndarray]
) -> list[np.ndarray]:
    """Return the concatenated features and each ReLU layer's activations, all with a trailing column of ones."""
    ones = np.ones((len(features[0]), 1), features[0].dtype)
    activations = [np.hstack([*features, ones], dtype=ones.dtype)]
    for layer in hidden_layers:
        activations.append(np.hstack([np.maximum(activations[-1] @ layer.T, 0), ones]))
    return activations


def accumulate_gradient(
    network: Network,
    inputs: Inputs,
    rows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    gradient: np.ndarray,
) -> float:
    """Add the gradient of the weighted cross-entropy sum to ``gradient``, and return that sum.

    Example ``i`` has input ``rows[i]``, class ``labels[i]`` and weight ``weights[i]``. Examples with the same
    input share one pass through the network. Every input must have at least one example.
    """
    tensor_grads = network.shape.views(gradient)

    def accumulate(tensor_index: int, index: slice | tuple, grad: np.ndarray) -> None:
        tensor_grads[tensor_index][index] += grad

    return _backpropagate(network, inputs, rows, labels, weights, accumulate)


def apply_adagrad_step(
    network: Network,
    accumulators: np.ndarray,
    inputs: Inputs,
    rows: np.ndarray,
    labels: np.ndarray,
    learning_rate: float,
) -> float:
    """Apply one in-place Adagrad step on the batch's mean cross-entropy, and return the loss before the step.

    Examples are specified as in :func:`accumulate_gradient`. Each gradient slice is applied as soon as it is computed,
    so the full gradient is never materialized, and embedding rows that no example uses are not touched.
    """
    tensors = network.shape.views(network.parameters)
    accumulator_views = network.shape.views(accumulators)

    def apply_gradient(
        tensor_index: int, index: slice | tuple, grad: np.ndarray
    ) -> None:
        slices = tensors[tensor_index][index], accumulator_views[tensor_index][index]
        adagrad_step(*slices, grad, learning_rate)
        tensors[tensor_index][index], accumulator_views[tensor_index][index] = slices

    return _backpropagate(
        network,
        inputs,
        rows,
        labels,
        np.full(len(labels), 1 / len(labels)),
        apply_gradient,
    )


def _backpropagate(
    network: Network,
    inputs: Inputs,
    rows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    on_grad: GradientCallback,
) -> float:
    """Pass the gradient to ``on_grad`` slice by slice, and return the loss.

    No parameter is read after its gradient is emitted, so the callback may update it in place.
    """
    tensors = network.shape.views(network.parameters)
    activations = layer_inputs(network, inputs)
    loss, grad = _backprop_output_layer(
        activations[-1], tensors[-1], rows, labels, weights, on_grad
    )
    embedding_buckets = inputs.content_bucket, inputs.author_bucket
    for depth in reversed(range(len(activations) - 1)):
        tensor_index = len(embedding_buckets) + depth
        delta = grad[:, :-1] * (activations[depth + 1][:, :-1] > 0)
        grad = delta @ (
            tensors[tensor_index]
            if depth
            else tensors[tensor_index][
                :, : CONTENT_EMBEDDING_DIM + AUTHOR_EMBEDDING_DIM
            ]
        )
        on_grad(tensor_index, slice(None), delta.T @ activations[depth])
    input_grads = np.hsplit(
        grad, [CONTENT_EMBEDDING_DIM, CONTENT_EMBEDDING_DIM + AUTHOR_EMBEDDING_DIM]
    )
    for tensor_index, (buckets, input_grad) in enumerate(
        zip(embedding_buckets, input_grads)
    ):
        unique_buckets, inverse_indices = np.unique(buckets, return_inverse=True)
        bucket_grads = np.zeros_like(input_grad[: len(unique_buckets)])
        np.add.at(bucket_grads, inverse_indices, input_grad)
        on_grad(tensor_index, np.s_[unique_buckets, :-1], bucket_grads)
    return loss


def _backprop_output_layer(
    hidden: np.ndarray,
    units: np.ndarray,
    rows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    on_grad: GradientCallback,
) -> tuple[float, np.ndarray]:
    """Pass the output layer's gradient to ``on_grad``. Return the loss and the gradient of the ``hidden`` activations.

    The softmax is exact, though only one block of classes is in memory. The first pass computes each row's softmax
    denominator. The second visits the blocks in reverse, reusing the one that is still in memory.
    """
    block_size = (
        min(CLASSES_PER_PRODUCT, CACHED_CLASSES)
        if len(units) > CLASSES_PER_PRODUCT
        else len(units)
    )
    blocks = [
        slice(start, start + block_size) for start in range(0, len(units), block_size)
    ]
    row_max = np.full(len(hidden), -np.inf, hidden.dtype)
    sum_exp = np.zeros(len(hidden), hidden.dtype)
    for block in blocks:
        logits = hidden @ units[block].T
        prev_max = row_max
        row_max = np.maximum(row_max, logits.max(axis=1))
        exp_logits = _exp_shifted_logits(logits, row_max)
        sum_exp = sum_exp * np.exp(prev_max - row_max) + exp_logits @ np.ones(
            exp_logits.shape[1], exp_logits.dtype
        )
    loss = weights @ (
        (row_max + np.log(sum_exp))[rows]
        - np.einsum("ij,ij->i", hidden[rows], units[labels])
    )

    # The logit gradient is scale * exp_logits. Scaling the narrow matrices instead saves a pass over the wide one.
    scale = (np.bincount(rows, weights) / sum_exp).astype(exp_logits.dtype)
    hidden_grad = np.zeros_like(hidden)
    scaled_hidden = hidden * scale[:, None]
    label_terms = (weights / scale[rows]).astype(exp_logits.dtype)
    for block in reversed(blocks):
        if block != blocks[-1]:
            exp_logits = _exp_shifted_logits(hidden @ units[block].T, row_max)
        in_block = (block.start <= labels) & (labels < block.stop)
        np.subtract.at(
            exp_logits,
            (rows[in_block], labels[in_block] - block.start),
            label_terms[in_block],
        )
        hidden_grad += exp_logits @ units[block]
        on_grad(-1, block, exp_logits.T @ scaled_hidden)
    return float(loss), hidden_grad * scale[:, None]


def _exp_shifted_logits(logits: np.ndarray, row_max: np.ndarray) -> np.ndarray:
    """Compute ``exp(logits - row_max)`` in place, clipping exponents below ``MIN_EXPONENT``."""
    logits -= row_max[:, None]
    if logits.min() < MIN_EXPONENT:
        logits.clip(MIN_EXPONENT, 0, out=logits)
    return np.exp(logits, out=logits)


def adagrad_step(
    parameters: np.ndarray,
    accumulators: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    """Update parameters and accumulators in place (Duchi, Hazan and Singer, 2011)."""
    for start in range(0, len(parameters), VALUES_PER_UPDATE):
        chunk = slice(start, start + VALUES_PER_UPDATE)
        accumulators[chunk] += gradient[chunk] * gradient[chunk]
        parameters[chunk] -= (
            learning_rate * gradient[chunk] / np.sqrt(accumulators[chunk])
        )
