"""A network stored as DataFrames, together with the vocabularies that define its classes and buckets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_size,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    create_map,
    exists,
    lit,
    size,
    when,
)

from nextpick.functions.matrices import to_list_array
from nextpick.network.layers import (
    HIDDEN_UNITS,
    ROWS_PER_INIT_CHUNK,
    Network,
    Shape,
    init_parameter_chunk,
)
from nextpick.operators.text_vectors import WORD_VECTOR_WIDTH
from nextpick.operators.vocabulary import vocabulary_sizes
from nextpick.runtime import run_concurrently

TENSOR_SCHEMA = "tensor string, row_no bigint, weights array<double>, bias double"


class ModelError(ValueError):
    """Raised when a model is incomplete or its tensors do not match its vocabularies."""


@dataclass(frozen=True)
class Model:
    """A DataFrame-backed network. ``weights`` follows ``TENSOR_SCHEMA``, with one row per unit or bucket."""

    shape: Shape
    weights: DataFrame
    vocabularies: DataFrame

    @classmethod
    def from_tables(
        cls,
        weights: DataFrame,
        vocabularies: DataFrame,
        hidden_units: Sequence[int] = HIDDEN_UNITS,
        title_width: int = WORD_VECTOR_WIDTH,
        added_classes: int = 0,
    ) -> Model:
        """Build a model, validating that its tensors exactly match the vocabularies and layer sizes."""
        checks = partial(vocabulary_sizes, vocabularies), partial(
            _describe_tensor_shapes, weights
        )
        vocab_sizes, actual = run_concurrently(weights.sparkSession, *checks)
        shape = Shape(
            **vocab_sizes,
            hidden_units=tuple(hidden_units),
            title_width=title_width,
            added_classes=added_classes,
        )
        expected = {
            name: f"{rows} x {width}" for name, (rows, width) in shape.tensors.items()
        }
        mismatches = [
            f"{name} is {actual.get(name, 'absent')} but should be {expected.get(name, 'absent')}"
            for name in expected | actual
            if actual.get(name) != expected.get(name)
        ]
        if mismatches:
            raise ModelError(
                f"The weights do not fit the vocabularies: {'; '.join(mismatches)}"
            )
        double_columns = col("weights").cast("array<double>"), col("bias").cast(
            "double"
        )
        return cls(
            shape, weights.select("tensor", "row_no", *double_columns), vocabularies
        )

    @classmethod
    def from_network(cls, network: Network, vocabularies: DataFrame) -> Model:
        """Build a model from an in-memory network."""
        weights_table = pa.table(
            matrices_to_rows(network.shape, network.shape.views(network.parameters))
        )
        return cls(
            network.shape,
            vocabularies.sparkSession.createDataFrame(weights_table),
            vocabularies,
        )

    @classmethod
    def fresh(cls, shape: Shape, vocabularies: DataFrame, seed: int) -> Model:
        """Create an untrained model. Weights are initialized on the executors and depend only on the shape and seed."""

        def init_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk_index in (
                chunk_index
                for batch in batches
                for chunk_index in batch["id"].to_pylist()
            ):
                yield matrices_to_rows(
                    shape,
                    init_parameter_chunk(shape, seed, chunk_index),
                    chunk_index * ROWS_PER_INIT_CHUNK,
                )

        num_chunks = shape.stretches(ROWS_PER_INIT_CHUNK)
        weights = vocabularies.sparkSession.range(
            num_chunks, numPartitions=num_chunks
        ).mapInArrow(init_chunks, TENSOR_SCHEMA)
        return cls(shape, weights, vocabularies)

    def with_classes(self, count: int, vocabularies: DataFrame, seed: int) -> Model:
        """Return a model with ``count`` newly initialized output units appended. ``vocabularies`` must include them."""
        old_shape = self.shape
        shape = old_shape._replace(
            content_ids=old_shape.content_ids + count,
            added_classes=old_shape.added_classes + count,
        )
        is_new_unit = (col("tensor") == "logits") & (
            col("row_no") >= old_shape.content_ids
        )
        new_units = Model.fresh(shape, vocabularies, seed).weights.filter(is_new_unit)
        return Model(shape, self.weights.unionByName(new_units), vocabularies)

    def network(self) -> Network:
        """Collect the weights to the driver as an in-memory network."""
        matrices = self._collect(list(self.shape.tensors))
        return Network(
            self.shape, np.concatenate([matrix.ravel() for matrix in matrices])
        )

    def hidden_layers(self) -> list[np.ndarray]:
        """Collect only the ReLU layers, which do not grow with the number of articles."""
        return self._collect(
            [name for name in self.shape.tensors if name.startswith("hidden")]
        )

    def tensor(self, name: str) -> DataFrame:
        """Return the ``(row_no, weights, bias)`` rows of one tensor."""
        return self.weights.filter(col("tensor") == name).drop("tensor")

    def describe(self) -> DataFrame:
        """Return each tensor's actual and expected shape, and the sum of its absolute values as a checksum."""
        l1_norm = aggregate(
            "weights", F.abs("bias"), lambda acc, weight: acc + F.abs(weight)
        )
        map_args = (
            lit(item)
            for name, dims in self.shape.tensors.items()
            for item in (name, list(dims))
        )
        expected_shape = create_map(*map_args)[col("tensor")].cast("array<bigint>")
        return self.weights.groupBy("tensor").agg(
            F.count("*").alias("row_count"),
            F.max(size("weights")).cast("long").alias("width"),
            expected_shape[0].alias("expected_rows"),
            expected_shape[1].alias("expected_width"),
            F.sum(l1_norm).alias("abs_sum"),
        )

    def _collect(self, names: list[str]) -> list[np.ndarray]:
        return rows_to_matrices(
            self.shape, self.weights.filter(col("tensor").isin(names)).toArrow(), names
        )


def _describe_tensor_shapes(weights: DataFrame) -> dict[str, str]:
    """Return each tensor's shape as 'rows x width', or the reason it is invalid."""
    row_no = col("row_no")
    width = coalesce(array_size("weights"), lit(0))
    has_non_finite = exists(
        array_append("weights", col("bias")),
        lambda x: x.isNull() | ~(F.abs(x) < float("inf")),
    )
    num_rows = F.count("*")
    description = (
        when(
            (F.min(row_no) != 0)
            | (F.max(row_no) != num_rows - 1)
            | (count_distinct(row_no) != num_rows),
            "misnumbered",
        )
        .when(F.min(width) != F.max(width), "ragged")
        .when(bool_or(has_non_finite), "not finite")
        .otherwise(concat_ws(" x ", num_rows, F.max(width)))
    )
    return dict(weights.groupBy("tensor").agg(description).collect())


def matrices_to_rows(
    shape: Shape, matrices: Sequence[np.ndarray], row_offset: int = 0
) -> pa.RecordBatch:
    """Convert one matrix per tensor, with the bias last, to ``TENSOR_SCHEMA`` rows numbered from ``row_offset``."""
    batches = [
        pa.record_batch(
            {
                "tensor": pa.repeat(name, len(matrix)),
                "row_no": row_offset + np.arange(len(matrix)),
                "weights": to_list_array(matrix[:, :-1].astype(np.float64)),
                "bias": matrix[:, -1].astype(np.float64),
            }
        )
        for name, matrix in zip(shape.tensors, matrices)
    ]
    return pa.concat_batches(batches)


def rows_to_matrices(
    shape: Shape, rows: pa.Table, names: Sequence[str]
) -> list[np.ndarray]:
    """Convert the rows of the named tensors to matrices. This is the inverse of :func:`matrices_to_rows`."""
    sorted_rows, matrices = rows.sort_by("row_no"), []
    for name in names:
        tensor_rows = sorted_rows.filter(pc.field("tensor") == name)
        weights = np.asarray(pc.list_flatten(tensor_rows["weights"])).reshape(
            tensor_rows.num_rows, shape.tensors[name][1]
        )
        matrices.append(np.column_stack([weights, tensor_rows["bias"]]))
    return matrices
