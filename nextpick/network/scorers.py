"""Batch inference on encoded articles, in double precision.

A row of logits is as wide as the catalogue, so tasks immediately reduce it to the few values that a job needs.
The two scorers give the same results: one broadcasts the network, the other handles networks too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    desc,
    exp,
    flatten,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    sort_array,
    struct,
    zip_with,
)
from pyspark.sql.types import StructType

from nextpick.functions.matrices import (
    top_k_per_row,
    count_above,
    slice_batch,
    variable_top_k_per_row,
    explode_lists,
    to_list_array,
    to_matrix,
)
from nextpick.network.features import with_features
from nextpick.network.layers import Inputs, Network, layer_inputs, forward_hidden_layers
from nextpick.network.model import Model
from nextpick.operators.blocks import explode_block_ids, map_blocks
from nextpick.operators.joins import get_broadcast_threshold, lookup
from nextpick.operators.ordering import top_k
from nextpick.operators.vocabulary import UNKNOWN_LABEL
from nextpick.runtime import checkpoint

CLASSES_PER_BLOCK = 50_000

# Bound on the difference between two summation orders of the same logit, relative to the magnitude of its terms.
SUMMATION_TOLERANCE = 1e-12


class Logits(NamedTuple):
    """Logit ``values``, with the activations (``signals``) and output weights (``units``) that produced them.

    The last column of ``units`` is the bias, and the last column of ``signals`` is all ones.
    """

    values: np.ndarray
    signals: np.ndarray
    units: np.ndarray

    def log_softmax(self, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the log-probabilities of the given (row, class) pairs, normalized over these units."""
        shifted = self.values - self.values.max(axis=1, keepdims=True)
        selected = shifted[rows, classes]
        return selected - np.log(np.exp(shifted, out=shifted).sum(axis=1))[rows]

    def summed_in_order(
        self, rows: np.ndarray | int, classes: np.ndarray
    ) -> np.ndarray:
        """Compute logits by sequential summation, so the result is bitwise identical wherever it runs."""
        return np.cumsum(self.signals[rows] * self.units[classes], axis=1)[:, -1]

    def strictly_above(
        self, rows: np.ndarray, targets: np.ndarray, among_units: np.ndarray | bool
    ) -> np.ndarray:
        """Count the logits in each target's row that are strictly greater than the target.

        ``targets`` are sequentially summed class logits, and ``rows`` must be in ascending order. A matrix product
        has no fixed summation order, so other logits very close to the target are recomputed sequentially.
        ``among_units`` indicates whether the target's own class is one of these units.
        """
        tolerance = (
            SUMMATION_TOLERANCE
            * (np.abs(self.signals) @ np.abs(self.units).max(axis=0))[rows]
        )
        bounds = np.column_stack([targets - tolerance, targets + tolerance])
        num_close_or_above, num_above = count_above(self.values, rows, bounds).T
        for i in np.flatnonzero(num_close_or_above > num_above + among_units):
            row_logits, (low, high) = self.values[rows[i]], bounds[i]
            near_ties = np.flatnonzero((low < row_logits) & (row_logits <= high))
            num_above[i] += (
                self.summed_in_order(rows[i], near_ties) > targets[i]
            ).sum()
        return num_above


# Takes a batch and its logits; returns the source row index of each output row, and the new columns.
LogitsReducer = Callable[[pa.RecordBatch, Logits], tuple[np.ndarray, list]]

# Number of classes to rank: a constant for all rows, or the name of a column with a per-row value.
TopKSpec = int | str


class Scorer:
    """Base class for scorers. When used as a context manager, it destroys its broadcast variables on exit."""

    def __init__(self) -> None:
        self._broadcasts: list[Broadcast] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        while self._broadcasts:
            self._broadcasts.pop().destroy()

    def _broadcast(self, spark: SparkSession, value: object) -> Broadcast:
        self._broadcasts.append(broadcast_var := spark.sparkContext.broadcast(value))
        return broadcast_var


class BroadcastScorer(Scorer):
    """A scorer that broadcasts the whole network to the executors."""

    def __init__(self, network: Network):
        super().__init__()
        self._network = network

    def score_logits(self, encoded: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the ``logits`` of all classes. Intended for inspecting a few rows."""

        def emit_logits(
            batch: pa.RecordBatch, logits: Logits
        ) -> tuple[np.ndarray, list]:
            return np.arange(batch.num_rows), [to_list_array(logits.values)]

        return self._reduce(encoded, keep, emit_logits, "logits array<double>")

    def top_classes(
        self, encoded: DataFrame, keep: Sequence[str], k: TopKSpec
    ) -> DataFrame:
        """Return each row's top ``k`` classes as ``(place, class_no, logit, probability)``.

        Ties are broken by ascending class number.
        """

        def select_top_k(
            batch: pa.RecordBatch, logits: Logits
        ) -> tuple[np.ndarray, list]:
            rows, classes, ranks = _select_top_k_logits(batch, logits, k)
            return rows, [
                ranks,
                classes,
                logits.values[rows, classes],
                np.exp(logits.log_softmax(rows, classes)),
            ]

        result_ddl = "place long, class_no long, logit double, probability double"
        return self._reduce(
            encoded, keep, select_top_k, result_ddl, reads=_top_k_columns(k)
        )

    def score_labels(self, labelled: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``(label_no, examples, loss, label_rank, correct)`` for each entry of the articles' ``labels``.

        Tied classes share the minimum rank. The three metrics are null for unknown labels.
        """

        def compute_metrics(
            batch: pa.RecordBatch, logits: Logits
        ) -> tuple[np.ndarray, list]:
            rows, entries = explode_lists(batch["labels"])
            labels = np.asarray(entries.field("label_no"))
            metrics = [
                np.abs(logits.log_softmax(rows, labels)),
                1
                + logits.strictly_above(
                    rows, logits.summed_in_order(rows, labels), among_units=True
                ),
                logits.values.argmax(axis=1)[rows] == labels,
            ]
            masked_metrics = [
                pa.array(values, mask=labels == UNKNOWN_LABEL) for values in metrics
            ]
            return rows, [labels, entries.field("examples"), *masked_metrics]

        result_ddl = "label_no long, examples long, loss double, label_rank long, correct boolean"
        return self._reduce(
            labelled, keep, compute_metrics, result_ddl, reads=["labels"]
        )

    def _reduce(
        self,
        encoded: DataFrame,
        keep: Sequence[str],
        reducer: LogitsReducer,
        result_ddl: str,
        reads: Sequence[str] = (),
    ) -> DataFrame:
        shape = self._network.shape
        parameters = self._broadcast(encoded.sparkSession, self._network.parameters)
        schema = StructType(
            [*(encoded.schema[name] for name in keep), *StructType.fromDDL(result_ddl)]
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            network = Network(shape, parameters.value.astype(np.float64, copy=False))
            compute_logits = _build_output_layer(shape.views(network.parameters)[-1])
            for batch in batches:
                for chunk in slice_batch(batch, shape.content_ids):
                    rows, columns = reducer(
                        chunk,
                        compute_logits(layer_inputs(network, Inputs.of(chunk))[-1]),
                    )
                    yield pa.record_batch(
                        [*(chunk[name].take(rows) for name in keep), *columns],
                        names=schema.names,
                    )

        return encoded.select(
            *dict.fromkeys([*keep, *reads, *Inputs._fields])
        ).mapInArrow(score_batches, schema)


class BlockScorer(Scorer):
    """A scorer that keeps the tensors that grow with the catalogue in DataFrames.

    Embeddings are looked up by joins, the output layer is scored in blocks of classes, and Spark merges the
    per-block results. Only the hidden layers are broadcast.
    """

    def __init__(self, model: Model, classes_per_block: int = CLASSES_PER_BLOCK):
        super().__init__()
        self._model = model
        self._block_size = classes_per_block

    def score_logits(self, encoded: DataFrame, keep: Sequence[str]) -> DataFrame:
        """See :meth:`BroadcastScorer.score_logits`."""

        def emit_logits(
            batch: pa.RecordBatch, logits: Logits
        ) -> tuple[np.ndarray, list]:
            return np.arange(batch.num_rows), [
                batch["block"],
                to_list_array(logits.values),
            ]

        activations = self._signals(encoded, keep)
        block_logits = self._reduce(
            activations.select("_row", "signal"),
            emit_logits,
            "block long, logits array<double>",
        )
        all_logits = flatten(
            sort_array(collect_list(struct("block", "logits")))["logits"]
        )
        return activations.join(
            block_logits.groupBy("_row").agg(all_logits.alias("logits")), "_row"
        ).select(*keep, "logits")

    def top_classes(
        self, encoded: DataFrame, keep: Sequence[str], k: TopKSpec
    ) -> DataFrame:
        """See :meth:`BroadcastScorer.top_classes`."""
        activations = self._signals(
            encoded, list(dict.fromkeys([*keep, *_top_k_columns(k)]))
        )
        return (
            activations.select("_row", *keep)
            .join(self._best(activations, k), "_row")
            .drop("_row")
        )

    def score_labels(self, labelled: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """See :meth:`BroadcastScorer.score_labels`."""
        activations = self._signals(labelled, [*keep, "labels"])
        entries = activations.select("_row", "signal", *keep, inline("labels"))
        label_units = lookup(
            entries,
            self._model.tensor("logits").withColumnRenamed("row_no", "label_no"),
            "label_no",
        )
        terms = zip_with(
            "signal", "weights", lambda activation, weight: activation * weight
        )
        logit = aggregate(terms, lit(0.0), lambda acc, term: acc + term) + col("bias")
        block_size = self._block_size
        labels = checkpoint(
            label_units.select(
                "_row", *keep, "label_no", "examples", logit.alias("label_logit")
            )
        )

        def count_higher_logits(
            batch: pa.RecordBatch, logits: Logits
        ) -> tuple[np.ndarray, list]:
            rows, targets = explode_lists(batch["targets"])
            classes, label_logits = (
                np.asarray(targets.field(name)) for name in ("label_no", "label_logit")
            )
            in_block = classes // block_size == batch["block"][0].as_py()
            return rows, [classes, logits.strictly_above(rows, label_logits, in_block)]

        known_labels = labels.dropna(subset="label_logit").groupBy("_row")
        targets = known_labels.agg(
            collect_list(struct("label_no", "label_logit")).alias("targets")
        )
        targets = checkpoint(targets.join(activations.select("_row", "signal"), "_row"))
        block_counts = self._reduce(
            targets, count_higher_logits, "label_no long, above long"
        )
        ranks = block_counts.groupBy("_row", "label_no").agg(
            (F.sum("above") + 1).alias("label_rank")
        )
        scored_labels = labels.join(
            ranks.join(self._best(activations, 1), "_row"), ["_row", "label_no"], "left"
        )
        loss = F.abs(col("logit") - col("label_logit") - log("probability")).alias(
            "loss"
        )
        is_correct = (col("class_no") == col("label_no")).alias("correct")
        return scored_labels.select(
            *keep, "label_no", "examples", loss, "label_rank", is_correct
        )

    def _signals(self, encoded: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, the last hidden layer's activations as ``signal``, and a unique ``_row`` id."""
        layers = self._broadcast(encoded.sparkSession, self._model.hidden_layers())

        @arrow_udf("array<double>")
        def compute_activations(features: pa.Array) -> pa.Array:
            return to_list_array(
                forward_hidden_layers([to_matrix(features)], layers.value)[-1][:, :-1]
            )

        activations = with_features(encoded, self._model).select(
            *keep, compute_activations("features").alias("signal")
        )
        return checkpoint(activations.withColumn("_row", monotonically_increasing_id()))

    def _best(self, activations: DataFrame, k: TopKSpec) -> DataFrame:
        block_size = self._block_size

        def select_top_k(
            batch: pa.RecordBatch, logits: Logits
        ) -> tuple[np.ndarray, list]:
            rows, classes, ranks = _select_top_k_logits(batch, logits, k)
            # Store the block's softmax denominator only on its top class, relative to that class's exp(logit).
            sum_exp = np.exp(
                -logits.log_softmax(rows, classes),
                out=np.zeros(len(rows)),
                where=ranks == 1,
            )
            # Classes with equal weights must tie across blocks, so their logits are summed in the same order.
            sequential_logits = logits.summed_in_order(rows, classes)
            return rows, [
                classes + batch["block"][0].as_py() * block_size,
                sequential_logits,
                sum_exp,
            ]

        queries = activations.select("_row", "signal", *_top_k_columns(k))
        candidates = self._reduce(
            queries, select_top_k, "class_no long, logit double, odds double"
        )
        if isinstance(k, str):
            candidates = candidates.join(queries.drop("signal"), "_row")
        row_window = Window.partitionBy("_row")
        scaled = candidates.withColumn(
            "scale", exp(col("logit") - F.max("logit").over(row_window))
        )
        probability = col("scale") / F.sum(col("scale") * col("odds")).over(row_window)
        limit = col(k) if isinstance(k, str) else k
        ranked = top_k(
            scaled.withColumn("probability", probability),
            ["_row"],
            [desc("logit"), "class_no"],
            limit,
        )
        return ranked.select("_row", "place", "class_no", "logit", "probability")

    def _reduce(
        self, df: DataFrame, reducer: LogitsReducer, result_ddl: str
    ) -> DataFrame:
        schema = f"_row long, {result_ddl}"
        column_names = StructType.fromDDL(schema).names

        def score_block(
            batch: pa.RecordBatch, block: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            block = block.sort_by("row_no")
            compute_logits = _build_output_layer(
                np.column_stack([to_matrix(block["weights"]), block["bias"]])
            )
            for chunk in slice_batch(batch, block.num_rows):
                activations = np.column_stack(
                    [to_matrix(chunk["signal"]), np.ones(chunk.num_rows)]
                )
                rows, columns = reducer(chunk, compute_logits(activations))
                yield pa.record_batch(
                    [chunk["_row"].take(rows), *columns], names=column_names
                )

        num_blocks = -(-self._model.shape.content_ids // self._block_size)
        units = self._model.tensor("logits").withColumn(
            "block", floor(col("row_no") / self._block_size)
        )
        num_pairs = df.count() * self._model.shape.content_ids
        return map_blocks(
            df.withColumn("block", explode_block_ids(num_blocks)),
            units,
            score_block,
            schema,
            num_pairs,
        )


def create_scorer(model: Model) -> Scorer:
    """Return a broadcast scorer if the model is within the broadcast threshold, otherwise a block scorer."""
    can_broadcast = model.shape.size * np.float64().itemsize <= get_broadcast_threshold(
        model.weights.sparkSession
    )
    return BroadcastScorer(model.network()) if can_broadcast else BlockScorer(model)


def _top_k_columns(k: TopKSpec) -> list[str]:
    return [k] if isinstance(k, str) else []


def _select_top_k_logits(
    batch: pa.RecordBatch, logits: Logits, k: TopKSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        variable_top_k_per_row(logits.values, np.asarray(batch[k]))
        if isinstance(k, str)
        else top_k_per_row(logits.values, k)
    )


def _build_output_layer(weights: np.ndarray) -> Callable[[np.ndarray], Logits]:
    """Return a function that maps activations to logits.

    Weight rows are deduplicated: classes with equal weights must tie exactly, which a matrix product does not guarantee.
    """
    unique_weights, inverse_indices = np.unique(weights, axis=0, return_inverse=True)
    if len(unique_weights) == len(weights):
        return lambda activations: Logits(activations @ weights.T, activations, weights)
    return lambda activations: Logits(
        (activations @ unique_weights.T)[:, inverse_indices], activations, weights
    )
