"""Tree aggregation of one NumPy vector per partition, used in each step of iterative jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from nextpick.functions.matrices import to_list_array, to_matrix
from nextpick.runtime import checkpoint

FAN_IN = 16
VALUES_PER_PIECE = 1 << 19
MAX_COLLECTED_VALUES = 1 << 24


def sum_over_partitions(
    rows: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch], Any], np.ndarray],
    shared: Any,
    size: int,
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum ``summarize(batches, shared)``, a vector of length ``size`` and type ``dtype``, over all partitions.

    ``shared`` is broadcast, so it must not grow with ``rows``. Vectors are tree-aggregated in chunks, so no task
    receives more than ``FAN_IN`` chunks, and no job returns more than ``MAX_COLLECTED_VALUES``. The summation
    order is fixed, so the same partitions give bitwise-identical results. ``rows`` should be materialized.
    """
    broadcast = rows.sparkSession.sparkContext.broadcast(shared)
    schema = f"part long, start long, values array<{'float' if dtype == np.float32 else 'double'}>"

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = np.asarray(summarize(batches, broadcast.value), dtype)
        partition_id = TaskContext.get().partitionId()
        for start in range(0, size, VALUES_PER_PIECE):
            values = to_list_array(vector[None, start : start + VALUES_PER_PIECE])
            yield pa.record_batch(
                {"part": [partition_id], "start": [start], "values": values}
            )

    def sum_chunks(group: pa.Table) -> pa.Table:
        total = (
            to_matrix(group.sort_by("part")["values"])
            .sum(axis=0, keepdims=True)
            .astype(dtype)
        )
        return pa.table(
            {
                "part": group["parent"][:1],
                "start": group["start"][:1],
                "values": to_list_array(total),
            }
        )

    partial_sums = rows.mapInArrow(summarize_partition, schema)
    num_partials = rows.rdd.getNumPartitions()
    while num_partials > FAN_IN or (
        num_partials > 1 and num_partials * size > MAX_COLLECTED_VALUES
    ):
        partial_sums = partial_sums.withColumn("parent", floor(col("part") / FAN_IN))
        partial_sums = partial_sums.groupBy("parent", "start").applyInArrow(
            sum_chunks, schema
        )
        num_partials = -(-num_partials // FAN_IN)

    result = np.zeros(size, dtype)
    try:
        for split in _split_for_collect(partial_sums, size):
            collected = split.toArrow().sort_by("part")
            for start, values in zip(
                collected["start"].to_pylist(), collected["values"]
            ):
                result[start : start + len(values)] += values.values.to_numpy()
    finally:
        broadcast.destroy()
    return result


def _split_for_collect(chunks: DataFrame, size: int) -> list[DataFrame]:
    if size <= MAX_COLLECTED_VALUES:
        return [chunks]
    checkpointed = checkpoint(chunks)
    offsets = range(0, size, MAX_COLLECTED_VALUES)
    return [
        checkpointed.filter(
            col("start").between(start, start + MAX_COLLECTED_VALUES - 1)
        )
        for start in offsets
    ]
