"""Score rows against catalog blocks using matrix multiplication, without materializing a cross join."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    xxhash64,
)

from nextpick.operators.joins import lookup, measure_for_broadcast
from nextpick.runtime import checkpoint

ROWS_PER_TASK = 50_000

# Target number of pairs scored per task. Exceeded when the task count is capped to limit scheduler overhead.
PAIRS_PER_TASK = 1 << 29
MAX_TASKS = 1 << 17

# Takes a batch of rows from one block and the entire matching catalog block, and yields result batches.
BlockFunction = Callable[[pa.RecordBatch, pa.RecordBatch], Iterator[pa.RecordBatch]]


def hash_block_id(item: Column | str, num_blocks: Column | int) -> Column:
    """Return an item's block ID in a catalog hash-partitioned into ``num_blocks`` blocks."""
    return pmod(xxhash64(item), lit(num_blocks))


def explode_block_ids(num_blocks: int) -> Column:
    """Explode each row into one row per block ID."""
    return explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))


def map_blocks(
    df: DataFrame, catalog: DataFrame, func: BlockFunction, schema: str, pairs: int
) -> DataFrame:
    """Apply ``func`` to batches of ``df`` and the catalog entries with the same ``block``.

    The caller must bound the catalog block size; ``df`` may have any number of rows per block. The catalog is
    broadcast if it fits the broadcast threshold. Otherwise it is shuffled, with each block replicated once per
    ``ROWS_PER_TASK`` matching rows. In both cases, input rows and results are streamed through the task.

    Small inputs can be compute-heavy, so parallelism is based on ``pairs``, the estimated (row, entry) pair count.
    """
    num_tasks = min(
        max(pairs // PAIRS_PER_TASK, df.sparkSession.sparkContext.defaultParallelism),
        MAX_TASKS,
    )
    catalog_df, can_broadcast = measure_for_broadcast(catalog)
    if can_broadcast:
        return _map_broadcast(df.repartition(num_tasks), catalog_df, func, schema)
    return _map_shuffled(df, catalog_df, func, schema, num_tasks)


def _group_batch_by(
    batch: pa.RecordBatch, column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each distinct value of ``column`` with its rows, in ascending order."""
    sort_indices = pc.sort_indices(batch[column])
    offset = 0
    for group in batch[column].take(sort_indices).value_counts().to_pylist():
        yield group["values"], batch.take(sort_indices.slice(offset, group["counts"]))
        offset += group["counts"]


def _map_broadcast(
    df: DataFrame, catalog: DataFrame, func: BlockFunction, schema: str
) -> DataFrame:
    arrow_table = catalog.toArrow()
    blocks_by_id = (
        dict(_group_batch_by(pa.concat_batches(arrow_table.to_batches()), "block"))
        if arrow_table.num_rows
        else {}
    )
    broadcast_blocks = df.sparkSession.sparkContext.broadcast(blocks_by_id)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block_rows in _group_batch_by(batch, "block"):
                if block_id in broadcast_blocks.value:
                    yield from func(block_rows, broadcast_blocks.value[block_id])

    return (
        df.sortWithinPartitions("block") if len(blocks_by_id) > 1 else df
    ).mapInArrow(process_partition, schema)


def _map_shuffled(
    df: DataFrame, catalog: DataFrame, func: BlockFunction, schema: str, num_tasks: int
) -> DataFrame:
    packed_df = checkpoint(
        df.select(
            "block", struct("*").alias("row"), monotonically_increasing_id().alias("id")
        )
    )
    slice_counts = packed_df.groupBy("block").agg(
        ceil(count("*") / ROWS_PER_TASK).alias("slices")
    )
    # A work unit is one slice of a block's rows. Its ID stores the block ID in the upper 32 bits.
    base_unit_id = shiftleft(col("block").cast("long"), 32)
    salted_df = lookup(packed_df, slice_counts, "block").select(
        (base_unit_id + pmod(xxhash64("id"), "slices")).alias("unit"), "row"
    )
    entries = lookup(
        catalog.select("block", struct("*").alias("entry")),
        slice_counts,
        "block",
        "inner",
    )
    replicated_df = entries.select(
        explode(sequence(base_unit_id, base_unit_id + col("slices") - 1)).alias("unit"),
        "entry",
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _group_batch_by(batch, "unit")
        )
        for _, unit_chunks in groupby(chunks, key=itemgetter(0)):
            catalog_chunks = []
            for _, chunk in unit_chunks:
                catalog_chunks.append(chunk["entry"].drop_null())
                block_rows = chunk["row"].drop_null()
                if len(block_rows) and len(catalog_chunks[0]):
                    yield from func(
                        pa.record_batch(block_rows),
                        pa.record_batch(pa.concat_arrays(catalog_chunks)),
                    )

    # Within each work unit, catalog entries sort before the input rows.
    work_units = salted_df.unionByName(
        replicated_df, allowMissingColumns=True
    ).repartition(num_tasks, "unit")
    return work_units.sortWithinPartitions("unit", col("row").isNotNull()).mapInArrow(
        process_partition, schema
    )
