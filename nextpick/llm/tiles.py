"""Pairwise comparison within groups of any size, using bounded tiles instead of materializing pairs as rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, greatest, least, lit, sequence

from nextpick.llm.batches import group_start_mask, rebatch_by_group

# A task compares a pair of blocks in tiles of at most TILE_ROWS x TILE_ROWS.
TILE_ROWS = 512
# Block size for wide rows.
BLOCK_ROWS = 512

_TILE_KEY = ("group", "low", "high")

# Takes a batch and its tiles, each a pair of row slices. For a diagonal tile, both slices are the same.
TileFunction = Callable[
    [pa.RecordBatch, list[tuple[slice, slice]]], Iterator[pa.RecordBatch]
]


def map_tiles(
    df: DataFrame,
    block: Column,
    num_partners: Column,
    tile_fn: TileFunction,
    schema: str,
) -> DataFrame:
    """Apply ``tile_fn`` to pairs of blocks within each ``group``.

    Each row belongs to ``block`` and is paired with blocks 0 to ``num_partners - 1``. Rows are partitioned by block
    pair, which spreads a large group across many tasks. The partition count is set explicitly because data size
    underestimates the compute cost.
    """
    exploded = df.withColumn("block", block).withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    tiled = exploded.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEY):
            results = list(tile_fn(batch, list(_iter_tiles(batch))))
            if results:
                yield pa.concat_batches(results)

    sorted_df = (
        tiled.drop("partner")
        .repartition(num_partitions, *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
    )
    return sorted_df.mapInArrow(process_partition, schema)


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple[slice, slice]]:
    block, low, high = (np.asarray(batch[name]) for name in ("block", "low", "high"))
    for start, end in pairwise(
        [*np.flatnonzero(group_start_mask(batch, _TILE_KEY)).tolist(), batch.num_rows]
    ):
        high_start = start + int(np.searchsorted(block[start:end], high[start]))
        if low[start] != high[start]:
            yield from product(
                _split_range(start, high_start), _split_range(high_start, end)
            )
        elif end - start > 1:
            yield from combinations_with_replacement(_split_range(start, end), 2)


def _split_range(start: int, end: int) -> list[slice]:
    return [
        slice(offset, min(offset + TILE_ROWS, end))
        for offset in range(start, end, TILE_ROWS)
    ]
