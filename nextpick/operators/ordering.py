"""Ranking, deduplication and row numbering operators that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from nextpick.operators.joins import build_key_bitmap, lookup, filter_by_key_bitmap
from nextpick.runtime import checkpoint

# Broadcast run offsets up to this size (about a million runs), because a shuffle would lose the sort order.
MAX_OFFSET_BYTES = 64 << 20


def top_k(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int | Column,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark limits each group to ``k`` rows per task before the shuffle, so large groups are not a bottleneck.
    """
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    ranked = rows.withColumn("place", rank).filter(col("place") <= k)
    return ranked.withColumn("place", col("place").cast("long"))


def latest(rows: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Return one row per key with the highest ``version``. Duplicates are partially aggregated before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest_rows = rows.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*version)).alias("_row")
    )
    return latest_rows.select(*keys, "_row.*").select(*rows.columns)


def deduplicate_wide_rows(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`latest`, optimized for wide rows with mostly unique keys.

    Only the keys and the rows with a duplicate key are shuffled. ``rows`` is read three times, once for its keys
    alone, and must be deterministic.
    """
    duplicate_keys = build_key_bitmap(
        rows.groupBy(*keys).agg(count("*").alias("_rows")).filter(col("_rows") > 1),
        keys,
    )
    return filter_by_key_bitmap(rows, duplicate_keys, keys, "anti").union(
        latest(filter_by_key_bitmap(rows, duplicate_keys, keys), keys, version)
    )


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    restart: str | None = None,
) -> DataFrame:
    """Add 0-based row numbers in the given order, using a range-partitioned sort instead of a global window.

    Numbering restarts for each value of ``restart``, a low-cardinality column with no nulls.
    """
    order_by = [restart, *order_by] if restart else order_by
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return number_sorted_runs(
        sorted_rows.withColumn("_range", spark_partition_id()),
        ["_range"],
        output_column,
        restart,
    ).drop("_range")


def number_sorted_runs(
    rows: DataFrame,
    run_keys: Sequence[str],
    output_column: str,
    restart: str | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Number rows that are already sorted within each run: a partition or file split identified by ``run_keys``.

    If ``only`` is given, non-matching rows are counted but neither checkpointed nor returned. The cumulative sum
    processes one count per run, which is less data than Spark keeps to schedule the tasks.
    """
    restart_keys = [restart] if restart else []
    with_ids = rows.withColumn("_id", monotonically_increasing_id())
    run_keys = [*restart_keys, *run_keys]
    if only is None:
        checkpointed = selected = checkpoint(with_ids).withColumn("_rows", lit(1))
    else:
        grouped = with_ids.groupBy(
            *run_keys, when(only, struct(*with_ids.columns)).alias("_row")
        )
        checkpointed = checkpoint(
            grouped.agg(F.min("_id").alias("_id"), count("*").alias("_rows"))
        )
        selected = checkpointed.filter(col("_row").isNotNull()).select("_row.*")

    run_stats = checkpointed.groupBy(*run_keys).agg(
        F.min("_id").alias("_id"), F.sum("_rows").alias("_rows")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*restart_keys).orderBy(*run_keys)
    ) - col("_rows")
    offsets = run_stats.select(
        *run_keys, (preceding_count - col("_id")).alias("_shift")
    )
    with_offsets = lookup(selected, offsets, run_keys, "inner", MAX_OFFSET_BYTES)
    return with_offsets.select(
        *rows.columns, (col("_id") + col("_shift")).alias(output_column)
    )
