"""Test generic operators against plain Python, using skewed keys and sizes that trigger their large-scale paths."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    floor,
    lit,
    repeat,
    spark_partition_id,
)

from nextpick import runtime
from nextpick.operators import blocks, joins, ordering, reduction
from tests.helpers import to_multiset, make_df, get_physical_plan

EVENTS_SCHEMA = "key string, time long, value string, copy long"


def make_skewed_events(count: int) -> list[tuple]:
    """Generate events where about half share one hot key, most of them duplicates of a single event."""
    rng = random.Random(3)
    keys = ["hot", "a", "b", "", None]
    times = [None, *range(-3, 30)]
    random_events = [
        (rng.choice(keys), rng.choice(times), rng.choice("xyz"))
        for _ in range(count * 2 // 3)
    ]
    return [
        (*row, index)
        for index, row in enumerate(random_events + [("hot", 5, "x")] * (count // 3))
    ]


def reference_event_pairs(events: list[tuple]) -> list[tuple]:
    sorted_events = sorted(
        events, key=lambda row: [(value is not None, value) for value in row]
    )
    groups = [list(rows) for _, rows in groupby(sorted_events, key=lambda row: row[0])]
    return [
        (*row, next_row and next_row[2])
        for rows in groups
        for row, next_row in zip(rows, [*rows[1:], None])
    ]


def get_partition_sizes(df) -> list[int]:
    rows = df.withColumn("partition", spark_partition_id()).collect()
    return list(Counter(row["partition"] for row in rows).values())


def test_number_rows_restarts_per_group_across_partitions(spark_without_broadcasts):
    rows = [
        (group, value)
        for group, count in [("a", 500), ("b", 1), ("c", 200)]
        for value in range(count)
    ]
    df = make_df(
        spark_without_broadcasts,
        random.Random(1).sample(rows, len(rows)),
        "kind string, value long",
    )
    numbered_df = ordering.number_rows(df, ["value"], "number", restart="kind")
    assert to_multiset(numbered_df) == to_multiset(
        [(kind, value, value) for kind, value in rows]
    )
    assert max(get_partition_sizes(numbered_df)) < 400


def test_top_k_limits_groups_before_shuffle(spark):
    top_k_df = ordering.top_k(
        spark.range(100).withColumn("odd", col("id") % 2), ["odd"], [desc("id")], 2
    )
    assert to_multiset(top_k_df) == to_multiset(
        [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)]
    )
    assert "Partial" in get_physical_plan(top_k_df)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark_without_broadcasts, how):
    events_df = make_df(
        spark_without_broadcasts, make_skewed_events(300), EVENTS_SCHEMA
    )
    lookup_rows = [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)]
    lookup_df = make_df(spark_without_broadcasts, lookup_rows, "key string, n long")
    assert to_multiset(
        joins.salted_join(events_df, lookup_df, ["key"], how, rows_per_salt=10)
    ) == to_multiset(events_df.join(lookup_df, "key", how))


def test_salted_join_evaluates_input_once_and_handles_too_many_hot_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    events_df = make_df(spark, make_skewed_events(300), EVENTS_SCHEMA).mapInArrow(
        count_rows, EVENTS_SCHEMA
    )
    joined_df = joins.salted_join(
        events_df,
        make_df(spark, [("hot", 1)], "key string, n long"),
        ["key"],
        "left",
        10,
    )
    assert len(joined_df.collect()) == rows_evaluated.value == 300


def test_salted_join_distributes_hot_key_across_partitions(spark_without_broadcasts):
    skewed_df = spark_without_broadcasts.range(3000).withColumn(
        "key", floor(col("id") / 2999)
    )
    lookup_df = spark_without_broadcasts.range(2).toDF("key")
    assert (
        max(
            get_partition_sizes(
                joins.salted_join(
                    skewed_df, lookup_df, ["key"], "inner", rows_per_salt=30
                )
            )
        )
        < 1500
    )


def test_broadcast_decision_uses_measured_size(spark):
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_BYTES_SETTING, "10000")
    keys_df = session.range(100_000).select((col("id") % 10).alias("key")).distinct()
    assert joins.measure_for_broadcast(keys_df)[1]
    for payload in (
        repeat(lit("x"), 2000),
        array_repeat(lit(1.0), 200),
        array_repeat(lit("xyz"), 500),
    ):
        assert not joins.measure_for_broadcast(keys_df.withColumn("payload", payload))[
            1
        ]


def test_map_blocks_pairs_each_row_with_its_full_block(either_spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 7)
    rows = [(row_id, min(row_id % 7, 3)) for row_id in range(70)]
    catalogue_df = make_df(
        either_spark,
        [(0, 1), (0, 2), (3, 10), (3, 20), (9, 5)],
        "block long, value long",
    )

    def add_block_sum(batch, block):
        yield pa.record_batch(
            {
                "_row": batch["_row"],
                "total": [sum(block["value"].to_pylist())] * batch.num_rows,
            }
        )

    df = make_df(either_spark, rows, "_row long, block long")
    result_df = blocks.map_blocks(
        df, catalogue_df, add_block_sum, "_row long, total long", pairs=140
    )
    assert to_multiset(result_df) == to_multiset(
        [(row_id, {0: 3, 3: 30}[block]) for row_id, block in rows if block in (0, 3)]
    )


@pytest.mark.parametrize("collected_values", [1000, 4])
def test_sum_over_partitions_with_chunked_tree_reduction(
    spark, monkeypatch, collected_values
):
    monkeypatch.setattr(reduction, "MAX_COLLECTED_VALUES", collected_values)
    monkeypatch.setattr(reduction, "FAN_IN", 3)
    monkeypatch.setattr(reduction, "VALUES_PER_PIECE", 2)

    def compute_weighted_sum(batches, weights):
        return sum(sum(batch["id"].to_pylist()) for batch in batches) * weights

    total = reduction.sum_over_partitions(
        spark.range(0, 9, numPartitions=11), compute_weighted_sum, np.arange(5), 5
    )
    assert total.tolist() == [0, 36, 72, 108, 144]


def test_checkpoints_and_default_outputs_use_shared_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.resolve_output_dir(spark, None).startswith(shared_dir)
    assert runtime.resolve_output_dir(spark, None) != runtime.resolve_output_dir(
        spark, None
    )
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_size_estimates_do_not_compound_over_checkpointed_self_joins(spark):
    df = spark.range(5)
    for _ in range(6):
        df = runtime.checkpoint(df.join(df, "id"))
    assert runtime.estimate_size_bytes(df) <= runtime.UNKNOWN_BYTES and to_multiset(
        df
    ) == to_multiset(spark.range(5))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, spark.range(3).count, spark.range(1).count
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1 / 0)
