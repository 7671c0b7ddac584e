"""Compute topological depths for many dependency graphs at once, including graphs too large for a single task."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from nextpick.llm.batches import rebatch_by_group
from nextpick.operators.joins import lookup
from nextpick.runtime import checkpoint, checkpoint_and_measure

SLICE_EDGES = 1 << 17

_SLICE_KEY = ("graph", "slice")
_DEPTH_SCHEMA = pa.schema(
    {"node": pa.int64(), "depth": pa.int64(), "sliced": pa.bool_()}
)


def dependency_depths(
    edges: DataFrame, edges_per_slice: int = SLICE_EDGES
) -> DataFrame:
    """Return ``(node, depth)``: the length of each node's longest dependency chain, or null if it depends on a cycle.

    ``edges`` must be materialized, with long columns ``graph``, ``node`` and ``needed``, and no node in two graphs.
    A graph with up to ``edges_per_slice`` edges is topologically sorted in one task. Larger graphs are hash-partitioned
    into slices and resolved iteratively, until the remaining edges fit in one slice or an iteration makes no progress.
    """
    dependent_nodes = edges.select(
        col("node").alias("needed"), lit(True).alias("waits")
    ).distinct()
    edges = lookup(edges, dependent_nodes, "needed").withColumn(
        "reached", when(col("waits").isNull(), 0)
    )
    results = edges.sparkSession.createDataFrame(_DEPTH_SCHEMA.empty_table())
    is_sliced = col("sliced")
    is_resolved = col("depth").isNotNull()
    while True:
        slice_counts = edges.groupBy("graph").agg(
            ceil(count("*") / edges_per_slice).alias("slices")
        )
        sliced_edges = lookup(
            edges, slice_counts.filter(col("slices") > 1), "graph"
        ).withColumns(
            {
                "slice": pmod(xxhash64("node"), coalesce("slices", lit(1))),
                "sliced": col("slices").isNotNull(),
            }
        )
        sorted_edges = sliced_edges.repartition(*_SLICE_KEY).sortWithinPartitions(
            *_SLICE_KEY
        )
        depths = sorted_edges.mapInArrow(
            _compute_topological_depths, "node long, depth long, sliced boolean"
        )
        progress = {
            "moved": count_if(is_sliced & is_resolved),
            "left": count_if(is_sliced & ~is_resolved),
        }
        depths, metrics = checkpoint_and_measure(depths, **progress)
        if not all(metrics.values()):
            return results.union(depths).drop("sliced")

        results = checkpoint(results.union(depths.filter(is_resolved | ~is_sliced)))
        unresolved_edges = edges.join(
            depths.filter(is_sliced & ~is_resolved), "node", "semi"
        )
        joined = lookup(
            unresolved_edges,
            depths.select(col("node").alias("needed"), "depth"),
            "needed",
        )
        edges = checkpoint(
            joined.select(
                "graph", "node", "needed", coalesce("reached", "depth").alias("reached")
            )
        )


def _compute_topological_depths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute depths with Kahn's algorithm. An edge's ``reached`` is the depth of its dependency, if already known."""
    for batch in rebatch_by_group(batches, _SLICE_KEY):
        nodes, depths, in_degree, dependents = (
            batch["node"].to_pylist(),
            Counter(),
            Counter(),
            defaultdict(list),
        )
        for node, dependency, known_depth in zip(
            nodes, batch["needed"].to_pylist(), batch["reached"].to_pylist()
        ):
            depths[node] = max(depths[node], (known_depth or 0) + 1)
            if known_depth is None:
                in_degree[node] += 1
                dependents[dependency].append(node)
        queue = [node for node in depths if not in_degree[node]]
        for current in queue:
            for node in dependents.get(current, ()):
                depths[node], in_degree[node] = (
                    max(depths[node], depths[current] + 1),
                    in_degree[node] - 1,
                )
                if not in_degree[node]:
                    queue.append(node)
        sliced_by_node = dict(zip(nodes, batch["sliced"].to_pylist()))
        node_depths = [
            None if in_degree[node] else depths[node] for node in sliced_by_node
        ]
        yield pa.record_batch(
            [list(sliced_by_node), node_depths, list(sliced_by_node.values())],
            schema=_DEPTH_SCHEMA,
        )
