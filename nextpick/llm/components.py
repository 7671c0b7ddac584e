"""Connected components over a distributed edge list.

Edges are iteratively contracted into stars, as in Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014), so the number of iterations is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if

from nextpick.llm.batches import rebatch_by_group
from nextpick.runtime import checkpoint, checkpoint_and_measure

EDGE_SCHEMA = "node long, other long"


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node ids of an in-memory edge list and the smallest id in each node's component."""
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return node_ids, node_ids[roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, roots = find_local_components(
            np.asarray(batch["node"]), np.asarray(batch["other"])
        )
        yield pa.record_batch({"node": nodes, "other": roots}).filter(nodes != roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest node in its component.

    ``edges`` is undirected, with long columns ``node`` and ``other``. Each batch is contracted before the shuffle,
    leaving one edge per node per batch regardless of degree. The join on star centres can be skewed, so it runs
    between checkpointed tables, where adaptive query execution splits hot keys.
    """
    edges = edges.select("node", "other")
    while True:
        by_node = (
            edges.mapInArrow(_contract_edges, EDGE_SCHEMA)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        stars = checkpoint(
            by_node.mapInArrow(
                lambda batches: _contract_edges(rebatch_by_group(batches, ["node"])),
                EDGE_SCHEMA,
            )
        )

        endpoints = stars.unionByName(
            stars.select(col("other").alias("node")), allowMissingColumns=True
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("other").alias("root"),
            (F.min("other") != F.max("other")).alias("forked"),
            bool_or(col("other").isNull()).alias("inner"),
        )
        num_unconverged = count_if(col("forked") | col("inner"))
        nodes, metrics = checkpoint_and_measure(
            nodes.filter(col("root").isNotNull()), unsettled=num_unconverged
        )
        if not metrics["unsettled"]:
            return nodes.select("node", "root")

        shortcuts = nodes.filter(col("inner")).select(
            col("node").alias("other"), "root"
        )
        edges = stars.join(shortcuts, "other", "left").select(
            "node", coalesce("root", "other").alias("other")
        )


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root``, defaulting to the node itself if it has no match in ``components``."""
    return df.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_component_ids(
    nodes: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``: the smallest ``id_column`` among the ``nodes`` of the same component."""
    nodes_with_roots = checkpoint(with_roots(nodes, components))
    component_ids = checkpoint(
        nodes_with_roots.groupBy("root").agg(F.min(id_column).alias("component_id"))
    )
    return nodes_with_roots.join(component_ids, "root")
