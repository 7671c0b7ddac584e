"""Cosine nearest-neighbour search over ``(item_id, vector)`` rows, exact or with an inverted file (IVF) index."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    exists,
    explode,
    lit,
    sequence,
    sha2,
    sqrt,
    to_json,
)
from pyspark.sql.types import StructType

from nextpick.functions.matrices import (
    top_k_per_row,
    slice_batch,
    to_list_array,
    to_matrix,
)
from nextpick.functions.vectors import divide_by_scalar
from nextpick.operators.blocks import hash_block_id, explode_block_ids, map_blocks
from nextpick.operators.joins import lookup
from nextpick.operators.kmeans import (
    compute_proximity_scores,
    fit_kmeans,
    assign_clusters,
)
from nextpick.operators.ordering import top_k
from nextpick.runtime import checkpoint, checkpoint_and_measure, log

ITEMS_PER_BLOCK = 20_000

# Similarities equal to nine decimals rank as ties. Twelve are reported; further digits depend on summation order.
RANKING_DECIMALS = 9
REPORTED_DECIMALS = 12

KMEANS_ITERATIONS = 3
CALIBRATION_QUERIES = 400

# Takes queries (query_id, vector), items (similar_id, vector) and the item count; returns the top matches per query.
Search = Callable[[DataFrame, DataFrame, int], DataFrame]


def nearest_neighbours(
    vectors: DataFrame, k: int, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours as ``(item_id, place, similar_id, similarity)``.

    Every distinct vector is multiplied with every block, so the cost is quadratic in the catalogue size, though
    only ``k + 1`` rows are emitted per vector and block. Ties go to the lower id. Zero vectors are excluded.
    """
    return _find_neighbours(
        vectors,
        k,
        partial(_search_brute_force, k=k + 1, items_per_block=items_per_block),
        ["place"],
    )


def approximate_neighbours(
    vectors: DataFrame,
    k: int,
    recall: float = 0.96,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Approximate :func:`nearest_neighbours` by probing only the k-means clusters nearest to each item.

    The required probe count depends on the data, so it is calibrated: an exact search runs on a few hundred
    items, and the count is chosen to reach the target ``recall`` on that sample.
    """
    search = partial(
        _search_ivf, k=k + 1, recall=recall, items_per_block=items_per_block
    )
    return _find_neighbours(vectors, k, search, [desc("similarity"), "place"])


def _find_neighbours(
    vectors: DataFrame, k: int, search: Search, order_by: list[Column | str]
) -> DataFrame:
    """Search once per distinct vector, keeping its ``k + 1`` lowest ids as candidates; other duplicates cannot rank."""
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = divide_by_scalar(col("vector"), norm).alias("vector")
    nonzero = vectors.filter(exists("vector", lambda x: x != 0))
    normalized = checkpoint(
        nonzero.select(
            "item_id", sha2(to_json("vector"), 256).alias("query_id"), unit_vector
        )
    )
    candidates, metrics = checkpoint_and_measure(
        top_k(normalized, ["query_id"], ["item_id"], k + 1), count=F.count("*")
    )

    queries = candidates.filter(col("place") == 1).select("query_id", "vector")
    items = candidates.select(col("item_id").alias("similar_id"), "vector")
    matches = lookup(
        normalized.drop("vector"),
        search(queries, items, metrics["count"]),
        "query_id",
        "inner",
    )
    neighbours = top_k(
        matches.filter(col("similar_id") != col("item_id")), ["item_id"], order_by, k
    )
    return neighbours.select("item_id", "place", "similar_id", "similarity")


def _top_k_across_blocks(
    queries: DataFrame, items: DataFrame, k: int, num_pairs: int
) -> DataFrame:
    """Return each query's ``k`` most similar items across its assigned blocks."""

    def search_block(
        query_batch: pa.RecordBatch, item_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        item_batch = item_batch.sort_by("similar_id")
        item_matrix = to_matrix(item_batch["vector"])
        for chunk in slice_batch(query_batch, item_batch.num_rows):
            cosines = to_matrix(chunk["vector"]) @ item_matrix.T
            sort_keys = cosines.round(RANKING_DECIMALS)
            rows, columns, _ = top_k_per_row(sort_keys, k)
            similarity = cosines[rows, columns].round(REPORTED_DECIMALS)
            ids = {
                "query_id": chunk["query_id"].take(rows),
                "similar_id": item_batch["similar_id"].take(columns),
            }
            yield pa.record_batch(
                {**ids, "similarity": similarity, "key": sort_keys[rows, columns]}
            )

    schema = f"query_id string, similar_id {dict(items.dtypes)['similar_id']}, similarity double, key double"
    matches = map_blocks(queries, items, search_block, schema, num_pairs)
    return top_k(matches, ["query_id"], [desc("key"), "similar_id"], k).drop("key")


def _search_brute_force(
    queries: DataFrame, items: DataFrame, count: int, k: int, items_per_block: int
) -> DataFrame:
    num_blocks = max(1, math.ceil(count / items_per_block))
    replicated_queries = queries.withColumn("block", explode_block_ids(num_blocks))
    items_with_block = items.withColumn(
        "block", hash_block_id("similar_id", num_blocks)
    )
    return _top_k_across_blocks(
        replicated_queries, items_with_block, k, queries.count() * count
    )


def _search_ivf(
    queries: DataFrame,
    items: DataFrame,
    count: int,
    k: int,
    recall: float,
    items_per_block: int,
) -> DataFrame:
    if count <= k:
        return _search_brute_force(queries, items, count, k, items_per_block)
    # Query ids are hashes, so the lowest ones form a reproducible random sample. The centroid count grows with the
    # square root of the catalogue size: 13 MB for a billion 50-dimensional vectors.
    seeds = queries.orderBy("query_id").limit(math.isqrt(count)).toArrow()
    clustering = fit_kmeans(
        items,
        to_matrix(seeds["vector"]),
        settled=0.05,
        steps=KMEANS_ITERATIONS,
        refill=False,
    )

    sample = checkpoint(queries.orderBy(desc("query_id")).limit(CALIBRATION_QUERIES))
    clustered_items = checkpoint(
        assign_clusters(items, clustering).drop("squared_distance")
    )
    ground_truth = _search_brute_force(sample, items, count, k, items_per_block).filter(
        col("place") > 1
    )
    true_neighbours = lookup(
        clustered_items.drop("vector"), ground_truth, "similar_id", "inner"
    ).join(sample, "query_id")
    num_probes = _calibrate_probe_count(
        true_neighbours.select("vector", "cell").toArrow(), clustering.centres, recall
    )
    log.info("Searching %d of %d cells per item", num_probes, len(clustering.centres))

    # Split large clusters into several blocks, numbered consecutively across clusters.
    num_blocks = np.ceil(clustering.sizes / items_per_block).astype(np.int64)
    layout = pa.table(
        {
            "cell": np.arange(len(num_blocks)),
            "first": np.cumsum(num_blocks) - num_blocks,
            "parts": num_blocks,
        }
    )
    layout = broadcast(
        queries.sparkSession.createDataFrame(layout).filter(col("parts") > 0)
    )
    first_block = col("first")
    num_blocks = col("parts")
    queries_with_clusters = _with_nearest_clusters(
        queries, clustering.centres, num_probes
    )
    probes = queries_with_clusters.withColumn("cell", explode("cells")).join(
        layout, "cell"
    )
    item_block = (first_block + hash_block_id("similar_id", num_blocks)).alias("block")
    return _top_k_across_blocks(
        probes.select(
            "query_id",
            "vector",
            explode(sequence(first_block, first_block + num_blocks - 1)).alias("block"),
        ),
        clustered_items.join(layout, "cell").select("similar_id", "vector", item_block),
        k,
        count * num_probes * math.isqrt(count),
    )


def _calibrate_probe_count(
    neighbours: pa.Table, centroids: np.ndarray, recall: float
) -> int:
    """Return the number of clusters to probe to reach the target ``recall`` on the known neighbours."""
    scores = compute_proximity_scores(to_matrix(neighbours["vector"]), centroids)
    target_scores = scores[np.arange(len(scores)), np.asarray(neighbours["cell"])]
    return int(
        np.quantile(
            (scores >= target_scores[:, None]).sum(axis=1), recall, method="higher"
        )
    )


def _with_nearest_clusters(
    queries: DataFrame, centroids: np.ndarray, num_probes: int
) -> DataFrame:
    centroids_bc = queries.sparkSession.sparkContext.broadcast(centroids)

    def add_nearest_clusters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, len(centroids_bc.value)):
                order = np.argsort(
                    -compute_proximity_scores(
                        to_matrix(chunk["vector"]), centroids_bc.value
                    ),
                    kind="stable",
                )
                yield chunk.append_column("cells", to_list_array(order[:, :num_probes]))

    return queries.mapInArrow(
        add_nearest_clusters,
        StructType([*queries.schema, *StructType.fromDDL("cells array<long>")]),
    )
