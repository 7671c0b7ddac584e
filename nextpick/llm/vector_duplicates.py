"""Group near-duplicate embeddings with a pivot-permutation index (Amato and Savino, 2008; Tellez et al., 2011).

A vector's signature is the ordered list of its nearest pivots, and it is added to the posting lists of the first few.
Vectors on the same list are candidates if their signatures share enough pivots, and candidates are verified exactly.

Candidate generation uses signatures only. A full vector is shuffled only to the lists where it has a candidate, and
cosine similarity is checked only for candidates. Pivots are fitted on a bounded sample; see :mod:`~nextpick.llm.pivots`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType

from nextpick.functions.matrices import (
    MAX_MATRIX_CELLS,
    slice_batch,
    to_list_array,
    to_matrix,
)
from nextpick.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_local_components,
    with_component_ids,
)
from nextpick.llm.pivots import (
    PivotIndexConfig,
    Pivots,
    fit_pivots,
    choose_pivot_count,
    count_shared_pivots,
    l2_normalize,
)
from nextpick.llm.tiles import map_tiles
from nextpick.operators.joins import lookup
from nextpick.operators.ordering import top_k
from nextpick.runtime import checkpoint, log

MIN_COSINE = 0.9

# A posting list of up to this many vectors is processed by one task. Longer lists are shuffled once per block.
BLOCK_ROWS = 8192


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    config: PivotIndexConfig = PivotIndexConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    ``n_links`` counts the other rows found with a double-precision cosine similarity of at least ``min_cosine``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the row with that id. Identical
    vectors are indexed once and always linked. Tiles emit only counts and node-to-root edges, so the pairs in a dense
    cluster are never materialized as rows.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different
    dimensions are never linked. Duplicate rows count as links to each other. A null id sorts last. Extra columns are
    ignored, and empty input produces empty output.
    """
    input_type = embeddings.schema["embedding"].dataType
    is_float32 = (
        isinstance(input_type, ArrayType) and input_type.elementType == FloatType()
    )
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    digest = when(
        is_valid,
        struct(xxhash64(vector).alias("low"), xxhash64(lit(1), vector).alias("high")),
    )
    hashed = embeddings.select(
        col("vec_id").cast("long"), digest.alias("digest"), vector.alias("vector")
    )

    agg_exprs = (
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    deduped = hashed.filter(col("digest").isNotNull()).groupBy("digest").agg(*agg_exprs)
    nodes = checkpoint(deduped.withColumn("node", monotonically_increasing_id()))

    pivots_bc = embeddings.sparkSession.sparkContext.broadcast(
        _fit_pivots_by_dimension(nodes, min_cosine, config)
    )
    edges = checkpoint(
        _search_posting_lists(
            checkpoint(_assign_nearest_pivots(nodes, pivots_bc)),
            nodes,
            min_cosine,
            block_rows,
        )
    )
    pivots_bc.destroy()
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    with_degrees = nodes.drop("vector").join(degrees, "node", "left")
    with_components = with_component_ids(
        with_degrees, connected_components(edges), "vec_id"
    ).drop("vec_id")

    component_id = coalesce("component_id", "vec_id")
    return (
        hashed.drop("vector")
        .join(with_components, "digest", "left")
        .select(
            "vec_id",
            (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Rescale equal-length vectors to keep their squares in range. Each factor is a power of two, so this is exact."""
    matrix = to_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _fit_pivots_by_dimension(
    nodes: DataFrame, min_cosine: float, config: PivotIndexConfig
) -> dict[int, tuple]:
    """Fit :class:`Pivots` per dimension, returned as plain tuples. The sample budget is split by data size."""
    sample_key = xxhash64("digest", lit(config.seed)).alias("luck")
    with_width = nodes.select("vector", size("vector").alias("width"), sample_key)
    counts = dict(with_width.groupBy("width").count().collect())
    fraction = config.sample_bytes / max(
        sum(4 * width * count for width, count in counts.items()), 1
    )
    quotas = [
        (width, n, min(choose_pivot_count(n) + config.probes, int(fraction * n)))
        for width, n in counts.items()
    ]
    quotas = pa.table(
        list(np.array(quotas, np.int64).reshape(-1, 3).T), ["width", "vectors", "quota"]
    )
    candidates = lookup(with_width, nodes.sparkSession.createDataFrame(quotas), "width")
    candidates = candidates.filter(pmod("luck", "vectors") < col("quota"))
    sample = (
        top_k(candidates, ["width"], ["luck"], col("quota")).toArrow().sort_by("luck")
    )

    pivots_by_width = {}
    for width, count in counts.items():
        vectors = sample.filter(pc.field("width") == width)["vector"]
        pivots = fit_pivots(
            l2_normalize(
                _rescale_vectors(vectors) if len(vectors) else np.empty((0, width))
            ),
            count,
            min_cosine,
            config,
        )
        log.info(
            "Length %d: %d pivots, %d described, %d listed, %d shared",
            width,
            len(pivots.points),
            *pivots[2:],
        )
        pivots_by_width[width] = tuple(pivots)
    return pivots_by_width


def _assign_nearest_pivots(nodes: DataFrame, pivots_bc: Broadcast) -> DataFrame:
    """Return each ``node``'s nearest ``pivots`` in distance order, its ``width``, and that width's index settings."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.asarray(pc.list_value_length(batch["vector"]))
            for width in np.unique(widths).tolist():
                pivots = Pivots(*pivots_bc.value[width])
                settings = {
                    "width": width,
                    "listed": pivots.listed,
                    "shared": pivots.shared,
                }
                for chunk in slice_batch(batch.filter(widths == width), width):
                    nearest = to_list_array(
                        pivots.describe(l2_normalize(_rescale_vectors(chunk["vector"])))
                    )
                    constant_cols = {
                        name: np.full(chunk.num_rows, value)
                        for name, value in settings.items()
                    }
                    yield pa.record_batch(
                        {"node": chunk["node"], "pivots": nearest, **constant_cols}
                    )

    schema = "node long, pivots array<int>, width long, listed long, shared long"
    return nodes.select("node", "vector").mapInArrow(compute_signatures, schema)


def _candidate_mask(batch: pa.RecordBatch, rows: slice, columns: slice) -> np.ndarray:
    """Flag the tile's pairs that share enough pivots. A pair on several lists counts only under the lowest pivot."""
    pivot, num_lists, min_shared = (
        batch[name][rows.start].as_py() for name in ("pivot", "listed", "shared")
    )
    signatures = [
        to_matrix(batch["pivots"][side], np.int32) for side in (rows, columns)
    ]
    lower_pivots = (
        np.where(side[:, :num_lists] < pivot, side[:, :num_lists], -1)
        for side in signatures
    )
    mask = (count_shared_pivots(*signatures) >= min_shared) & (
        count_shared_pivots(*lower_pivots) == 0
    )
    return np.triu(mask, 1) if rows == columns else mask


def _cosines(
    left: np.ndarray, right: np.ndarray, row: np.ndarray, column: np.ndarray
) -> np.ndarray:
    """Compute cosine similarity for the given index pairs, using one matrix product if most pairs are requested."""
    if 2 * len(row) > len(left) * len(right):
        products = (left @ right.T)[row, column]
    else:
        chunks = np.array_split(
            np.arange(len(row)), 1 + 16 * len(row) * left.shape[1] // MAX_MATRIX_CELLS
        )
        products = np.concatenate(
            [
                np.einsum("ij,ij->i", left[row[chunk]], right[column[chunk]])
                for chunk in chunks
            ]
        )
    return products / (
        np.linalg.norm(left, axis=1)[row] * np.linalg.norm(right, axis=1)[column]
    )


def _search_posting_lists(
    described: DataFrame, nodes: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return a row per tile and matched ``node``: its match count (``links``) and local component root (``other``)."""
    postings = described.withColumn(
        "pivot", explode(F.slice("pivots", 1, col("listed").cast("int")))
    )
    postings = postings.withColumn("group", shiftleft("width", 32) + col("pivot")).drop(
        "width"
    )

    def filter_candidates(
        batch: pa.RecordBatch, tiles: list[tuple[slice, slice]]
    ) -> Iterator[pa.RecordBatch]:
        has_candidate = np.zeros(batch.num_rows, bool)
        for rows, columns in tiles:
            mask = _candidate_mask(batch, rows, columns)
            has_candidate[rows] |= mask.any(axis=1)
            has_candidate[columns] |= mask.any(axis=0)
        yield batch.select(posting_cols).filter(has_candidate)

    def verify_candidates(
        batch: pa.RecordBatch, tiles: list[tuple[slice, slice]]
    ) -> Iterator[pa.RecordBatch]:
        node_ids = np.asarray(batch["node"])
        copies = np.asarray(batch["copies"])
        for rows, columns in tiles:
            row, column = np.nonzero(_candidate_mask(batch, rows, columns))
            left = _rescale_vectors(batch["vector"][rows])
            right = _rescale_vectors(batch["vector"][columns])
            if (is_match := _cosines(left, right, row, column) >= min_cosine).any():
                left_idx = row[is_match] + rows.start
                right_idx = column[is_match] + columns.start
                matched_nodes, roots = find_local_components(
                    node_ids[left_idx], node_ids[right_idx]
                )
                positions = np.searchsorted(
                    matched_nodes, node_ids[np.concatenate([left_idx, right_idx])]
                )
                link_counts = np.bincount(
                    positions, copies[np.concatenate([right_idx, left_idx])]
                ).astype(np.int64)
                yield pa.record_batch(
                    {"node": matched_nodes, "other": roots, "links": link_counts}
                )

    posting_cols = postings.columns
    block = pmod(xxhash64("node"), "blocks")
    num_blocks = col("blocks")
    block_counts = checkpoint(
        postings.groupBy("group").agg(ceil(F.count("*") / block_rows).alias("blocks"))
    )
    schema = postings.schema.toNullable().toDDL()
    candidates = map_tiles(
        lookup(postings, block_counts, "group"),
        block,
        num_blocks,
        filter_candidates,
        schema,
    )
    candidates = candidates.repartition("node").distinct()
    with_vectors = lookup(
        candidates.join(nodes.select("node", "copies", "vector").hint("merge"), "node"),
        block_counts,
        "group",
    )
    return map_tiles(
        with_vectors, block, num_blocks, verify_candidates, f"{EDGE_SCHEMA}, links long"
    )
