"""Group near-duplicate texts using similarity sketches, LSH banding and exact Jaccard verification of shingle sets.

Documents with identical sets collapse into one *node*, and nodes whose sketches match in a band share a *bucket*.
A bucket's pairs are never materialized. Each member is first verified against only the bucket's leader, which
connects a cluster of any size in a linear number of comparisons. In buckets that still span several components, the
sketches of members outside the largest component are then compared with those of all members, in tiles. Members
with a candidate match are tiled again with their full sets, and only edges that merge two components are emitted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from nextpick.llm.batches import (
    group_start_mask,
    rebatch_by_text_size,
    rebatch_by_group,
)
from nextpick.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    with_component_ids,
    with_roots,
)
from nextpick.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_id,
    key_columns,
    text,
    join_decisions,
)
from nextpick.llm.shingles import ShingleSets, similarity_sketches
from nextpick.llm.tiles import BLOCK_ROWS, map_tiles
from nextpick.llm.words import binary_column, pack_rows, raw_bytes, unpack_rows
from nextpick.operators.joins import lookup
from nextpick.runtime import checkpoint

# The probability that a pair at the similarity threshold matches in too few sketch bins to reach verification.
PREFILTER_MISS_PROBABILITY = 1e-6

_LEADER_BLOCK_KEY = ("other", "block")


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``percent``.

    The sketch has ``bands`` bands of ``band_bins`` bins. With the defaults, banding misses a pair exactly at the
    threshold about once in 50,000 times, and a pair at 80% similarity less than once in a million.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_bins: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_bins) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("Sizes must be positive, and percent from 1 to 100.")

    @property
    def bins(self) -> int:
        """The total number of bins in the sketch."""
        return self.bands * self.band_bins

    @property
    def least_agreement(self) -> int:
        """The number of matching bins a candidate needs, for a miss rate of at most ``PREFILTER_MISS_PROBABILITY``."""
        threshold, miss_prob = self.percent / 100, 0.0
        for matches in range(self.bins):
            miss_prob += (
                math.comb(self.bins, matches)
                * threshold**matches
                * (1 - threshold) ** (self.bins - matches)
            )
            if miss_prob > PREFILTER_MISS_PROBABILITY:
                return matches
        return self.bins

    def links(self, shingles: np.ndarray, other: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection_size = len(np.intersect1d(shingles, other, assume_unique=True))
        return 100 * intersection_size >= self.percent * (
            len(shingles) + len(other) - intersection_size
        )


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and the document with that id is ``kept``. Texts
    are not truncated. A text that is null or has no words has no shingles and matches nothing. Duplicate rows each
    get a result; rows are matched by text, not by id. Null ids sort last, so they are kept only in components with
    no other ids. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_components(docs, config, block_rows).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by :func:`group_near_duplicates`.

    The row with the smallest id is kept; a hash of the text breaks ties, and identical rows are deduplicated. Texts
    that are null or have no words belong to no group and are all kept.
    """
    grouped = checkpoint(
        _assign_components(docs, config, BLOCK_ROWS).filter(col("n_shingles") > 0)
    )
    key_counts = checkpoint(grouped.groupBy("root", *DOC_KEY).count())
    min_keys = checkpoint(
        key_counts.groupBy("root").agg(F.min(struct(*DOC_KEY)).alias("winner"))
    )
    flagged = key_counts.join(min_keys, "root").select(
        *DOC_KEY, "count", (struct(*DOC_KEY) == col("winner")).alias("wins")
    )
    duplicates = checkpoint(flagged.filter(~col("wins") | (col("count") > 1)))

    deduplicated = join_decisions(docs, duplicates.select(*DOC_KEY), "anti")
    if not (retained_keys := duplicates.filter("wins").select(*DOC_KEY)).isEmpty():
        deduplicated = deduplicated.unionByName(
            join_decisions(docs, retained_keys, "semi").dropDuplicates(list(DOC_KEY))
        )
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame, config: SimilarityConfig, block_rows: int
) -> DataFrame:
    texts = docs.select(*key_columns(), doc_id(), text())
    sketches = checkpoint(_compute_sketches(texts, config))
    by_digest = sketches.filter(col("n_shingles") > 0).groupBy("digest")
    representatives = by_digest.agg(
        F.min(struct(*DOC_KEY, "doc_id", "n_shingles", "sketch")).alias("first")
    )
    nodes = checkpoint(
        representatives.select(
            "digest", "first.*", monotonically_increasing_id().alias("node")
        )
    )

    members = _bucket_members(nodes, config)
    sets = _shingle_sets(
        texts,
        nodes.select(*DOC_KEY, "node").join(members.select("node").distinct(), "node"),
        config,
    )
    leader_pairs = members.select("node", col("leader").alias("other")).filter(
        col("node") != col("other")
    )
    components = connected_components(
        _verify_candidate_pairs(leader_pairs.distinct(), sets, config, block_rows)
    )

    extra_edges = _link_remaining_components(
        with_roots(members.drop("leader"), components), nodes, sets, config, block_rows
    )
    if not extra_edges.isEmpty():
        components = connected_components(extra_edges.union(components))

    labeled_nodes = with_component_ids(
        nodes.select("node", "digest", "doc_id"), components, "doc_id"
    )
    labeled_docs = sketches.drop("sketch").join(
        labeled_nodes.select("digest", "root", "component_id"), "digest", "left"
    )
    component_id = coalesce("component_id", "doc_id")
    return labeled_docs.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(col("doc_id"))}
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the size, 128-bit digest and similarity sketch of each text's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = ShingleSets.of(batch["text"], config.shingle_words)
            columns = {
                "n_shingles": sets.sizes,
                "digest": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in sets.split()
                ],
                "sketch": pack_rows(similarity_sketches(sets, config.bins)),
            }
            yield pa.record_batch(
                {name: batch[name] for name in (*DOC_KEY, "doc_id")} | columns
            )

    return texts.mapInArrow(
        sketch_batches,
        f"{DOC_KEY_SCHEMA}, doc_id long, n_shingles long, digest binary, sketch binary",
    )


def _bucket_members(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(group, band, node, leader)`` for each member of an LSH bucket with at least two members."""
    band_bytes = 2 * config.band_bins
    bands = nodes.select(
        "node", "sketch", explode(sequence(lit(0), lit(config.bands - 1))).alias("band")
    )
    bucket_key = xxhash64(
        "band", substring("sketch", col("band") * band_bytes + 1, band_bytes)
    )
    members = bands.select(bucket_key.alias("group"), "band", "node")
    buckets = members.groupBy("group").agg(
        F.min("node").alias("leader"), count("*").alias("members")
    )
    # Both sides read from checkpoints, so AQE can split the join when a large bucket causes skew.
    return checkpoint(
        members.join(
            checkpoint(buckets.filter(col("members") > 1).drop("members")), "group"
        )
    )


def _shingle_sets(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute the full shingle sets for ``nodes``, which is cheaper than storing them for every document."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = ShingleSets.of(batch["text"], config.shingle_words)
            yield pa.record_batch(
                {"node": batch["node"], "shingles": binary_column(*sets)}
            )

    node_texts = (
        lookup(texts, nodes, DOC_KEY, "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return checkpoint(
        node_texts.mapInArrow(shingle_batches, "node long, shingles binary")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, config: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return the ``pairs`` of a ``node`` and its leader (``other``) whose Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _LEADER_BLOCK_KEY):
            is_leader, shingles = group_start_mask(
                batch, _LEADER_BLOCK_KEY
            ), _unpack_sets(batch["shingles"])
            leaders = np.flatnonzero(is_leader)[np.cumsum(is_leader) - 1].tolist()
            is_match = [
                row != leader and config.links(shingles[row], shingles[leader])
                for row, leader in enumerate(leaders)
            ]
            yield batch.select(["node", "other"]).filter(is_match)

    return checkpoint(
        _family_blocks(checkpoint(pairs), sets, block_rows).mapInArrow(
            verify_batches, EDGE_SCHEMA
        )
    )


def _family_blocks(pairs: DataFrame, sets: DataFrame, block_rows: int) -> DataFrame:
    """Repartition each leader's members and their shingle sets into salted blocks, each starting with the leader.

    The leader's set is shuffled only once per block, and a large cluster is spread across many tasks.
    """
    block_counts = checkpoint(
        pairs.groupBy("other").agg(ceil(count("*") / block_rows).alias("blocks"))
    )
    block_id = pmod(xxhash64("node"), coalesce("blocks", lit(1))).alias("block")
    members = lookup(pairs, block_counts.filter(col("blocks") > 1), "other").select(
        "node", "other", block_id
    )
    leaders = block_counts.select(
        col("other").alias("node"),
        "other",
        explode(sequence(lit(0), col("blocks") - 1)),
    )
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        members.union(leaders)
        .join(sets, "node")
        .repartition(num_partitions, *_LEADER_BLOCK_KEY)
    )
    return partitioned.sortWithinPartitions(
        *_LEADER_BLOCK_KEY, col("node") != col("other")
    )


def _unpack_sets(column: pa.Array) -> list[np.ndarray]:
    data, offsets = raw_bytes(column)
    return ShingleSets(data.view(np.uint64), offsets // 8).split()


def _link_remaining_components(
    members: DataFrame,
    nodes: DataFrame,
    sets: DataFrame,
    config: SimilarityConfig,
    block_rows: int,
) -> DataFrame:
    """Find and checkpoint the edges between the roots of matching components that share a bucket.

    Members outside a bucket's largest component (the minority) fill the first blocks. The largest component's
    blocks are compared only with those.
    """
    members = checkpoint(members)
    sizes_by_bucket = members.groupBy("group", "root").count().groupBy("group")
    buckets = sizes_by_bucket.agg(
        max_by("root", "count").alias("largest"),
        ceil(F.max("count") / block_rows).alias("settled_blocks"),
        ceil((F.sum("count") - F.max("count")) / block_rows).alias("stray_blocks"),
    )
    unresolved = members.join(
        checkpoint(buckets.filter(col("stray_blocks") > 0)), "group"
    )
    is_minority = col("root") != col("largest")
    minority_blocks = col("stray_blocks")
    largest_blocks = col("settled_blocks")
    block_id = when(is_minority, pmod(xxhash64("node"), minority_blocks)).otherwise(
        minority_blocks + pmod(xxhash64("node"), largest_blocks)
    )
    num_partner_blocks = when(is_minority, minority_blocks + largest_blocks).otherwise(
        minority_blocks
    )
    sketches = unresolved.join(nodes.select("node", "n_shingles", "sketch"), "node")
    member_columns = sketches.columns

    def prefilter_tiles(
        batch: pa.RecordBatch, tiles: list[tuple[slice, slice]]
    ) -> Iterator[pa.RecordBatch]:
        is_candidate = np.zeros(batch.num_rows, bool)
        for pairs in _find_candidate_pairs(batch, tiles, config):
            is_candidate[pairs] = True
        yield batch.select(member_columns).filter(is_candidate)

    def verify_tiles(
        batch: pa.RecordBatch, tiles: list[tuple[slice, slice]]
    ) -> Iterator[pa.RecordBatch]:
        roots = batch["root"].to_pylist()
        shingles = _unpack_sets(batch["shingles"])
        parents = {}

        def find_root(component: int) -> int:
            while component in parents:
                component = parents[component]
            return component

        for pairs in _find_candidate_pairs(batch, tiles, config):
            for left, right in pairs.tolist():
                min_root, max_root = sorted(
                    (find_root(roots[left]), find_root(roots[right]))
                )
                if min_root != max_root and config.links(
                    shingles[left], shingles[right]
                ):
                    parents[max_root] = min_root
        yield pa.record_batch(
            {
                "node": np.fromiter(parents, np.int64),
                "other": np.fromiter(parents.values(), np.int64),
            }
        )

    candidates = map_tiles(
        sketches,
        block_id,
        num_partner_blocks,
        prefilter_tiles,
        sketches.schema.toNullable().toDDL(),
    )
    candidate_sets = candidates.dropDuplicates(["group", "node"]).join(sets, "node")
    return checkpoint(
        map_tiles(
            candidate_sets, block_id, num_partner_blocks, verify_tiles, EDGE_SCHEMA
        )
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch, tiles: list[tuple[slice, slice]], config: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield, per tile, the row pairs from different components that pass the set size and sketch prefilters.

    Each pair is emitted only for its first matching band.
    """
    roots, sizes, bands = (
        np.asarray(batch[name]) for name in ("root", "n_shingles", "band")
    )
    sketches = unpack_rows(batch["sketch"], np.uint16)
    min_matches = config.least_agreement
    for rows, columns in tiles:
        bin_matches = sketches[rows, None] == sketches[columns]
        is_candidate = (bin_matches.sum(axis=2, dtype=np.int32) >= min_matches) & (
            roots[rows, None] != roots[columns]
        )
        min_sizes = np.minimum.outer(sizes[rows], sizes[columns])
        max_sizes = np.maximum.outer(sizes[rows], sizes[columns])
        is_candidate &= 100 * min_sizes >= config.percent * max_sizes
        row_idx, col_idx = np.nonzero(
            np.triu(is_candidate) if rows == columns else is_candidate
        )
        if len(row_idx):
            band_matches = (
                bin_matches[row_idx, col_idx]
                .reshape(len(row_idx), config.bands, -1)
                .all(axis=2)
            )
            is_first_match = band_matches.argmax(axis=1) == bands[rows.start]
            yield np.column_stack([row_idx + rows.start, col_idx + columns.start])[
                is_first_match
            ]
