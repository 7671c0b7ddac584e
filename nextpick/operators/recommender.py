"""The profile recommender: an item's score is the sum of the user's weights over the item's features.

Spark builds the profiles and partitions the catalogue into blocks. Each task scores a batch of profiles against
a block's inverted index from features to items, and reduces the scores immediately. User-item pairs are therefore
materialized as rows only when they are part of the result, and features absent from a profile cost nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    max_by,
    struct,
    when,
)

from nextpick.functions.matrices import (
    top_k_per_row,
    counts_to_offsets,
    expand_run_lengths,
    slice_batch,
    explode_lists,
)
from nextpick.operators.blocks import hash_block_id, explode_block_ids, map_blocks
from nextpick.operators.joins import lookup
from nextpick.operators.ordering import top_k
from nextpick.operators.profiles import build_profiles
from nextpick.runtime import checkpoint, checkpoint_and_measure

CELLS_PER_BLOCK = 20_000


class ScoreTile(NamedTuple):
    """A tile of the user-item score matrix, with items in tie-breaking order."""

    users: pa.RecordBatch
    items: pa.RecordBatch
    values: np.ndarray
    rated: np.ndarray

    def cells(
        self, user_idx: np.ndarray, item_idx: np.ndarray, **columns: np.ndarray
    ) -> pa.RecordBatch:
        """Build result rows from the user and item ids at the given indices, followed by ``columns``."""
        ids = {name: self.items[name].take(item_idx) for name in ("item_id", "item_no")}
        return pa.record_batch(
            {"user_id": self.users["user_id"].take(user_idx), **ids, **columns}
        )


class ProfileRecommender:
    """Scores every item, rated or not, for every user with a profile.

    ``ratings`` and ``item_features`` follow the schemas in :mod:`~nextpick.operators.profiles`. ``items`` is
    ``(item_id, item_no)``, where ``item_no`` is unique and ties go to the lower value.
    """

    def __init__(
        self,
        ratings: DataFrame,
        items: DataFrame,
        item_features: DataFrame,
        cells_per_block: int = CELLS_PER_BLOCK,
    ):
        cells = items.select("item_id", col("item_no").cast("long")).join(
            item_features, "item_id", "left"
        )
        catalogue, catalogue_metrics = checkpoint_and_measure(cells, cells=count("*"))
        self._blocks = max(1, -(-catalogue_metrics["cells"] // cells_per_block))
        self._catalogue = catalogue.withColumn(
            "block", hash_block_id("item_id", self._blocks)
        )
        self._features = catalogue.filter(col("feature_id").isNotNull())
        item_id = col("item_id").cast(items.schema["item_id"].dataType)
        self.ratings = checkpoint(ratings.select("user_id", item_id, "rating"))
        profiles = build_profiles(self.ratings, self._features.drop("item_no"))
        # Each user's weights sum to 1, so the overall sum gives the user count.
        self.profiles, profile_metrics = checkpoint_and_measure(
            profiles, users=F.sum("weight").try_cast("long")
        )
        self._pairs = (profile_metrics["users"] or 0) * catalogue_metrics["cells"]
        dtypes = dict(self.ratings.dtypes)
        self._user = f"user_id {dtypes['user_id']}"
        self._cell = (
            f"{self._user}, item_id {dtypes['item_id']}, item_no long, score double"
        )

    def score_items(self) -> DataFrame:
        """Return every user-item pair with its ``score`` and ``masked_score``, which is 0 for rated items."""

        def flatten_scores(tile: ScoreTile) -> pa.RecordBatch:
            user_idx, item_idx = np.indices(tile.values.shape).reshape(2, -1)
            return tile.cells(
                user_idx,
                item_idx,
                score=tile.values.ravel(),
                masked_score=mask_rated(tile).ravel(),
            )

        return self._reduce(flatten_scores, f"{self._cell}, masked_score double").drop(
            "item_no"
        )

    def top_k_items(self, k: int, rated: str = "zero") -> DataFrame:
        """Return each user's top items as ``(user_id, item_id, score, place)``; see :func:`mask_rated` for ``rated``."""

        def select_top_items(tile: ScoreTile) -> pa.RecordBatch:
            masked_scores = mask_rated(tile, rated)
            user_idx, item_idx, ranks = top_k_per_row(masked_scores, k)
            return tile.cells(
                user_idx, item_idx, score=masked_scores[user_idx, item_idx], place=ranks
            )

        ranked = self._reduce(select_top_items, f"{self._cell}, place long")
        if self._blocks > 1:
            ranked = top_k(ranked, ["user_id"], [desc("score"), "item_no"], k)
        return ranked.drop("item_no")

    def top_k_users(self, k: int) -> DataFrame:
        """For each item, return the ``k`` users with the highest positive score among those who have not rated it."""

        def select_top_users(tile: ScoreTile) -> pa.RecordBatch:
            user_order = np.asarray(pc.sort_indices(tile.users["user_id"]))
            masked_scores = np.where(
                tile.rated | (tile.values <= 0), -np.inf, tile.values
            )
            item_idx, user_idx, _ = top_k_per_row(masked_scores[user_order].T, k)
            return tile.cells(
                user_order[user_idx],
                item_idx,
                score=tile.values[user_order[user_idx], item_idx],
            )

        candidates = self._reduce(select_top_users, self._cell, by_item=True)
        return top_k(candidates, ["item_id"], [desc("score"), "user_id"], k).drop(
            "item_no"
        )

    def places(self, targets: DataFrame) -> DataFrame:
        """Rank one unrated target ``item_id`` per user among all their unrated items, returning ``(user_id, place)``."""
        target_features = lookup(
            targets.select("user_id", "item_id"),
            self._catalogue.drop("block"),
            "item_id",
            "inner",
        )
        terms = target_features.join(self.profiles, ["user_id", "feature_id"], "left")
        raw_score = coalesce(F.sum(col("raw_weight") * col("value")), lit(0.0))
        scored_targets = terms.groupBy("user_id").agg(
            F.max("item_no").alias("target_no"), raw_score.alias("target_raw")
        )

        def count_higher_ranked(tile: ScoreTile) -> pa.RecordBatch:
            target_no = np.asarray(tile.users["target_no"])[:, None]
            target_score = np.divide(tile.users["target_raw"], tile.users["total"])[
                :, None
            ]
            item_no = np.asarray(tile.items["item_no"])
            ranks_higher = (tile.values > target_score) | (
                (tile.values == target_score) & (item_no < target_no)
            )
            unrated_higher = ranks_higher & (item_no != target_no) & ~tile.rated
            return pa.record_batch(
                {"user_id": tile.users["user_id"], "ahead": unrated_higher.sum(axis=1)}
            )

        counts = self._reduce(
            count_higher_ranked, f"{self._user}, ahead long", scored_targets
        )
        return counts.groupBy("user_id").agg((F.sum("ahead") + 1).alias("place"))

    def explain(self, recommendations: DataFrame) -> DataFrame:
        """Add the rated item that contributes most to each positive score, and the number of contributing items.

        The new columns are ``because_item_id``, ``contribution`` and ``contributing_items``.
        """
        item_features = self._features.select(
            "item_id", "feature_id", col("value").alias("wanted")
        )
        recommended_features = lookup(
            recommendations.filter(col("score") > 0), item_features, "item_id", "inner"
        )
        history = lookup(self.ratings, self._features, "item_id", "inner")
        history = history.withColumnRenamed("item_id", "because_item_id")
        shared_features = recommended_features.join(history, ["user_id", "feature_id"])
        contribution = F.sum(col("rating") * col("value") * col("wanted")).alias(
            "share"
        )
        contributions = shared_features.groupBy(
            *recommendations.columns, "because_item_id", "item_no"
        ).agg(contribution)
        return contributions.groupBy(*recommendations.columns).agg(
            max_by("because_item_id", struct("share", -col("item_no"))).alias(
                "because_item_id"
            ),
            (col("score") * (F.max("share") / F.sum("share"))).alias("contribution"),
            count_if(col("share") > 0).alias("contributing_items"),
        )

    def _reduce(
        self,
        reduce_tile: Callable[[ScoreTile], pa.RecordBatch],
        schema: str,
        user_attributes: DataFrame | None = None,
        by_item: bool = False,
    ) -> DataFrame:
        """Apply ``reduce_tile`` to every score tile. If given, ``user_attributes`` is inner-joined to the users first."""

        def reduce_block(
            users: pa.RecordBatch, cells: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            return map(reduce_tile, _score_block(users, cells, by_item))

        users = self._user_blocks()
        if user_attributes is not None:
            users = users.join(user_attributes, "user_id")
        return map_blocks(users, self._catalogue, reduce_block, schema, self._pairs)

    def _user_blocks(self) -> DataFrame:
        """Collect each user's ``weights`` and ``rated`` items per block, limited to that block to bound array sizes."""
        if self._blocks == 1:
            weights = self.profiles.withColumn("block", lit(0).cast("long"))
        else:
            feature_blocks = self._catalogue.select("feature_id", "block").distinct()
            block_weights = lookup(self.profiles, feature_blocks, "feature_id", "inner")
            totals = self.profiles.select("user_id", "total").distinct()
            replicated_totals = totals.withColumn(
                "block", explode_block_ids(self._blocks)
            )
            weights = block_weights.unionByName(
                replicated_totals, allowMissingColumns=True
            )
        rated = self.ratings.select(
            "user_id", "item_id", hash_block_id("item_id", self._blocks).alias("block")
        )
        weight_entry = when(
            col("feature_id").isNotNull(), struct("feature_id", "raw_weight")
        )
        entries = weights.unionByName(rated, allowMissingColumns=True)
        users = entries.groupBy("user_id", "block").agg(
            F.max("total").alias("total"),
            collect_list(weight_entry).alias("weights"),
            collect_list("item_id").alias("rated"),
        )
        return users.filter(col("total").isNotNull())


def mask_rated(tile: ScoreTile, rated: str = "zero") -> np.ndarray:
    """Mask the scores of rated items: 'zero' keeps them as candidates with score 0, and 'drop' excludes them."""
    return np.where(tile.rated, {"zero": 0.0, "drop": -np.inf}[rated], tile.values)


def _score_block(
    users: pa.RecordBatch, cells: pa.RecordBatch, by_item: bool
) -> Iterator[ScoreTile]:
    """Yield the score tiles for one block, split by user, or by item if ``by_item`` is set."""
    ordered = cells.sort_by([("item_no", "ascending"), ("item_id", "ascending")])
    items = ordered.take(
        pc.index_in(ordered["item_id"].unique(), ordered["item_id"])
    ).select(["item_id", "item_no"])
    for item_batch in slice_batch(items, 2 * users.num_rows) if by_item else [items]:
        batch_mask = pc.and_(
            cells["feature_id"].is_valid(),
            pc.is_in(cells["item_id"], item_batch["item_id"]),
        )
        yield from _score_tiles(users, item_batch, cells.filter(batch_mask))


def _score_tiles(
    users: pa.RecordBatch, items: pa.RecordBatch, cells: pa.RecordBatch
) -> Iterator[ScoreTile]:
    cells = cells.sort_by("feature_id")
    features, posting_counts = cells["feature_id"].value_counts().flatten()
    posting_items = _positions(cells["item_id"], items["item_id"])
    posting_values = np.asarray(cells["value"])
    # Append an empty posting list for features that none of these items has.
    posting_offsets = counts_to_offsets(np.asarray(posting_counts))
    posting_counts = np.append(posting_counts, 0)

    for user_batch in slice_batch(users, max(items.num_rows, cells.num_rows)):
        rows, weights = explode_lists(user_batch["weights"])
        feature_idx = _positions(weights.field("feature_id"), features)
        weight_idx, list_position = expand_run_lengths(posting_counts[feature_idx])
        posting_idx = posting_offsets[feature_idx][weight_idx] + list_position
        terms = (
            np.asarray(weights.field("raw_weight"))[weight_idx]
            * posting_values[posting_idx]
        )
        raw_scores = np.bincount(
            (rows * items.num_rows)[weight_idx] + posting_items[posting_idx],
            terms,
            user_batch.num_rows * items.num_rows,
        )
        scores = (
            raw_scores.reshape(user_batch.num_rows, -1)
            / np.asarray(user_batch["total"])[:, None]
        )

        rated = np.zeros(scores.shape, bool)
        rows, rated_ids = explode_lists(user_batch["rated"])
        columns = _positions(rated_ids, items["item_id"])
        rated[rows[columns >= 0], columns[columns >= 0]] = True
        yield ScoreTile(user_batch, items, scores, rated)


def _positions(ids: pa.Array, reference_ids: pa.Array) -> np.ndarray:
    """Return the index of each id in ``reference_ids``, or -1 if it is missing."""
    return np.asarray(pc.index_in(ids, reference_ids).fill_null(-1))
