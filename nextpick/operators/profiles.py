"""User preference profiles: the share of a user's ratings attributed to each item feature.

The inputs are sparse: ``ratings`` is ``(user_id, item_id, rating)`` with one row per rated item, and
``item_features`` is ``(item_id, feature_id, value)``. Weights are normalized by the user's total only in the last
step. Sums of ratings are exact in doubles, so mathematically equal weights and scores compare equal.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from nextpick.operators.joins import lookup
from nextpick.operators.ordering import number_rows
from nextpick.runtime import checkpoint_and_measure


def compute_user_feature_weights(
    ratings: DataFrame, item_features: DataFrame
) -> DataFrame:
    """Multiply the rating matrix by the feature matrix, returning ``(user_id, feature_id, raw_weight)``."""
    joined = lookup(ratings, item_features, "item_id", "inner")
    return joined.groupBy("user_id", "feature_id").agg(
        F.sum(col("rating") * col("value")).alias("raw_weight")
    )


def normalize_profiles(weights: DataFrame) -> DataFrame:
    """Add each user's ``total`` and a ``weight`` that sums to 1 per user. Drop users whose total is 0.

    Each user has at most one row per feature here, regardless of their number of ratings.
    """
    with_totals = weights.withColumn(
        "total", F.sum("raw_weight").over(Window.partitionBy("user_id"))
    )
    return with_totals.filter(col("total") != 0).withColumn(
        "weight", col("raw_weight") / col("total")
    )


def build_profiles(ratings: DataFrame, item_features: DataFrame) -> DataFrame:
    """Return ``(user_id, feature_id, raw_weight, total, weight)`` for each feature of a user's rated items."""
    return normalize_profiles(compute_user_feature_weights(ratings, item_features))


class NumberedFeatures(NamedTuple):
    """A checkpointed feature table with a 0-based ``feature_no`` in id order, and its row count."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, features: DataFrame) -> NumberedFeatures:
        """Number the rows of a feature table whose ``feature_id`` is unique."""
        rows, metrics = checkpoint_and_measure(
            number_rows(features, ["feature_id"], "feature_no"), count=F.count("*")
        )
        return cls(rows, metrics["count"])


def _fill_missing_features(
    profiles: DataFrame, features: NumberedFeatures
) -> DataFrame:
    """Return ``(user_id, entries)`` with every feature's ``feature_no`` and ``weight``. Zeros are never shuffled."""
    weights = lookup(
        profiles,
        features.rows.select("feature_id", "feature_no"),
        "feature_id",
        "inner",
    )
    nonzero_entries = collect_list(
        when(col("weight") != 0, struct("feature_no", "weight"))
    )
    all_indices = F.slice(
        sequence(lit(0).cast("long"), lit(features.count)), 1, features.count
    )
    missing_indices = array_except(all_indices, nonzero_entries["feature_no"])
    zero_entries = transform(
        missing_indices,
        lambda i: struct(i.alias("feature_no"), lit(0.0).alias("weight")),
    )
    return weights.groupBy("user_id").agg(
        concat(nonzero_entries, zero_entries).alias("entries")
    )


def densify_profiles(profiles: DataFrame, features: NumberedFeatures) -> DataFrame:
    """Return ``(user_id, vector)`` with the weight of every feature in id order, including zeros."""
    return _fill_missing_features(profiles, features).select(
        "user_id", sort_array("entries")["weight"].alias("vector")
    )


def rank_user_features(profiles: DataFrame, features: NumberedFeatures) -> DataFrame:
    """Return one row per user and feature, with its ``weight`` (including zeros) and 1-based rank in ``place``.

    Features are ranked by descending weight, and ties go to the lower ``feature_id``.
    """
    keyed_entries = transform(
        "entries", lambda entry: struct(-entry["weight"], entry.alias("entry"))
    )
    ranking = posexplode(sort_array(keyed_entries)["entry"]).alias("position", "entry")
    exploded = _fill_missing_features(profiles, features).select("user_id", ranking)
    ranked = exploded.select(
        "user_id", (col("position") + 1).cast("long").alias("place"), "entry.*"
    )
    return lookup(ranked, features.rows, "feature_no").drop("feature_no")
