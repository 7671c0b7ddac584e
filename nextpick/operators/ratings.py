"""Convert film ratings and features to the sparse format used by the profile recommender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    explode,
    lit,
    posexplode,
    when,
)

from nextpick.operators.joins import lookup
from nextpick.operators.ordering import latest, number_rows

# Ratings range from 0 to 10, where 0 withdraws the rating. A viewer's latest action on a film takes precedence.
MAX_RATING = 10
RATING_KEY = ("viewer_id", "film_id")
RATING_VERSION = ("rated_at", "rating_id")


def _in_range(rating: Column) -> Column:
    return rating.between(0, MAX_RATING)


def matrix_to_long(
    matrix: DataFrame,
    id_column: str,
    array_column: str,
    index_column: str,
    value_column: str,
) -> DataFrame:
    """Return a dense matrix's non-zero cells as ``(id_column, index_column, value_column)``, with 0-based indices."""
    cells = matrix.select(
        id_column, posexplode(array_column).alias(index_column, value_column)
    ).filter(col(value_column) != 0)
    return cells.select(
        id_column, col(index_column).cast("long"), col(value_column).cast("double")
    )


def extract_matrix_ratings(rating_matrix: DataFrame, films: DataFrame) -> DataFrame:
    """Extract the ratings in a dense matrix that are non-zero, in range and at the index of a known film."""
    cells = matrix_to_long(
        rating_matrix, "viewer_id", "ratings", "film_no", "rating"
    ).filter(_in_range(col("rating")))
    ratings = lookup(cells, films.select("film_no", "film_id"), "film_no", "inner")
    return ratings.select("viewer_id", "film_id", "film_no", "rating")


def find_malformed_matrix_rows(rating_matrix: DataFrame, films: DataFrame) -> DataFrame:
    """Return the viewers whose ratings array is null or does not have one element per film."""
    film_count = films.agg(count("*")).scalar()
    row_sizes = rating_matrix.select(
        "viewer_id", array_size("ratings").alias("cells"), film_count.alias("films")
    )
    return row_sizes.filter(~col("cells").eqNullSafe(col("films")))


def filter_valid_actions(
    rating_log: DataFrame, films: DataFrame, *keep: str
) -> DataFrame:
    """Return the rating actions with a viewer, a known film and an in-range rating, including withdrawals."""
    complete_actions = rating_log.dropna(subset=list(RATING_KEY)).filter(
        _in_range(col("rating"))
    )
    valid_actions = lookup(complete_actions, films.select("film_id"), "film_id", "semi")
    return valid_actions.select(
        *RATING_KEY, col("rating").cast("double"), *RATING_VERSION, *keep
    )


def latest_actions(actions: DataFrame) -> DataFrame:
    """Return the latest action per viewer and film. Withdrawals are kept to supersede late-arriving older ratings."""
    return latest(actions, RATING_KEY, RATING_VERSION)


def drop_withdrawals(actions: DataFrame) -> DataFrame:
    """Keep only the actions with a positive rating."""
    return actions.filter(col("rating") > 0)


def get_current_ratings(rating_log: DataFrame, films: DataFrame) -> DataFrame:
    """Return the current ratings from a log containing updates, withdrawals, duplicates and invalid rows."""
    return drop_withdrawals(latest_actions(filter_valid_actions(rating_log, films)))


def get_rejected_actions(rating_log: DataFrame, films: DataFrame) -> DataFrame:
    """Return actions rejected by :func:`filter_valid_actions`, with the first ``reason`` and a count in ``copies``."""
    joined = lookup(
        rating_log, films.select("film_id", lit(True).alias("listed")), "film_id"
    )
    reason = (
        when(col("viewer_id").isNull(), "no_viewer")
        .when(col("film_id").isNull(), "no_film")
        .when(col("listed").isNull(), "unknown_film")
        .when(col("rating").isNull(), "no_rating")
        .when(~_in_range(col("rating")), "out_of_range")
    )
    rejected = joined.withColumn("reason", reason).filter(col("reason").isNotNull())
    return rejected.groupBy("rating_id", "viewer_id", "film_id", "reason").agg(
        count("*").alias("copies")
    )


def explode_film_genres(films: DataFrame, genres: DataFrame) -> DataFrame:
    """Return ``(film_id, genre_no, flag)`` for each flag that is set to 1 at the index of a known genre."""
    flags = matrix_to_long(films, "film_id", "genre_flags", "genre_no", "flag").filter(
        col("flag") == 1
    )
    return flags.join(genres, "genre_no", "semi").select("film_id", "genre_no", "flag")


def k_hot_features(
    items: DataFrame, id_column: str, array_column: str, tag_column: str
) -> DataFrame:
    """Return ``(id_column, tag_column, flag)`` for each distinct, non-empty tag in ``array_column``; the flag is 1."""
    exploded = items.select(
        id_column, explode(array_distinct(array_column)).alias(tag_column)
    )
    return exploded.filter(col(tag_column) != "").withColumn("flag", lit(1.0))


def number_tags(features: DataFrame, tag_column: str, output_column: str) -> DataFrame:
    """Assign 0-based numbers to the distinct tags from :func:`k_hot_features`, in code point order."""
    return number_rows(
        features.select(tag_column).distinct(), [tag_column], output_column
    )
