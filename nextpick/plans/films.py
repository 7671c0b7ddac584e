"""Jobs that build viewer preference profiles from film ratings and use them to recommend films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from nextpick.operators import ratings
from nextpick.operators.joins import lookup
from nextpick.operators.ordering import latest
from nextpick.operators.profiles import (
    NumberedFeatures,
    build_profiles,
    rank_user_features,
)
from nextpick.operators.recommender import ProfileRecommender
from nextpick.operators.segments import segment_users
from nextpick.runtime import checkpoint, run_concurrently, resolve_output_dir
from nextpick.sources.tables import quarantine, read_table, write_table

CUTOFFS = (1, 2, 10, 100)

# Map the tables' viewer, film and genre columns to the recommender's user, item and feature columns.
_GENERIC_NAMES = {
    "viewer_id": "user_id",
    "film_id": "item_id",
    "film_no": "item_no",
    "genre_no": "feature_id",
    "flag": "value",
}


def _to_generic_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(_GENERIC_NAMES)


def _to_film_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(
        {
            generic_column: film_column
            for film_column, generic_column in _GENERIC_NAMES.items()
        }
    )


def _load_films_and_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    films = read_table(spark, data_dir, "films")
    return films, ratings.get_current_ratings(
        read_table(spark, data_dir, "film_ratings"), films
    )


def _build_genre_recommender(
    current_ratings: DataFrame, films: DataFrame, genres: DataFrame
) -> ProfileRecommender:
    return ProfileRecommender(
        _to_generic_columns(current_ratings),
        _to_generic_columns(films),
        _to_generic_columns(ratings.explode_film_genres(films, genres)),
    )


def _build_genre_profiles(
    current_ratings: DataFrame, films: DataFrame, genres: DataFrame
) -> DataFrame:
    return build_profiles(
        _to_generic_columns(current_ratings),
        _to_generic_columns(ratings.explode_film_genres(films, genres)),
    )


def _rank_genres_with_names(
    profiles: DataFrame, genres: NumberedFeatures, viewers: DataFrame
) -> DataFrame:
    with_names = profiles.join(_to_generic_columns(viewers), "user_id", "left")
    # Pack the name into the user key so that the join runs before each viewer is exploded into one row per genre.
    ranked = rank_user_features(
        with_names.withColumn("user_id", struct("user_id", "viewer_name")), genres
    )
    columns = (
        "user_id.user_id",
        "place",
        "user_id.viewer_name",
        "feature_id",
        "genre_name",
        "weight",
    )
    return _to_film_columns(ranked.select(*columns))


def build_viewer_profiles(
    current_ratings: DataFrame, films: DataFrame, genres: DataFrame
) -> DataFrame:
    """Build ``(viewer_id, genre_no, raw_weight, weight)`` profiles from the current ratings."""
    return _to_film_columns(_build_genre_profiles(current_ratings, films, genres)).drop(
        "total"
    )


def get_top_k_films(
    current_ratings: DataFrame, films: DataFrame, genres: DataFrame, k: int
) -> DataFrame:
    """Return ``(viewer_id, film_id, score, place)`` for each viewer's top ``k`` films, given the current ratings."""
    return _to_film_columns(
        _build_genre_recommender(current_ratings, films, genres).top_k_items(k)
    )


def recommend_films(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 2
) -> DataFrame:
    """Write each viewer's genres ranked by weight and their top ``k`` films, with names, based on the rating log.

    Already rated films score 0 but remain candidates; :func:`recommend_unrated_films` excludes them.
    """
    films, current_ratings = _load_films_and_ratings(spark, data_dir)
    return _publish_recommendations(
        current_ratings, films, data_dir, resolve_output_dir(spark, output_dir), k
    )


def recommend_films_from_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 2
) -> DataFrame:
    """Recommend films like :func:`recommend_films` from a dense rating matrix, and report rows of the wrong length."""
    output_path = resolve_output_dir(spark, output_dir)
    rating_matrix = read_table(spark, data_dir, "rating_matrix")
    films = read_table(spark, data_dir, "films")
    message = "rating lists do not have one cell per film"
    quarantine(
        ratings.find_malformed_matrix_rows(rating_matrix, films),
        f"{output_path}/misshapen_rating_lists",
        message,
    )
    return _publish_recommendations(
        ratings.extract_matrix_ratings(rating_matrix, films),
        films,
        data_dir,
        output_path,
        k,
    )


def _publish_recommendations(
    current_ratings: DataFrame,
    films: DataFrame,
    data_dir: str,
    output_path: str,
    k: int,
) -> DataFrame:
    spark = films.sparkSession
    genres = read_table(spark, data_dir, "genres")
    viewers = read_table(spark, data_dir, "viewers")
    recommender, indexed_genres = run_concurrently(
        spark,
        lambda: _build_genre_recommender(current_ratings, films, genres),
        lambda: NumberedFeatures.of(_to_generic_columns(genres)),
    )

    def write_genre_rankings() -> DataFrame:
        ranked = _rank_genres_with_names(recommender.profiles, indexed_genres, viewers)
        return write_table(
            ranked.drop("genre_no", "weight"), f"{output_path}/viewer_genres"
        )

    def write_recommendations() -> DataFrame:
        top_films = _to_film_columns(recommender.top_k_items(k)).join(
            viewers, "viewer_id", "left"
        )
        with_titles = lookup(
            top_films, films.select("film_id", "film_title"), "film_id"
        )
        result = with_titles.select(
            "viewer_id", "place", "viewer_name", "film_id", "film_title", "score"
        )
        return write_table(result, f"{output_path}/film_recommendations")

    _, recommendations = run_concurrently(
        spark, write_genre_rankings, write_recommendations
    )
    return recommendations


def recommend_unrated_films(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each viewer's top ``k`` films, excluding those they have already rated."""
    films, current_ratings = _load_films_and_ratings(spark, data_dir)
    top_films = _build_genre_recommender(
        current_ratings, films, read_table(spark, data_dir, "genres")
    ).top_k_items(k, rated="drop")
    return _to_film_columns(top_films).select("viewer_id", "place", "film_id", "score")


def recommend_films_by_keywords(
    spark: SparkSession, data_dir: str, k: int = 2
) -> DataFrame:
    """Run the profile recommender on sparse, high-cardinality keyword features instead of genres."""
    films, current_ratings = map(
        _to_generic_columns, _load_films_and_ratings(spark, data_dir)
    )
    keywords = _to_generic_columns(
        ratings.k_hot_features(films, "item_id", "keywords", "feature_id")
    )
    top_films = ProfileRecommender(current_ratings, films, keywords).top_k_items(k)
    return _to_film_columns(top_films).select("viewer_id", "place", "film_id", "score")


def explain_film_recommendations(
    spark: SparkSession, data_dir: str, k: int = 2
) -> DataFrame:
    """Attribute each recommendation to the already rated film that contributes most to its score."""
    films, current_ratings = _load_films_and_ratings(spark, data_dir)
    recommender = _build_genre_recommender(
        current_ratings, films, read_table(spark, data_dir, "genres")
    )
    explanations = _to_film_columns(recommender.explain(recommender.top_k_items(k)))
    titles = films.select(
        col("film_id").alias("because_item_id"),
        col("film_title").alias("because_title"),
    )
    return lookup(explanations, titles, "because_item_id").select(
        "viewer_id",
        "place",
        "film_id",
        "score",
        col("because_item_id").alias("because_film_id"),
        "because_title",
        "contribution",
        col("contributing_items").alias("contributing_films"),
    )


def film_audiences(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` viewers by profile score for each film, including films with no ratings."""
    films, current_ratings = _load_films_and_ratings(spark, data_dir)
    top_viewers = _build_genre_recommender(
        current_ratings, films, read_table(spark, data_dir, "genres")
    ).top_k_users(k)
    return _to_film_columns(top_viewers).select(
        "film_id", "place", "viewer_id", "score"
    )


def evaluate_film_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each viewer's most recently rated film and compute the hit rate at each cutoff."""
    films, current_ratings = _load_films_and_ratings(spark, data_dir)
    current_ratings = checkpoint(current_ratings)
    holdout = checkpoint(
        latest(current_ratings, ["viewer_id"], ratings.RATING_VERSION).select(
            *ratings.RATING_KEY
        )
    )
    train_ratings = current_ratings.join(holdout, list(ratings.RATING_KEY), "anti")
    holdout_ranks = _build_genre_recommender(
        train_ratings, films, read_table(spark, data_dir, "genres")
    ).places(_to_generic_columns(holdout))

    hit_counts = (
        struct(
            lit(cutoff).cast("long").alias("cutoff"),
            count_if(col("place") <= cutoff).alias("hit_count"),
        )
        for cutoff in CUTOFFS
    )
    metrics = holdout_ranks.agg(
        count("*").alias("tested"), array(*hit_counts).alias("hits")
    ).select("tested", inline("hits"))
    return metrics.select(
        "cutoff",
        "tested",
        "hit_count",
        try_divide("hit_count", "tested").alias("hit_rate"),
    )


def score_all_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full viewer-by-film score matrix from the rating matrix, before and after masking rated films."""
    films = read_table(spark, data_dir, "films")
    matrix_ratings = ratings.extract_matrix_ratings(
        read_table(spark, data_dir, "rating_matrix"), films
    )
    return _to_film_columns(
        _build_genre_recommender(
            matrix_ratings, films, read_table(spark, data_dir, "genres")
        ).score_items()
    )


def rating_matrix_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the dense rating matrix into a sparse table with one row per valid rating."""
    return ratings.extract_matrix_ratings(
        read_table(spark, data_dir, "rating_matrix"),
        read_table(spark, data_dir, "films"),
    )


def film_keywords_k_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the films' keyword lists as a sparse k-hot matrix, and write the keyword index."""
    features = ratings.k_hot_features(
        read_table(spark, data_dir, "films"), "film_id", "keywords", "keyword"
    )
    keyword_index = ratings.number_tags(features, "keyword", "keyword_no")
    keywords = write_table(
        keyword_index, f"{resolve_output_dir(spark, output_dir)}/keywords"
    )
    return lookup(features, keywords, "keyword").select(
        "film_id", "keyword", "keyword_no", "flag"
    )


def viewer_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each viewer's preference profile: their ratings summed per genre and normalized to sum to 1."""
    films, current_ratings = _load_films_and_ratings(spark, data_dir)
    return build_viewer_profiles(
        current_ratings, films, read_table(spark, data_dir, "genres")
    )


def rank_viewer_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all genres for each viewer by profile weight, and include the viewer and genre names."""
    films, current_ratings = _load_films_and_ratings(spark, data_dir)
    genres = read_table(spark, data_dir, "genres")
    profiles = _build_genre_profiles(current_ratings, films, genres)
    viewers = read_table(spark, data_dir, "viewers")
    return _rank_genres_with_names(
        profiles, NumberedFeatures.of(_to_generic_columns(genres)), viewers
    )


def cluster_viewer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 8
) -> DataFrame:
    """Cluster viewers into segments by their genre profiles, and write each segment's mean profile and size."""
    films, current_ratings = _load_films_and_ratings(spark, data_dir)
    genres = read_table(spark, data_dir, "genres")
    assignments, summary = segment_users(
        _build_genre_profiles(current_ratings, films, genres),
        _to_generic_columns(genres),
        segments,
    )
    write_table(
        summary.withColumnRenamed("users", "viewers"),
        f"{resolve_output_dir(spark, output_dir)}/segments",
    )
    return _to_film_columns(assignments)
