"""Streaming jobs. Each processes the files added since its last run with the same ``output_dir``.

Late data is always accepted, so there are no watermarks and state would never expire. State is therefore kept in
Parquet tables instead of the state store, and each micro-batch recomputes only the affected keys. The tables are
sorted by time or by a hash of the key, so that a small batch can skip most of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hour,
    lit,
    struct,
    timestamp_add,
)

from nextpick.network.features import apply_to_distinct
from nextpick.network.scoring import recommend
from nextpick.network.store import open_model
from nextpick.operators import clickstream
from nextpick.operators.examples import fill_defaults
from nextpick.operators.joins import lookup
from nextpick.operators.vocabulary import extract_entries
from nextpick.runtime import checkpoint_and_measure, resolve_output_dir
from nextpick.sources import schemas
from nextpick.sources.batch_tables import BatchTable
from nextpick.sources.tables import read_table, get_table_path
from nextpick.streaming.runner import process_available_batches, read_stream
from nextpick.streaming.tables import PairTable, ProfileTable


def _read_hit_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    sessions_df = read_stream(
        spark,
        get_table_path(data_dir, "web_sessions"),
        schemas.SESSIONS_SCHEMA,
        files_per_batch,
    )
    return clickstream.flatten_hits(sessions_df)


def stream_vocabularies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the first-seen and last-seen timestamps of each content id, category and author."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/vocabulary_register"
    entries_df = extract_entries(
        _read_hit_stream(spark, data_dir, files_per_batch), "visit_start"
    )
    visit_start = col("visit_start")
    occurrences_df = entries_df.select(
        "vocabulary",
        "entry",
        visit_start.alias("first_seen"),
        visit_start.alias("last_seen"),
    )

    def merge_time_ranges(df: DataFrame) -> DataFrame:
        aggregations = F.min("first_seen").alias("first_seen"), F.max(
            "last_seen"
        ).alias("last_seen")
        return df.groupBy("vocabulary", "entry").agg(*aggregations)

    entries_table = BatchTable(f"{job_dir}/entries", occurrences_df, merge_time_ranges)
    process_available_batches(
        occurrences_df, f"{job_dir}/progress", entries_table.upsert
    )
    return entries_table.read()


def stream_next_article_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Pair each article view with the visitor's next view by event time, splitting existing pairs for late views."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/article_pairs"
    views_df = clickstream.get_article_views(
        _read_hit_stream(spark, data_dir, files_per_batch)
    ).dropna(subset="visitor_id")
    pairs_table = PairTable(f"{job_dir}/links", views_df)
    process_available_batches(views_df, f"{job_dir}/progress", pairs_table.add)
    return pairs_table.read()


def stream_hourly_article_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain exact view and visitor counts per article and hour, as a trending fallback for new articles."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/hourly_views"
    viewed_at = col("viewed_at")
    group_keys = ["day", "hour", "content_id"]
    views_df = clickstream.get_article_views(
        _read_hit_stream(spark, data_dir, files_per_batch)
    )
    views_df = views_df.withColumns(
        {"day": viewed_at.cast("date"), "hour": hour(viewed_at)}
    )

    def aggregate_views(df: DataFrame) -> DataFrame:
        visitor_count = count_distinct("visitor_id").alias("visitors")
        return df.groupBy(group_keys).agg(count("*").alias("view_count"), visitor_count)

    def get_latest_counts(df: DataFrame) -> DataFrame:
        """Return the maximum counts per key, which are the latest because counts never decrease."""
        return df.groupBy(group_keys).agg(
            *(F.max(name).alias(name) for name in ("view_count", "visitors"))
        )

    distinct_views_table = BatchTable(
        f"{job_dir}/views", views_df, lambda df: df.distinct()
    )
    counts_table = BatchTable(
        f"{job_dir}/counts",
        aggregate_views(distinct_views_table.empty()),
        get_latest_counts,
    )

    def update_counts(batch_label: str, batch_df: DataFrame) -> None:
        distinct_views_table.upsert(batch_label, batch_df)
        batch_keys_df = (
            distinct_views_table.read_batch(batch_label).select(group_keys).distinct()
        )
        affected_keys_df, metrics = checkpoint_and_measure(
            batch_keys_df, first_day=F.min("day")
        )
        # Filter by day so that Parquet statistics can prune older batches.
        day_filter = col("day") >= lit(metrics["first_day"])
        counts_table.upsert(
            batch_label,
            aggregate_views(
                distinct_views_table.read(
                    lambda df: lookup(
                        df.filter(day_filter), affected_keys_df, group_keys, "semi"
                    )
                )
            ),
        )

    process_available_batches(views_df, f"{job_dir}/progress", update_counts)
    hour_start = timestamp_add("HOUR", "hour", col("day").cast("timestamp_ntz"))
    return counts_table.read().select(
        hour_start.alias("hour_start"), "content_id", "view_count", "visitors"
    )


def stream_recommend_next(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Append the model's recommendation for every article view as its session arrives."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_recommendations"
    model = open_model(spark, data_dir, model_dir)
    word_vectors_df = read_table(spark, data_dir, "word_vectors")
    page_hits_df = clickstream.filter_page_hits(
        _read_hit_stream(spark, data_dir, files_per_batch), "content_id"
    )
    tags = struct(*clickstream.DIMENSIONS).alias("tags")
    views_df = page_hits_df.select(
        "visit_id", "exported_at", "hit_number", "content_id", tags
    )
    template_df = views_df.drop("tags").withColumns(
        {"recommended_id": lit(""), "probability": lit(0.0)}
    )
    recommendations_table = BatchTable(f"{job_dir}/recommendations", template_df)

    def score_articles(distinct_tags_df: DataFrame) -> DataFrame:
        articles_df = fill_defaults(
            clickstream.clean_article_fields(distinct_tags_df.select("tags", "tags.*"))
        )
        return recommend(articles_df, model, word_vectors_df, ["tags"])

    def append_recommendations(batch_label: str, batch_df: DataFrame) -> None:
        recommendations_table.upsert(
            batch_label, apply_to_distinct(batch_df, ["tags"], score_articles)
        )

    process_available_batches(views_df, f"{job_dir}/progress", append_recommendations)
    return recommendations_table.read()


def stream_viewer_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each viewer's genre profile from new, changed and withdrawn ratings."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/current_profiles"
    films_df = read_table(spark, data_dir, "films")
    genres_df = read_table(spark, data_dir, "genres")
    log_path = get_table_path(data_dir, "film_ratings")
    rating_log_df = read_stream(
        spark, log_path, schemas.TABLE_SCHEMAS["film_ratings"], files_per_batch
    )
    profiles_table = ProfileTable(job_dir, rating_log_df, films_df, genres_df)
    process_available_batches(rating_log_df, f"{job_dir}/progress", profiles_table.add)
    return profiles_table.read()
