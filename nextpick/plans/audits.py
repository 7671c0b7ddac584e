"""Data quality jobs that report dropped, malformed, missing or stale inputs and measure their impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from nextpick.network.layers import Shape
from nextpick.operators import audits, ratings, vocabulary
from nextpick.operators.examples import fill_defaults, hash_split
from nextpick.runtime import checkpoint, resolve_output_dir
from nextpick.sources.example_files import ExampleFiles
from nextpick.sources.tables import (
    quarantine,
    read_hits,
    read_sessions,
    read_table,
    write_table,
)
from nextpick.sources.text_files import read_stored_vocabularies


def hit_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits that become examples and those dropped by each of the dataset builder's filters."""
    return audits.count_hit_outcomes(read_hits(spark, data_dir))


def dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the site's tagging by counting present, null and conflicting values for each custom dimension."""
    return audits.profile_dimension_usage(read_sessions(spark, data_dir))


def validate_article_dates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Convert article dates to months since 1970 and flag malformed ones, or fail on them if ``strict`` is set."""
    dates = audits.audit_article_dates(read_hits(spark, data_dir), strict)
    return checkpoint(dates) if strict else dates


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored model's vocabularies with current traffic, to see when it is time to retrain."""
    return vocabulary.detect_vocabulary_drift(
        read_stored_vocabularies(spark, data_dir), read_hits(spark, data_dir)
    )


def split_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored examples partitioned by split, and report their distribution over the ten hash buckets."""
    examples = read_table(spark, data_dir, "example_rows")
    write_table(
        hash_split(examples).drop("split_hash"),
        f"{resolve_output_dir(spark, output_dir)}/split",
        "set_name",
    )
    return audits.compute_split_balance(examples)


def validate_example_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    examples_dir: str | None = None,
    pattern: str = "*",
) -> DataFrame:
    """Quarantine CSV lines that are malformed or have an out-of-vocabulary label, each with a rejection reason."""
    parsed_df = ExampleFiles(spark, data_dir, examples_dir, pattern).lines()
    labelled_df = vocabulary.encode_labels(
        fill_defaults(parsed_df), read_stored_vocabularies(spark, data_dir)
    )
    reason = coalesce(
        "reason", when(col("label_no") == vocabulary.UNKNOWN_LABEL, "unknown_label")
    )
    rejected_df = labelled_df.select(
        "line_id", "file_name", "line_text", reason.alias("reason")
    ).dropna(subset="reason")
    return quarantine(
        rejected_df,
        f"{resolve_output_dir(spark, output_dir)}/rejected_lines",
        "lines cannot be trained on",
    )


def example_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each example field falls back to its default, and the mean article month before imputation."""
    return audits.profile_fields(read_table(spark, data_dir, "example_rows"))


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the content ids and authors that collide in a hash bucket and therefore share an embedding."""
    shape = Shape(
        **vocabulary.vocabulary_sizes(read_stored_vocabularies(spark, data_dir))
    )
    bucket_counts = {
        "content_id": shape.content_buckets,
        "author": shape.author_buckets,
    }
    return audits.find_bucket_collisions(
        read_table(spark, data_dir, "example_rows"), bucket_counts
    )


def missing_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-vocabulary title tokens with their occurrence, example and title counts."""
    examples = read_table(spark, data_dir, "example_rows")
    word_vectors = read_table(spark, data_dir, "word_vectors")
    return audits.find_oov_tokens(examples, word_vectors)


def validate_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rating actions that are invalid for building profiles, each with a rejection reason."""
    rating_log = read_table(spark, data_dir, "film_ratings")
    films = read_table(spark, data_dir, "films")
    rejected_df = ratings.get_rejected_actions(rating_log, films)
    return quarantine(
        rejected_df,
        f"{resolve_output_dir(spark, output_dir)}/rejected_ratings",
        "rating actions are unusable",
    )
