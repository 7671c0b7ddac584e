"""Article recommenders that need no trained network, used as baselines and cold-start fallbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextpick.functions.articles import clean_title
from nextpick.operators import clickstream, neighbours, transitions
from nextpick.operators.catalog import (
    get_article_attributes,
    count_variants,
    select_most_frequent_attributes,
)
from nextpick.operators.examples import LABEL
from nextpick.operators.shelves import recommend_unread
from nextpick.operators.text_vectors import embed_text
from nextpick.operators.walk import compute_pagerank
from nextpick.runtime import checkpoint
from nextpick.sources.example_files import TEST_FILES, TRAINING_FILES, ExampleFiles
from nextpick.sources.tables import read_hits, read_sessions, read_table


def top_article_transitions(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """List for each article the ``k`` articles most often read next."""
    return transition_lists(read_sessions(spark, data_dir, copy_ids=True), k)


def transition_lists(sessions: DataFrame, k: int) -> DataFrame:
    """Compute :func:`top_article_transitions` from ``sessions``, which must have a ``copy_id`` column."""
    reads = clickstream.filter_article_reads(clickstream.flatten_hits(sessions))
    read_keys = reads.select("visitor_id", *clickstream.READ_ORDER, "copy_id")
    examples = clickstream.add_next_content_id(
        read_keys, clickstream.sample_range_boundaries(sessions)
    )
    return transitions.top_transitions(transitions.count_transitions(examples), k)


def evaluate_count_baselines(
    spark: SparkSession, data_dir: str, examples_dir: str | None = None
) -> DataFrame:
    """Evaluate two count-based recommenders on the test files, as baselines for the trained network."""
    train_files, test_files = (
        ExampleFiles(spark, data_dir, examples_dir, pattern)
        for pattern in (TRAINING_FILES, TEST_FILES)
    )
    return transitions.evaluate_baselines(train_files.examples(), test_files.examples())


def article_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles by PageRank over the observed transitions, excluding empty ids and self-transitions."""
    current_id = col("content_id")
    next_id = col(LABEL)
    is_valid_transition = (current_id != "") & (next_id != "") & (current_id != next_id)
    examples = read_table(spark, data_dir, "example_rows").filter(is_valid_transition)
    return compute_pagerank(transitions.count_transitions(examples))


def recommend_articles_by_profile(
    spark: SparkSession, data_dir: str, k: int = 2
) -> DataFrame:
    """Recommend ``k`` unread articles to every visitor, based on the categories and authors they read."""
    return profile_lists(read_hits(spark, data_dir), k)


def profile_lists(hits: DataFrame, k: int) -> DataFrame:
    """Compute :func:`recommend_articles_by_profile` with a single scan of ``hits``."""
    features = ["category", "author"]
    variants = checkpoint(count_variants(hits, features, "visitor_id"))
    reads = variants.dropna(subset="visitor_id").select(
        "visitor_id", "content_id", col("page_hits").alias("rating")
    )
    return recommend_unread(
        reads, select_most_frequent_attributes(variants, features), k
    )


def similar_articles_by_title(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find each article's ``k`` nearest neighbours by title embedding. Also works for cold-start articles."""
    return neighbours.nearest_neighbours(
        _load_title_vectors(spark, data_dir), k
    ).withColumnRenamed("item_id", "content_id")


def approx_similar_articles(
    spark: SparkSession, data_dir: str, k: int = 5, recall: float = 0.96
) -> DataFrame:
    """Find approximate nearest neighbours at a target ``recall``, for catalogues too large to compare all pairs."""
    neighbours_df = neighbours.approximate_neighbours(
        _load_title_vectors(spark, data_dir), k, recall
    )
    return neighbours_df.withColumnRenamed("item_id", "content_id")


def _load_title_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_title_vectors(
        read_hits(spark, data_dir), read_table(spark, data_dir, "word_vectors")
    )


def build_title_vectors(hits: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Embed each article's most frequent title, returning ``(item_id, vector)``."""
    titles = get_article_attributes(hits, ["title"]).withColumn(
        "title", clean_title("title")
    )
    embeddings = embed_text(titles, "title", word_vectors)
    return embeddings.select(
        col("content_id").alias("item_id"), col("title_vector").alias("vector")
    )
