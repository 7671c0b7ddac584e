"""Jobs for model and feature selection: recommender backtests and feature importance."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    try_divide,
)

from nextpick.network.importance import block_importance
from nextpick.network.store import open_model
from nextpick.operators import clickstream
from nextpick.operators.examples import LABEL
from nextpick.operators.joins import lookup
from nextpick.operators.neighbours import nearest_neighbours
from nextpick.plans.articles import profile_lists, build_title_vectors, transition_lists
from nextpick.plans.predictions import build_article_recommendations
from nextpick.runtime import checkpoint, run_concurrently
from nextpick.sources.tables import read_imputed_examples, read_sessions, read_table

BACKTEST_TOP_K = 2


def backtest_article_recommenders(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: str = "2024-03-22 00:00:00",
) -> DataFrame:
    """Build four recommenders from the visits before ``cutoff`` (UTC) and evaluate them on the later visits.

    A test case is a transition between two different articles within a visit. Each recommender returns its top two
    articles, excluding the current one, and scores a hit if the visitor read one of them next.
    """
    sessions = read_sessions(spark, data_dir, copy_ids=True)
    is_before_cutoff = col("visit_start") < lit(cutoff).cast("timestamp_ntz")
    train_sessions = sessions.filter(is_before_cutoff)
    word_vectors = read_table(spark, data_dir, "word_vectors")
    hits = clickstream.flatten_hits(train_sessions)
    test_pairs = clickstream.build_within_visit_pairs(
        sessions.filter(~is_before_cutoff)
    )
    cases, network_recs, title_recs, transition_recs, profile_recs = run_concurrently(
        spark,
        partial(
            checkpoint,
            test_pairs.filter(col("content_id") != col(LABEL)).select(
                "visitor_id", "content_id", LABEL
            ),
        ),
        lambda: build_article_recommendations(
            hits, open_model(spark, data_dir, model_dir), word_vectors, BACKTEST_TOP_K
        ),
        lambda: nearest_neighbours(
            build_title_vectors(hits, word_vectors), BACKTEST_TOP_K
        ).withColumnRenamed("item_id", "content_id"),
        # Fetch one extra, because an article may be its own most frequent successor.
        partial(transition_lists, train_sessions, BACKTEST_TOP_K + 1),
        partial(profile_lists, hits, BACKTEST_TOP_K),
    )
    results = [
        _backtest_recommender(
            cases, "network", network_recs, "content_id", "recommended_id"
        ),
        _backtest_recommender(cases, "title", title_recs, "content_id", "similar_id"),
        _backtest_recommender(
            cases, "transitions", transition_recs, "content_id", LABEL
        ),
        _backtest_recommender(
            cases, "profile", profile_recs, "visitor_id", "content_id"
        ),
    ]
    return reduce(DataFrame.union, results)


def _backtest_recommender(
    cases: DataFrame, name: str, recs: DataFrame, key: str, article_col: str
) -> DataFrame:
    """Return one row of backtest metrics for ``recs``, which ranks ``article_col`` by ``place`` for each ``key``."""
    ranked_recs = recs.groupBy(key).agg(
        sort_array(collect_list(struct("place", article_col)))[article_col].alias(
            "listed"
        )
    )
    top_recs = F.slice(array_remove("listed", col("content_id")), 1, BACKTEST_TOP_K)
    predictions = lookup(cases, ranked_recs, key).select(
        LABEL, posexplode_outer(top_recs).alias("position", "offer")
    )
    counts = predictions.agg(
        lit(name).alias("recommender"),
        count_if(coalesce("position", lit(0)) == 0).alias("cases"),
        count_if(col("position") == 0).alias("served"),
        count_if(col("offer") == col(LABEL)).alias("hit_count"),
        count_distinct("offer").alias("articles_offered"),
    )
    return counts.withColumn("hit_rate", try_divide("hit_count", "cases"))


def feature_block_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure the importance of the network's five feature blocks by replacing each in turn with its mean."""
    model = open_model(spark, data_dir, model_dir)
    word_vectors = read_table(spark, data_dir, "word_vectors")
    return block_importance(read_imputed_examples(spark, data_dir), model, word_vectors)
