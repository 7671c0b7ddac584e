"""Recommenders based on article-to-article transition counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    sort_array,
    struct,
)

from nextpick.operators.examples import LABEL
from nextpick.operators.joins import lookup
from nextpick.operators.ordering import top_k
from nextpick.runtime import checkpoint


def count_transitions(examples: DataFrame) -> DataFrame:
    """Count examples per article pair, as ``(content_id, next_content_id, transitions)``."""
    return examples.groupBy("content_id", LABEL).agg(count("*").alias("transitions"))


def top_transitions(counts: DataFrame, k: int) -> DataFrame:
    """Return each article's ``k`` most frequent successors with ``place`` and ``share``, breaking ties by lowest id."""
    counts = checkpoint(counts)
    totals = counts.groupBy("content_id").agg(F.sum("transitions").alias("departures"))
    share = (col("transitions") / col("departures")).alias("share")
    return (
        _top_k_successors(counts, k)
        .join(totals, "content_id")
        .select("content_id", "place", LABEL, "transitions", share)
    )


def _top_k_successors(counts: DataFrame, k: int) -> DataFrame:
    return top_k(counts, ["content_id"], [desc("transitions"), LABEL], k)


def evaluate_baselines(
    train_df: DataFrame, test_df: DataFrame, k: int = 10
) -> DataFrame:
    """Compute the accuracy and top-k accuracy on ``test_df`` of two baselines fitted on ``train_df``.

    'popular' recommends the most frequent labels. 'follows' recommends the most frequent successors of the current
    article, falling back to 'popular' for articles not seen in training.
    """
    counts = checkpoint(count_transitions(train_df))
    ranked_labels = sort_array(collect_list(struct(-col("transitions"), LABEL)))[LABEL]
    label_counts = counts.groupBy(LABEL).agg(F.sum("transitions").alias("transitions"))
    popular_labels = (
        label_counts.orderBy(desc("transitions"), LABEL)
        .limit(k)
        .agg(ranked_labels)
        .scalar()
    )
    successors = (
        _top_k_successors(counts, k)
        .groupBy("content_id")
        .agg(ranked_labels.alias("follows"))
    )

    predictions = lookup(test_df, successors, "content_id").withColumn(
        "popular", popular_labels
    )
    results = []
    for baseline, recs in {
        "popular": col("popular"),
        "follows": coalesce("follows", "popular"),
    }.items():
        label_rank = array_position(recs, col(LABEL))
        results.append(
            struct(
                lit(baseline).alias("baseline"),
                count("*").alias("examples"),
                avg((label_rank == 1).cast("long")).alias("accuracy"),
                avg((label_rank > 0).cast("long")).alias(f"top_{k}_accuracy"),
            )
        )
    return predictions.agg(array(*results).alias("results")).select(inline("results"))
