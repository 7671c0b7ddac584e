"""Top-k recommendations of unviewed articles for each visitor.

Visitors who last viewed the same article share its ranking. For a visitor who has viewed ``n`` candidates, the top
``n + k`` contain ``k`` unviewed ones, so each article is ranked only to the maximum depth its visitors need. The result
is exact, and the row count scales with the number of views rather than with visitors times articles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    least,
    lit,
    log,
    sequence,
    struct,
)

from nextpick.network.features import encode_articles
from nextpick.network.model import Model
from nextpick.network.scorers import create_scorer
from nextpick.operators.joins import lookup
from nextpick.operators.ordering import number_rows, top_k
from nextpick.operators.vocabulary import select_vocabulary
from nextpick.runtime import checkpoint, checkpoint_and_measure, run_concurrently

_RECOMMENDATION_SCHEMA = "visitor_id string, place long, current_id string, recommended_id string, probability double"


def recommend_unviewed_articles(
    views: DataFrame, articles: DataFrame, model: Model, word_vectors: DataFrame, k: int
) -> DataFrame:
    """Return ``(visitor_id, place, current_id, recommended_id, probability)`` for each visitor's top ``k`` unviewed articles.

    ``views`` must be materialized, with one row per ``visitor_id`` and ``content_id``; the latest ``moment`` marks the
    current article. ``articles`` must also be materialized, with each article's imputed fields and its raw id as
    ``current_id``. Only classes in ``articles`` are recommended, but probabilities are normalized over all classes.
    """
    spark = views.sparkSession
    vocabulary = select_vocabulary(
        model.vocabularies, "content_ids", "current_id", "line_no"
    )
    available = vocabulary.join(articles, "current_id", "semi").withColumnRenamed(
        "current_id", "content_id"
    )
    candidates, counts = checkpoint_and_measure(
        number_rows(available, ["line_no"], "class_no"), classes=count("*")
    )
    if not counts["classes"]:
        return spark.createDataFrame([], _RECOMMENDATION_SCHEMA)

    viewed = lookup(views, candidates.drop("line_no"), "content_id")
    current_id = F.max(struct("moment", "content_id"))["content_id"]
    depth = count("class_no") + k
    visitors = checkpoint(
        viewed.groupBy("visitor_id").agg(
            current_id.alias("current_id"), depth.alias("depth")
        )
    )
    max_depths = visitors.groupBy("current_id").agg(F.max("depth").alias("depth"))
    encoded = encode_articles(
        articles.join(max_depths, "current_id"),
        model.vocabularies,
        word_vectors,
        model.shape,
    )
    # Scoring an article is expensive, so use one partition per core even when there are few articles.
    encoded = checkpoint(
        encoded.repartition(spark.sparkContext.defaultParallelism, "current_id")
    )

    candidate_model = _restrict_to_candidates(model, candidates, counts["classes"])
    ranked, top_predictions = run_concurrently(
        spark,
        lambda: create_scorer(candidate_model)
        .top_classes(encoded, ["current_id"], "depth")
        .drop("probability"),
        lambda: create_scorer(model).top_classes(encoded, ["current_id"], 1),
    )
    log_normalizers = top_predictions.select(
        "current_id", (col("logit") - log("probability")).alias("log_total")
    )
    probability = exp(col("logit") - col("log_total")).alias("probability")
    rankings = ranked.join(log_normalizers, "current_id").select(
        "current_id", "place", "class_no", probability
    )

    ranks = explode(sequence(lit(1), least("depth", lit(counts["classes"])))).alias(
        "place"
    )
    visitor_rankings = lookup(
        visitors.select("visitor_id", "current_id", ranks),
        rankings,
        ["current_id", "place"],
        "inner",
    )
    top_unviewed = top_k(
        visitor_rankings.join(viewed, ["visitor_id", "class_no"], "anti"),
        ["visitor_id"],
        ["place"],
        k,
    )
    id_lookup = candidates.select("class_no", col("content_id").alias("recommended_id"))
    return lookup(top_unviewed, id_lookup, "class_no").select(
        "visitor_id", "place", "current_id", "recommended_id", "probability"
    )


def _restrict_to_candidates(
    model: Model, candidates: DataFrame, num_candidates: int
) -> Model:
    """Return a model with only the candidates' output units, reindexed by ``class_no``."""
    units = model.tensor("logits").join(
        candidates.withColumnRenamed("line_no", "row_no"), "row_no"
    )
    reindexed = units.select(
        lit("logits").alias("tensor"),
        col("class_no").alias("row_no"),
        "weights",
        "bias",
    )
    num_dropped = model.shape.content_ids - num_candidates
    shape = model.shape._replace(
        content_ids=num_candidates,
        added_classes=model.shape.added_classes - num_dropped,
    )
    return Model(
        shape,
        model.weights.filter(col("tensor") != "logits").unionByName(reindexed),
        model.vocabularies,
    )
