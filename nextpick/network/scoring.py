"""Network predictions and evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from nextpick.functions.vectors import predicted_class, softmax
from nextpick.network.features import (
    encode_articles,
    example_count,
    aggregate_examples_by_article,
    apply_to_distinct,
)
from nextpick.network.model import Model
from nextpick.network.scorers import Scorer, create_scorer
from nextpick.operators.examples import ARTICLE_FIELDS, LABEL
from nextpick.operators.vocabulary import UNKNOWN_LABEL, decode_ids
from nextpick.runtime import checkpoint


def recommend(
    articles: DataFrame,
    model: Model,
    word_vectors: DataFrame,
    keep: Sequence[str],
    k: int = 1,
) -> DataFrame:
    """Return each imputed article's top ``k`` classes as ``(place, class_no, logit, probability, recommended_id)``."""
    encoded = encode_articles(articles, model.vocabularies, word_vectors, model.shape)
    top_classes = create_scorer(model).top_classes(encoded, keep, k)
    return decode_ids(
        top_classes, model.vocabularies, "content_ids", "class_no", "recommended_id"
    )


def predict(examples: DataFrame, model: Model, word_vectors: DataFrame) -> DataFrame:
    """Add the top class from :func:`recommend` to imputed examples. The current article is also a candidate."""
    recommend_top_class = partial(
        recommend, model=model, word_vectors=word_vectors, keep=ARTICLE_FIELDS
    )
    return apply_to_distinct(examples, ARTICLE_FIELDS, recommend_top_class).drop(
        "place"
    )


def predict_all_classes(
    examples: DataFrame, model: Model, word_vectors: DataFrame
) -> DataFrame:
    """Add the ``logits`` and ``probabilities`` of all classes, and the ``best_class``, to a few imputed examples."""
    encoded = encode_articles(examples, model.vocabularies, word_vectors, model.shape)
    logits = col("logits")
    scored = create_scorer(model).score_logits(encoded, examples.columns)
    return scored.withColumns(
        {"probabilities": softmax(logits), "best_class": predicted_class(logits)}
    )


def score_labels(
    examples: DataFrame, model: Model, word_vectors: DataFrame
) -> DataFrame:
    """Compute ``loss``, ``label_rank`` and ``correct`` per distinct article and known label in imputed examples."""
    labelled = aggregate_examples_by_article(
        examples, model.vocabularies, word_vectors, model.shape
    )
    scored = create_scorer(model).score_labels(labelled, ARTICLE_FIELDS)
    return decode_ids(
        scored, model.vocabularies, "content_ids", "label_no", LABEL
    ).drop("label_no", "examples")


def count_scored_examples() -> Column:
    """Return an aggregate over scored labels that counts examples with a known label, the metrics' denominator."""
    return coalesce(
        F.sum(when(col("label_no") != UNKNOWN_LABEL, col("examples"))), lit(0)
    )


def _weighted_mean(value: Column) -> Column:
    return try_divide(F.sum(value * col("examples")), count_scored_examples())


def cross_entropy() -> Column:
    """Return an aggregate for the mean negative log-probability of the label."""
    return _weighted_mean(col("loss"))


def accuracy() -> Column:
    """Return an aggregate for the fraction of examples whose predicted class matches the label."""
    return _weighted_mean(col("correct").cast("long"))


def top_k_accuracy(k: int = 10) -> Column:
    """Return an aggregate for the fraction of examples with fewer than ``k`` logits above the label's logit."""
    return _weighted_mean((col("label_rank") <= k).cast("long"))


def evaluate_model(
    labelled: DataFrame, scorer: Scorer, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute loss, accuracy and top-10 accuracy, overall or per group. Unknown labels only count as ``skipped``."""
    grouped = scorer.score_labels(labelled, group_by).groupBy(*group_by)
    return grouped.agg(
        count_scored_examples().alias("examples"),
        (coalesce(F.sum("examples"), lit(0)) - count_scored_examples()).alias(
            "skipped"
        ),
        cross_entropy().alias("loss"),
        accuracy().alias("accuracy"),
        top_k_accuracy(10).alias("top_10_accuracy"),
    )


def compute_class_exposure(labelled: DataFrame, scorer: Scorer, k: int) -> DataFrame:
    """Count the examples where each class ranks first, ranks in the top ``k``, is the label, or is correctly predicted."""
    articles = checkpoint(labelled.withColumn("examples", example_count()))
    num_examples = col("examples")
    prediction_counts = scorer.top_classes(articles, ["examples"], k).select(
        "class_no",
        when(col("place") == 1, num_examples).alias("times_first"),
        num_examples.alias(f"times_in_top_{k}"),
    )
    known_labels = scorer.score_labels(articles).filter(
        col("label_no") != UNKNOWN_LABEL
    )
    label_counts = known_labels.select(
        col("label_no").alias("class_no"),
        num_examples.alias("times_next"),
        when(col("correct"), num_examples).alias("times_correct"),
    )
    counts = prediction_counts.unionByName(
        label_counts, allowMissingColumns=True
    ).fillna(0)
    return counts.groupBy("class_no").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
