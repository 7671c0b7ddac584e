"""Feature importance by ablation: replace one input block with its mean over all examples, then re-evaluate.

A constant input is equivalent to a bias, so ablation modifies the first layer and leaves the examples unchanged.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, posexplode, when, zip_with

from nextpick.network.features import (
    example_count,
    aggregate_examples_by_article,
    with_features,
)
from nextpick.network.model import Model
from nextpick.network.scorers import create_scorer
from nextpick.network.scoring import evaluate_model
from nextpick.network.training import trainable
from nextpick.runtime import checkpoint, run_concurrently

_RESULT_SCHEMA = "muted_block string, examples long, loss double, accuracy double, top_10_accuracy double, changed long"


def block_importance(
    examples: DataFrame, model: Model, word_vectors: DataFrame
) -> DataFrame:
    """Return the metrics with each input block ablated, plus a baseline row named 'none'.

    ``changed`` counts the examples whose predicted class differs from the baseline. Expects imputed examples, and
    excludes those with unknown labels.
    """
    articles, num_examples = trainable(
        aggregate_examples_by_article(
            examples, model.vocabularies, word_vectors, model.shape
        )
    )
    articles = articles.withColumn("copies", example_count())
    block_by_position = np.repeat(
        list(model.shape.input_blocks), list(model.shape.input_blocks.values())
    )

    feature_values = with_features(articles, model).select(
        "copies", posexplode("features").alias("position", "value")
    )
    means = np.zeros(len(block_by_position))
    for position, total in (
        feature_values.groupBy("position")
        .agg(F.sum(col("value") * col("copies")))
        .collect()
    ):
        means[position] = total / num_examples
    with create_scorer(model) as scorer:
        baseline = checkpoint(
            scorer.top_classes(articles, ["article"], 1).select("article", "class_no")
        )

    def evaluate_ablation(block: str) -> dict[str, Any]:
        with create_scorer(
            _with_constant_inputs(model, block_by_position == block, means)
        ) as ablated:
            changed = ablated.top_classes(articles, ["article", "copies"], 1).join(
                baseline, ["article", "class_no"], "anti"
            )
            num_changed = changed.agg(F.sum("copies")).first()[0] or 0
            return {
                "muted_block": block,
                "changed": num_changed,
                **evaluate_model(articles, ablated).first().asDict(),
            }

    spark = examples.sparkSession
    blocks = ("none", *model.shape.input_blocks)
    return spark.createDataFrame(
        run_concurrently(
            spark, *(partial(evaluate_ablation, block) for block in blocks)
        ),
        _RESULT_SCHEMA,
    )


def _with_constant_inputs(
    model: Model, constant_mask: np.ndarray, values: np.ndarray
) -> Model:
    """Return a model with the inputs in ``constant_mask`` fixed at ``values`` and folded into the first layer's bias."""
    bias_terms = zip_with(
        "weights",
        lit((values * constant_mask).tolist()),
        lambda weight, value: weight * value,
    )
    updates = {
        "weights": zip_with(
            "weights",
            lit((1.0 - constant_mask).tolist()),
            lambda weight, mask: weight * mask,
        ),
        "bias": aggregate(bias_terms, col("bias"), lambda acc, term: acc + term),
    }
    is_first_layer = col("tensor") == "hidden1"
    columns = {
        name: when(is_first_layer, value).otherwise(col(name))
        for name, value in updates.items()
    }
    return replace(model, weights=model.weights.withColumns(columns))
