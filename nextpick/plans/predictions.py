"""Inference and evaluation jobs for a trained network.

Each job loads the model from ``model_dir``, falling back to the model stored in the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, posexplode, struct

from nextpick.functions.articles import clean_title
from nextpick.network import scoring
from nextpick.network.features import aggregate_examples_by_article
from nextpick.network.model import Model
from nextpick.network.scorers import create_scorer
from nextpick.network.serving import recommend_unviewed_articles
from nextpick.network.store import load_model, open_model, save_model
from nextpick.operators.catalog import (
    get_article_attributes,
    get_article_titles,
    lookup_titles,
)
from nextpick.operators.clickstream import filter_page_hits
from nextpick.operators.examples import (
    ARTICLE_FIELDS,
    LABEL,
    fill_defaults,
    take_first_examples,
)
from nextpick.operators.joins import lookup
from nextpick.operators.ordering import top_k
from nextpick.operators.vocabulary import decode_ids, select_vocabulary
from nextpick.runtime import checkpoint, run_concurrently, resolve_output_dir
from nextpick.sources.example_files import (
    TEST_FILES,
    TRAINING_FILES,
    ExampleFiles,
    write_examples,
)
from nextpick.sources.tables import (
    read_imputed_examples,
    read_hits,
    read_table,
    create_overwrite_writer,
    write_table,
)


def _load_model_and_word_vectors(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[Model, DataFrame]:
    return open_model(spark, data_dir, model_dir), read_table(
        spark, data_dir, "word_vectors"
    )


def save_and_restore_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the stored weights and vocabularies to a model directory, reload it, and summarize its tensors."""
    path = f"{resolve_output_dir(spark, output_dir)}/model"
    save_model(open_model(spark, data_dir), path)
    return load_model(spark, path).describe()


def predict_next_article(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the article with the highest logit, and its probability, for each example."""
    predictions = scoring.predict(
        read_imputed_examples(spark, data_dir),
        *_load_model_and_word_vectors(spark, data_dir, model_dir),
    )
    return predictions.select(
        "example_id", "class_no", "recommended_id", "logit", "probability"
    )


def recommend_next_with_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    examples_dir: str | None = None,
    pattern: str = TEST_FILES,
) -> DataFrame:
    """Write the current and recommended article titles for each example in the matching files."""
    output_path = resolve_output_dir(spark, output_dir)
    files = ExampleFiles(spark, data_dir, examples_dir, pattern)
    predictions, titles, _ = run_concurrently(
        spark,
        lambda: scoring.predict(
            files.examples(numbered=True),
            *_load_model_and_word_vectors(spark, data_dir, model_dir),
        ),
        lambda: get_article_titles(read_hits(spark, data_dir)),
        lambda: files.report_broken(f"{output_path}/broken_lines"),
    )
    with_titles = lookup_titles(
        predictions,
        titles,
        {"content_id": "current_title", "recommended_id": "recommended_title"},
    )
    result = with_titles.select(
        "line_id", "content_id", "current_title", "recommended_id", "recommended_title"
    )
    return write_table(result, f"{output_path}/recommendations")


def predict_first_five(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    examples_dir: str | None = None,
    pattern: str = TRAINING_FILES,
) -> DataFrame:
    """Write the first five training examples as a sample for inspection, and return their per-class logits."""
    output_path = resolve_output_dir(spark, output_dir)
    examples = ExampleFiles(spark, data_dir, examples_dir, pattern).examples(
        numbered=True
    )
    sample = checkpoint(take_first_examples(examples, "line_id", 5))
    write_examples(sample, f"{output_path}/sample")
    create_overwrite_writer(sample.select("content_id")).text(
        f"{output_path}/sample_content_ids"
    )

    model, words = _load_model_and_word_vectors(spark, data_dir, model_dir)
    scored = scoring.predict_all_classes(sample, model, words)
    exploded_scores = posexplode(arrays_zip("logits", "probabilities")).alias(
        "class_no", "scores"
    )
    class_scores = scored.select("line_id", "content_id", "best_class", exploded_scores)
    return decode_ids(
        class_scores, model.vocabularies, "content_ids", "class_no", "class_name"
    ).select(
        "line_id",
        col("class_no").cast("long"),
        "content_id",
        "class_name",
        col("scores.logits").alias("logit"),
        col("scores.probabilities").alias("probability"),
        (col("class_no") == col("best_class")).alias("predicted"),
    )


def top_ten_next_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Write a serving table of the top ``k`` recommendations for each article on the site, excluding itself."""
    recommendations = build_article_recommendations(
        read_hits(spark, data_dir),
        *_load_model_and_word_vectors(spark, data_dir, model_dir),
        k,
    )
    return write_table(
        recommendations, f"{resolve_output_dir(spark, output_dir)}/next_articles"
    )


def build_article_recommendations(
    hits: DataFrame, model: Model, words: DataFrame, k: int
) -> DataFrame:
    """Build the rows of :func:`top_ten_next_articles` for the articles in ``hits``."""
    articles = get_article_attributes(hits).withColumns(
        {"own_id": col("content_id"), "title": clean_title("title")}
    )
    candidates = scoring.recommend(
        fill_defaults(articles), model, words, ["own_id"], k + 1
    )
    recommendations = top_k(
        candidates.filter(col("recommended_id") != col("own_id")),
        ["own_id"],
        ["place"],
        k,
    )
    return recommendations.select(
        col("own_id").alias("content_id"), "place", "recommended_id", "probability"
    )


def serve_visitor_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    k: int = 2,
) -> DataFrame:
    """Write each visitor's top ``k`` unviewed articles, with titles, based on their last viewed article.

    Any page hit on an article, in any export, counts as a view. Only articles found in the sessions are recommended.
    """
    hits = read_hits(spark, data_dir)
    latest_hit = F.max(struct("visit_start", "visit_id", "hit_number")).alias("moment")
    views = (
        filter_page_hits(hits, "visitor_id", "content_id")
        .groupBy("visitor_id", "content_id")
        .agg(latest_hit)
    )
    views, attributes, (model, words) = run_concurrently(
        spark,
        lambda: checkpoint(views),
        lambda: checkpoint(get_article_attributes(hits)),
        lambda: _load_model_and_word_vectors(spark, data_dir, model_dir),
    )
    articles = fill_defaults(
        attributes.withColumns(
            {"current_id": col("content_id"), "title": clean_title("title")}
        )
    )
    title_columns = {
        "current_id": "current_title",
        "recommended_id": "recommended_title",
    }
    with_titles = lookup_titles(
        recommend_unviewed_articles(views, articles, model, words, k),
        attributes.select("content_id", "title"),
        title_columns,
    )
    recommendations = with_titles.select(
        "visitor_id",
        "place",
        *(name for pair in title_columns.items() for name in pair),
        "probability",
    )
    return write_table(
        recommendations,
        f"{resolve_output_dir(spark, output_dir)}/visitor_recommendations",
    )


def evaluate_stored_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    examples_dir: str | None = None,
    pattern: str = TEST_FILES,
) -> DataFrame:
    """Write the network's loss, accuracy and top-10 accuracy over all matching files."""
    output_path = resolve_output_dir(spark, output_dir)
    files = ExampleFiles(spark, data_dir, examples_dir, pattern)
    (model, words), _ = run_concurrently(
        spark,
        lambda: _load_model_and_word_vectors(spark, data_dir, model_dir),
        lambda: files.report_broken(f"{output_path}/broken_lines"),
    )
    labelled = aggregate_examples_by_article(
        files.examples(), model.vocabularies, words, model.shape
    )
    return write_table(
        scoring.evaluate_model(labelled, create_scorer(model)), f"{output_path}/metrics"
    )


def evaluate_by_category(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute metrics by category and by whether the current article is in the model's vocabulary."""
    model, words = _load_model_and_word_vectors(spark, data_dir, model_dir)
    labelled = aggregate_examples_by_article(
        read_imputed_examples(spark, data_dir), model.vocabularies, words, model.shape
    )
    with_class = lookup(
        labelled,
        select_vocabulary(model.vocabularies, "content_ids", "content_id", "own_class"),
        "content_id",
    )
    flagged = with_class.withColumn("known_article", col("own_class").isNotNull())
    metrics = scoring.evaluate_model(
        flagged, create_scorer(model), ["category", "known_article"]
    )
    return metrics.filter(col("examples") > 0).drop("skipped")


def example_losses(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the loss and the rank of the true next article for each example with an in-vocabulary label."""
    examples = read_imputed_examples(spark, data_dir)
    scores = scoring.score_labels(
        examples, *_load_model_and_word_vectors(spark, data_dir, model_dir)
    )
    return lookup(examples, scores, [*ARTICLE_FIELDS, LABEL], "inner").select(
        "example_id",
        "loss",
        "label_rank",
        (col("label_rank") <= 10).alias("in_top_10"),
        "correct",
    )


def recommendation_exposure(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count how often each article is recommended and how often it is the true next article."""
    model, words = _load_model_and_word_vectors(spark, data_dir, model_dir)
    labelled = aggregate_examples_by_article(
        read_imputed_examples(spark, data_dir), model.vocabularies, words, model.shape
    )
    exposure = scoring.compute_class_exposure(labelled, create_scorer(model), k=10)
    classes = select_vocabulary(
        model.vocabularies, "content_ids", "content_id", "class_no"
    )
    counts = classes.join(exposure, "class_no", "left").fillna(0)
    return counts.select(
        "content_id", "times_first", "times_in_top_10", "times_next", "times_correct"
    )
