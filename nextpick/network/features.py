"""Encode the five article fields as input features for the network.

The network uses no visitor features, so billions of examples reduce to a small set of distinct articles. Jobs encode
and score each article once and join the results back. All functions expect missing values to be filled with defaults.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from nextpick.functions.encoders import bucketize, cross_features, one_hot
from nextpick.functions.hashing import hash_bucket
from nextpick.network.layers import Shape
from nextpick.network.model import Model
from nextpick.operators.examples import ARTICLE_FIELDS, LABEL
from nextpick.operators.joins import lookup
from nextpick.operators.text_vectors import embed_text
from nextpick.operators.vocabulary import encode_labels, add_vocabulary_index


def apply_to_distinct(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the distinct combinations of ``keys`` and join the result back. Keys must be non-null."""
    return lookup(df, transform(df.select(*keys).distinct()), keys)


def with_hash_buckets(df: DataFrame, shape: Shape) -> DataFrame:
    """Add ``content_bucket`` and ``author_bucket``. Feature hashing also handles unseen values."""
    return df.withColumns(
        {
            "content_bucket": hash_bucket("content_id", shape.content_buckets),
            "author_bucket": hash_bucket("author", shape.author_buckets),
        }
    )


def embed_ids(df: DataFrame, model: Model) -> DataFrame:
    """Look up the learned ``content_vector`` and ``author_vector`` for the buckets from :func:`with_hash_buckets`."""
    for name in ("content", "author"):
        table = (
            model.tensor(f"{name}_embedding")
            .select("row_no", "weights")
            .toDF(f"{name}_bucket", f"{name}_vector")
        )
        df = lookup(df, table, f"{name}_bucket")
    return df


def encode_category_and_month(
    df: DataFrame, vocabularies: DataFrame, shape: Shape
) -> DataFrame:
    """Add ``category_no`` (with one out-of-vocabulary slot), ``month_bucket`` and their cross, ``cross_slot``."""
    indexed = add_vocabulary_index(
        df, vocabularies, "categories", "category", "category_no", shape.categories
    )
    bucketed = indexed.withColumn("month_bucket", bucketize(col("months_since_epoch")))
    return bucketed.withColumn(
        "cross_slot",
        cross_features("category_no", "month_bucket", size=shape.cross_slots),
    )


def encode_articles(
    articles: DataFrame, vocabularies: DataFrame, word_vectors: DataFrame, shape: Shape
) -> DataFrame:
    """Add the columns of :class:`~nextpick.network.layers.Inputs`, which do not depend on learned weights."""
    with_title_vector = embed_text(
        articles, "title", word_vectors, shape.title_width
    ).drop("known_tokens")
    return encode_category_and_month(
        with_hash_buckets(with_title_vector, shape), vocabularies, shape
    )


def with_features(encoded: DataFrame, model: Model) -> DataFrame:
    """Add ``features``, the first layer's full input vector, to encoded articles."""
    category_one_hot = one_hot(col("category_no"), model.shape.category_slots)
    cross_one_hot = one_hot(col("cross_slot"), model.shape.cross_slots)
    features = concat(
        "content_vector",
        "author_vector",
        category_one_hot,
        "title_vector",
        cross_one_hot,
    )
    return embed_ids(encoded, model).select(
        *encoded.columns, features.alias("features")
    )


def assemble_features(
    examples: DataFrame, model: Model, word_vectors: DataFrame
) -> DataFrame:
    """Add ``features`` to examples."""

    def build_article_features(articles: DataFrame) -> DataFrame:
        encoded = encode_articles(
            articles, model.vocabularies, word_vectors, model.shape
        )
        return with_features(encoded, model).select(*ARTICLE_FIELDS, "features")

    return apply_to_distinct(examples, ARTICLE_FIELDS, build_article_features)


def aggregate_examples_by_article(
    examples: DataFrame,
    vocabularies: DataFrame,
    word_vectors: DataFrame,
    shape: Shape,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Losslessly aggregate examples into one encoded row per distinct combination of article and ``group_cols``.

    ``labels`` is an array of ``(label_no, examples)`` structs. It has at most one entry per class plus one for unknown
    labels, regardless of how often the article was read.
    """
    keys = [*group_cols, *ARTICLE_FIELDS]
    indexed = encode_labels(examples.select(*keys, LABEL), vocabularies)
    counts = indexed.groupBy(*keys, "label_no").agg(F.count("*").alias("examples"))
    return encode_articles(
        collect_labels(counts, keys), vocabularies, word_vectors, shape
    )


def collect_labels(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect ``(label_no, examples)`` rows, at most one per class, into a sorted ``labels`` array per key."""
    return counts.groupBy(*keys).agg(
        sort_array(collect_list(struct("label_no", "examples"))).alias("labels")
    )


def example_count() -> Column:
    """Sum the example counts in a row's ``labels`` array."""
    return aggregate(
        "labels.examples", lit(0).cast("long"), lambda total, count: total + count
    )
