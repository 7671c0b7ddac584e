"""Jobs that read, split, label, batch and encode stored examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextpick.functions.encoders import one_hot
from nextpick.functions.fingerprint import fingerprint64
from nextpick.network import features
from nextpick.network.layers import Shape
from nextpick.network.store import open_model
from nextpick.operators import vocabulary
from nextpick.operators.examples import (
    BATCH_SIZE,
    EXAMPLE_FIELDS,
    assign_batches,
    select_features_and_label,
    hash_split,
)
from nextpick.operators.text_vectors import embed_text
from nextpick.runtime import resolve_output_dir
from nextpick.sources.example_files import ExampleFiles
from nextpick.sources.tables import read_imputed_examples, read_table
from nextpick.sources.text_files import read_stored_vocabularies


def read_example_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    examples_dir: str | None = None,
    pattern: str = "*",
) -> DataFrame:
    """Parse CSV files matching ``pattern`` into seven typed columns, fill in defaults, and report malformed lines."""
    files = ExampleFiles(spark, data_dir, examples_dir, pattern)
    files.report_broken(f"{resolve_output_dir(spark, output_dir)}/broken_lines")
    return files.examples().select("file_name", *EXAMPLE_FIELDS)


def split_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split examples into training and test sets by FarmHash, to match the split computed in a SQL warehouse."""
    valid_examples = read_table(spark, data_dir, "example_rows").dropna(
        subset=["visitor_id", "content_id"]
    )
    split = hash_split(valid_examples, hash_function=fingerprint64)
    return split.select(
        "example_id", col("split_hash").alias("fingerprint"), "bucket", "set_name"
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in defaults, separate the six features from the label, and map it to a class index (-1 if unknown)."""
    encoded = vocabulary.encode_labels(
        read_imputed_examples(spark, data_dir),
        read_stored_vocabularies(spark, data_dir),
    )
    features_and_label = select_features_and_label(encoded, "example_id", "label_no")
    return features_and_label.select(
        "example_id", "features.*", col("label").alias("label_text"), "label_no"
    )


def training_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 2,
    batch_size: int = BATCH_SIZE,
    seed: int = 1,
) -> DataFrame:
    """Shuffle the examples deterministically for each epoch and split the concatenated epochs into batches."""
    example_ids = read_table(spark, data_dir, "example_rows").select("example_id")
    batch_assignments = assign_batches(
        example_ids, "example_id", epochs, seed, batch_size
    )
    return batch_assignments.select("epoch_no", "example_id", "slot", "batch_no")


def embed_ids(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Look up each example's learned content and author embeddings, for use by other models."""
    model = open_model(spark, data_dir, model_dir)
    embedded = features.embed_ids(
        features.with_hash_buckets(read_imputed_examples(spark, data_dir), model.shape),
        model,
    )
    return embedded.select(
        "example_id",
        "content_bucket",
        "author_bucket",
        "content_vector",
        "author_vector",
    )


def encode_category_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each example's category, bucketize its month, and build a hashed feature cross of the two."""
    vocabularies = read_stored_vocabularies(spark, data_dir)
    shape = Shape(**vocabulary.vocabulary_sizes(vocabularies))
    return features.encode_category_and_month(
        read_imputed_examples(spark, data_dir), vocabularies, shape
    ).select(
        "example_id",
        "category_no",
        "month_bucket",
        "cross_slot",
        one_hot(col("category_no"), shape.category_slots).alias("category_vector"),
        one_hot(col("cross_slot"), shape.cross_slots).alias("cross_vector"),
    )


def embed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a frozen embedding of each example's title from the word vector table."""
    word_vectors = read_table(spark, data_dir, "word_vectors")
    embedded = features.apply_to_distinct(
        read_imputed_examples(spark, data_dir),
        ["title"],
        lambda titles: embed_text(titles, "title", word_vectors),
    )
    return embedded.select("example_id", "known_tokens", "title_vector")


def assemble_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assemble each example's feature vector: content, author, category, title and the category-month cross."""
    model = open_model(spark, data_dir, model_dir)
    word_vectors = read_table(spark, data_dir, "word_vectors")
    assembled = features.assemble_features(
        read_imputed_examples(spark, data_dir), model, word_vectors
    )
    return assembled.select("example_id", "features")
