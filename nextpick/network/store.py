"""Save and load model directories.

A model is written by a single Spark job, with one partition directory per part. The commit marker therefore
covers the weights, vocabularies and settings together, and no stale files from a previous model remain.
"""

from __future__ import annotations

import json
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nextpick.network.model import TENSOR_SCHEMA, Model, ModelError
from nextpick.runtime import checkpoint
from nextpick.sources.folders import Folder
from nextpick.sources.tables import read_table, create_overwrite_writer
from nextpick.sources.text_files import read_stored_vocabularies

PART_SCHEMAS = {
    "weights": TENSOR_SCHEMA,
    "accumulators": TENSOR_SCHEMA,
    "vocabularies": "vocabulary string, entry string, line_no bigint",
    "settings": "settings string",
}

# Architecture settings that cannot be inferred from the vocabularies.
_ARCHITECTURE_KEYS = ("hidden_units", "title_width", "added_classes")


def save_model(
    model: Model,
    path: str,
    settings: dict[str, Any] | None = None,
    accumulators: DataFrame | None = None,
) -> None:
    """Save a model, overwriting any existing one. Raise ``ModelError`` if ``path`` contains unrelated files."""
    spark = model.weights.sparkSession
    unexpected_files = [
        name
        for name in Folder(spark, path).names()
        if not name.startswith(("part=", "_", "."))
    ]
    if unexpected_files:
        raise ModelError(
            f"{path} is not a model folder: it holds {', '.join(unexpected_files[:5])}"
        )

    architecture = {name: getattr(model.shape, name) for name in _ARCHITECTURE_KEYS}
    settings_df = spark.range(1, numPartitions=1).select(
        lit(json.dumps((settings or {}) | architecture)).alias("settings")
    )
    parts = {
        "weights": model.weights,
        "vocabularies": model.vocabularies,
        "settings": settings_df,
    }
    if accumulators is not None:
        parts["accumulators"] = accumulators
    part_dfs = (df.withColumn("part", lit(name)) for name, df in parts.items())
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), part_dfs
    )
    # Checkpoint before writing, because the model may have been read from the directory being overwritten.
    create_overwrite_writer(checkpoint(combined_df)).parquet(path, partitionBy="part")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return (Folder(spark, path) / "_SUCCESS").exists()


def read_part(spark: SparkSession, path: str, part: str) -> DataFrame:
    """Read a part listed in ``PART_SCHEMAS``. Raise ``ModelError`` if it is missing or the write is incomplete."""
    if not (is_complete(spark, path) and Folder(spark, f"{path}/part={part}").exists()):
        raise ModelError(f"{path} holds no completely written {part}")
    return spark.read.schema(PART_SCHEMAS[part]).parquet(f"{path}/part={part}")


def load_settings(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the layer sizes and any other settings saved with the model."""
    return json.loads(read_part(spark, path, "settings").first()["settings"])


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model. Fail if it is partially written or its shapes do not match its vocabularies."""
    settings = load_settings(spark, path)
    weights = read_part(spark, path, "weights")
    vocabularies = read_part(spark, path, "vocabularies")
    return Model.from_tables(
        weights,
        vocabularies,
        **{name: settings[name] for name in _ARCHITECTURE_KEYS if name in settings},
    )


def open_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Model:
    """Load the model from ``model_dir`` if given, otherwise from ``model_weights`` and ``vocabulary_lines``."""
    if model_dir:
        return load_model(spark, model_dir)
    return Model.from_tables(
        read_table(spark, data_dir, "model_weights"),
        read_stored_vocabularies(spark, data_dir),
    )
