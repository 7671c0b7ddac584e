"""Prepare labelled examples: CSV parsing, default values, train/test splitting and batching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
)

from nextpick.functions.articles import empty_to_null
from nextpick.functions.csv_lines import csv_fields, unquote
from nextpick.functions.hashing import HashFunction, set_name, split_bucket, text_hash
from nextpick.operators.ordering import number_rows

# Example fields, in file order. The network uses only the five article fields.
ARTICLE_FIELDS = ("content_id", "category", "title", "author", "months_since_epoch")
INPUT_FIELDS = ("visitor_id", *ARTICLE_FIELDS)
LABEL = "next_content_id"
EXAMPLE_FIELDS = (*INPUT_FIELDS, LABEL)
TEXT_FIELDS = tuple(name for name in EXAMPLE_FIELDS if name != "months_since_epoch")

# Defaults for missing fields. Month 523 is August 2013.
DEFAULT_TEXT = "Unknown"
DEFAULT_MONTHS = 523

BATCH_SIZE = 512

# A valid months field is empty or an integer, which some exporters write with a trailing '.0'.
MONTHS_PATTERN = r"\A(?:-?[0-9]{1,9}(?:\.0)?)?\z"


def fill_defaults(
    examples: DataFrame,
    default_text: str = DEFAULT_TEXT,
    default_months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """Fill null and empty values in all example fields present, including the label."""
    fill_exprs = {
        name: coalesce(empty_to_null(name), lit(default_text)) for name in TEXT_FIELDS
    }
    fill_exprs["months_since_epoch"] = coalesce(
        "months_since_epoch", lit(default_months)
    )
    return examples.withColumns(
        {name: expr for name, expr in fill_exprs.items() if name in examples.columns}
    )


def select_features_and_label(examples: DataFrame, *keep: str) -> DataFrame:
    """Select the ``keep`` columns, a ``features`` struct of the six input fields, and the ``label``."""
    return examples.select(
        *keep, struct(*INPUT_FIELDS).alias("features"), col(LABEL).alias("label")
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the seven example fields, adding an error ``reason`` for malformed lines."""
    line = col("line_text")
    fields = col("_fields")
    # Wrap the split in explode so that a filter on the reason does not re-parse the line for every check.
    split_lines = lines.withColumn("_fields", explode(array(csv_fields(line))))
    parsed_columns = {
        name: unquote(get(fields, position))
        for position, name in enumerate(EXAMPLE_FIELDS)
    }
    raw_months = parsed_columns["months_since_epoch"]
    parsed_columns["months_since_epoch"] = empty_to_null(
        substring_index(raw_months, ".", 1)
    ).try_cast("long")
    parsed_columns["reason"] = (
        when(line == "", "blank")
        .when(fields.isNull(), "bad_quotes")
        .when(size(fields) != len(EXAMPLE_FIELDS), "field_count")
        .when(~raw_months.rlike(MONTHS_PATTERN), "bad_months")
    )
    return split_lines.withColumns(parsed_columns).drop("_fields")


def hash_split(
    examples: DataFrame,
    keys: Sequence[str] = ("visitor_id", "content_id"),
    hash_function: HashFunction = text_hash,
) -> DataFrame:
    """Add ``split_hash``, ``bucket`` and ``set_name``. Equal keys get the same split, regardless of other rows."""
    return (
        examples.withColumn("split_hash", hash_function(concat(*keys)))
        .withColumn("bucket", split_bucket(col("split_hash")))
        .withColumn("set_name", set_name(col("bucket")))
    )


def take_first_examples(
    examples: DataFrame, order_by: str, num_rows: int = 5
) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by ``order_by``, for inspection."""
    return examples.orderBy(order_by).limit(num_rows)


def assign_batches(
    examples: DataFrame,
    id_column: str,
    epochs: int,
    seed: int,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Replicate rows per ``epoch_no`` and assign each a ``slot`` and ``batch_no`` in shuffled training order.

    Rows are ordered by a hash of the seed, epoch and unique ID, so the result is independent of physical layout.
    """
    replicated_df = examples.withColumn(
        "epoch_no", explode(lit(list(range(epochs))).cast("array<bigint>"))
    )
    hashed_df = replicated_df.withColumn(
        "_draw", xxhash64(lit(seed), "epoch_no", id_column)
    )
    numbered_df = number_rows(hashed_df, ["epoch_no", "_draw", id_column], "slot").drop(
        "_draw"
    )
    return numbered_df.withColumn(
        "batch_no", call_function("div", col("slot"), lit(batch_size))
    )
