"""Read and write UTF-8 text files where line numbers matter: vocabularies and lines reported by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from nextpick.operators.ordering import number_sorted_runs
from nextpick.operators.vocabulary import VOCABULARIES
from nextpick.sources.folders import Folder
from nextpick.sources.tables import read_table, create_overwrite_writer

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Sort keys that order input splits by file and byte offset.
READ_ORDER_COLUMNS = ("file_order", "split_start")


def file_metadata_columns() -> list[Column]:
    """Return the ``file_name`` and ``READ_ORDER_COLUMNS`` expressions for a file scan."""
    # Spark pads part numbers to five digits only, so longer ones would sort too early.
    sortable_path = regexp_replace(
        "_metadata.file_path", r"/part-(\d{5}\D[^/]*)\z", "/part-0$1"
    )
    return [
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        sortable_path.alias("file_order"),
        col("_metadata.file_block_start").alias("split_start"),
    ]


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Recursively read the given paths or globs into ``line_text`` rows with :func:`file_metadata_columns`."""
    return spark.read.text(paths, recursiveFileLookup=True).select(
        col("value").alias("line_text"), *file_metadata_columns()
    )


def add_line_ids(lines_df: DataFrame, only: Column | None = None) -> DataFrame:
    """Add a zero-based ``line_id`` in file order. Materializes all lines, or those matching ``only`` if given."""
    return number_sorted_runs(lines_df, READ_ORDER_COLUMNS, "line_id", only=only).drop(
        *READ_ORDER_COLUMNS
    )


def write_vocabularies(vocabularies_df: DataFrame, output_dir: str) -> None:
    """Write ``(vocabulary, entry, line_no)`` rows as text, one entry per line, overwriting existing files.

    Each vocabulary gets a partition directory. Concatenating its part files by name gives the entries in line order.
    """
    sort_columns = ["vocabulary", "line_no"]
    # Line readers drop one byte order mark at the start of a file, so an entry that begins with one needs two.
    is_first_line = (monotonically_increasing_id() % (1 << 33) == 0) | (
        col("line_no") == 0
    )
    bom_prefix = when(
        is_first_line & col("entry").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    lines_df = vocabularies_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    lines_df = lines_df.select("vocabulary", concat(bom_prefix, "entry").alias("entry"))
    create_overwrite_writer(lines_df).partitionBy("vocabulary").text(output_dir)


def read_vocabularies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``(vocabulary, entry, line_no)`` from :func:`write_vocabularies` output or files like ``authors.txt``."""
    existing_names = Folder(spark, input_dir).names()
    is_spark_output = "_SUCCESS" in existing_names
    expected_names = [
        f"vocabulary={name}" if is_spark_output else f"{name}.txt"
        for name in VOCABULARIES
    ]
    if not is_spark_output and not set(expected_names) <= set(existing_names):
        raise FileNotFoundError(
            f"{input_dir} holds neither completely written vocabularies nor {', '.join(expected_names)}"
        )
    lines_df = read_lines(
        spark,
        (
            [input_dir]
            if is_spark_output
            else [f"{input_dir}/{name}" for name in expected_names]
        ),
    )
    name_pattern = r"/vocabulary=(\w+)/[^/]+\z" if is_spark_output else r"/(\w+)\.txt\z"
    lines_df = lines_df.withColumn(
        "vocabulary", regexp_extract("file_order", name_pattern, 1)
    )
    numbered_df = number_sorted_runs(
        lines_df, READ_ORDER_COLUMNS, "line_no", restart="vocabulary"
    )
    return numbered_df.select("vocabulary", col("line_text").alias("entry"), "line_no")


def read_stored_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored model's ``(vocabulary, entry, line_no)`` rows from the ``vocabulary_lines`` table."""
    lines_df = read_table(spark, data_dir, "vocabulary_lines")
    vocabulary_lines_df = lines_df.filter(
        col("file_name").isin([f"{name}.txt" for name in VOCABULARIES])
    )
    return vocabulary_lines_df.select(
        substring_index("file_name", ".", 1).alias("vocabulary"), "entry", "line_no"
    )
