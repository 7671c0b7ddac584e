"""Read and write examples as headerless, seven-column UTF-8 CSV files."""

from __future__ import annotations

import re

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import col, concat, lit, struct, substring_index, to_csv

from nextpick.operators.examples import EXAMPLE_FIELDS, parse_csv_lines, fill_defaults
from nextpick.sources import schemas
from nextpick.sources.folders import Folder
from nextpick.sources.tables import quarantine, read_table, create_overwrite_writer
from nextpick.sources.text_files import (
    BYTE_ORDER_MARK,
    file_metadata_columns,
    add_line_ids,
    read_lines,
)

TRAINING_FILES = "training_set*"
TEST_FILES = "test_set*"

# Standard CSV: embedded quotes are doubled, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep files small: multiline CSV is not splittable, so each file is read by a single task.
RECORDS_PER_FILE = 1_000_000

_GLOB_TO_LIKE = str.maketrans(
    {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": "\\\\"}
)


def write_examples(examples: DataFrame, path: str) -> None:
    """Write the seven example fields as CSV, overwriting any existing output."""
    _csv_writer(examples.select(*EXAMPLE_FIELDS)).csv(path)


def read_examples(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the output of :func:`write_examples`. Empty fields become null, and a malformed record fails the job."""
    return _csv_reader(spark).schema(schemas.EXAMPLES_SCHEMA).csv(pattern)


def write_example_sets(examples: DataFrame, path: str) -> None:
    """Write examples in one pass, partitioned by ``set_name`` into directories such as ``set=training_set``."""
    partition_column = concat("set_name", lit("_set")).alias("set")
    _csv_writer(examples.select(*EXAMPLE_FIELDS, partition_column)).partitionBy(
        "set"
    ).csv(path)


def read_example_sets(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_example_sets`, deriving ``set_name`` from the partition column."""
    df = _csv_reader(spark).schema(f"{schemas.EXAMPLES_SCHEMA}, `set` string").csv(path)
    return df.select(
        *EXAMPLE_FIELDS, substring_index("set", "_set", 1).alias("set_name")
    )


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    # Readers strip a file's leading BOM. Using it as the comment character forces such a field to be quoted.
    write_options = {"emptyValue": "", "comment": BYTE_ORDER_MARK}
    return create_overwrite_writer(df).options(
        **CSV_DIALECT, **write_options, maxRecordsPerFile=RECORDS_PER_FILE
    )


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**CSV_DIALECT, multiLine=True, mode="FAILFAST")


def _read_folder(spark: SparkSession, examples_dir: str, pattern: str) -> DataFrame:
    """Read matching partitions written by this library as multiline CSV, and parse other matches line by line."""
    partition_paths = Folder(spark, examples_dir).matching(f"set={pattern}")
    if not partition_paths:
        return parse_csv_lines(read_lines(spark, [f"{examples_dir}/{pattern}"]))
    records = (
        _csv_reader(spark)
        .schema(schemas.EXAMPLES_SCHEMA)
        .csv(partition_paths, recursiveFileLookup=True)
    )
    line_text = to_csv(struct(*EXAMPLE_FIELDS), CSV_DIALECT).alias("line_text")
    parsed_df = records.select(
        line_text,
        *file_metadata_columns(),
        *EXAMPLE_FIELDS,
        lit(None).cast("string").alias("reason"),
    )
    other_paths = [
        path
        for path in Folder(spark, examples_dir).matching(pattern)
        if path not in partition_paths
    ]
    return (
        parsed_df.unionByName(parse_csv_lines(read_lines(spark, other_paths)))
        if other_paths
        else parsed_df
    )


class ExampleFiles:
    """Reader for example files whose names match ``pattern``, which supports the wildcards ``*`` and ``?``.

    Reads from ``examples_dir`` if given, otherwise from the ``example_lines`` table in ``data_dir``.
    A matching subdirectory expands to its files. Lines are parsed independently, so files are splittable and
    a malformed line does not affect others. Partitions written by :func:`write_example_sets` are assumed to be
    well-formed, and each of their records counts as one line even if a field contains line breaks.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, examples_dir: str | None, pattern: str
    ):
        self._pattern = pattern
        if examples_dir:
            self._lines = _read_folder(spark, examples_dir, pattern)
        else:
            # The prefix is implied by the pattern, but only the prefix can be pushed down to Parquet.
            file_name = col("file_name")
            prefix = re.split(r"[*?]", pattern)[0]
            matches_pattern = file_name.startswith(prefix) & file_name.like(
                pattern.translate(_GLOB_TO_LIKE)
            )
            self._lines = parse_csv_lines(
                read_table(spark, data_dir, "example_lines").filter(matches_pattern)
            )

    def lines(self, condition: Column | None = None) -> DataFrame:
        """Return optionally filtered lines: ``line_id``, ``file_name``, ``line_text``, example fields and ``reason``."""
        if "line_id" not in self._lines.columns:
            return add_line_ids(self._lines, condition)
        return self._lines if condition is None else self._lines.filter(condition)

    def examples(self, numbered: bool = False) -> DataFrame:
        """Return ``file_name`` and the imputed example fields for valid lines, plus ``line_id`` if ``numbered``."""
        valid_lines = (self.lines() if numbered else self._lines).filter(
            col("reason").isNull()
        )
        return fill_defaults(
            valid_lines.select(*["line_id"] * numbered, "file_name", *EXAMPLE_FIELDS)
        )

    def report_broken(self, path: str) -> DataFrame:
        """Quarantine malformed lines with their ``reason`` and log the count."""
        malformed_lines = self.lines(col("reason").isNotNull()).select(
            "line_id", "file_name", "line_text", "reason"
        )
        return quarantine(
            malformed_lines,
            path,
            f"broken lines in the files matching '{self._pattern}'",
        )
