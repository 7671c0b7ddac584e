"""Read Parquet inputs with schema validation, and write Parquet outputs."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextpick.operators.clickstream import flatten_hits
from nextpick.operators.examples import fill_defaults
from nextpick.runtime import log
from nextpick.sources import schemas
from nextpick.sources.folders import Folder

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 48


class SchemaError(ValueError):
    """Raised when a stored table does not match its declared schema."""


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with a declared schema. Raise on a mismatch, since Spark would fill missing columns with nulls."""
    df = spark.read.schema(schema).parquet(path)
    mismatches = list(
        schemas.find_schema_mismatches(
            df.schema, _read_stored_schema(spark, path, Folder(spark, path).modified())
        )
    )
    if mismatches:
        raise SchemaError(
            f"{path} does not fit the declared schema: {'; '.join(mismatches)}"
        )
    return df


@lru_cache(maxsize=256)
def _read_stored_schema(spark: SparkSession, path: str, modified: int) -> StructType:
    """Return the stored schema, cached by path and ``modified`` time because reading a footer triggers a Spark job."""
    return spark.read.parquet(path).schema


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the input tables listed in :data:`schemas.TABLE_SCHEMAS`."""
    return read_parquet(
        spark, get_table_path(data_dir, table_name), schemas.TABLE_SCHEMAS[table_name]
    )


def read_sessions(
    spark: SparkSession, data_dir: str, copy_ids: bool = False
) -> DataFrame:
    """Read the session export, keeping only the fields the analyses use.

    If ``copy_ids`` is set, add a ``copy_id`` column that distinguishes duplicate sessions by file path and row index.
    Jobs that sort hits use it as a salt to spread large groups of duplicates across tasks.
    """
    sessions = read_parquet(
        spark, get_table_path(data_dir, "web_sessions"), schemas.SESSIONS_SCHEMA
    )
    if copy_ids:
        sessions = sessions.withColumn(
            "copy_id", F.hash("_metadata.file_path", "_metadata.row_index")
        )
    return sessions


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the session export as one row per hit, with the article dimensions as columns."""
    return flatten_hits(read_sessions(spark, data_dir))


def read_imputed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``example_rows`` table, filling missing values with the model's defaults."""
    return fill_defaults(read_table(spark, data_dir, "example_rows"))


def create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that overwrites the entire output, regardless of the session's partition overwrite mode."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame backed by the written files."""
    create_overwrite_writer(df).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table_unsorted(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Run :func:`write_table` with concurrent file writers, since sorting wide rows by partition would spill to disk."""
    conf = df.sparkSession.conf
    previous_limit = conf.get(OPEN_FILES_SETTING)
    conf.set(OPEN_FILES_SETTING, int(previous_limit) or MAX_OPEN_FILES)
    try:
        return write_table(df, path, partition_by)
    finally:
        conf.set(OPEN_FILES_SETTING, previous_limit)


def quarantine(rejected_df: DataFrame, path: str, description: str) -> DataFrame:
    """Write rejected rows for inspection, log the count if nonzero, and return the written table."""
    observation = Observation()
    written_df = write_table(
        rejected_df.observe(observation, F.count("*").alias("rows")), path
    )
    if count := observation.get["rows"]:
        log.warning("%d %s; see %s", count, description, path)
    return written_df
