"""Read an input table as a file stream and process it in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nextpick.sources.tables import read_parquet

MAX_BYTES_PER_BATCH = 256 << 30


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Validate the Parquet files at ``path`` against the declared schema and read them as a stream."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(read_parquet(spark, path, schema).schema).options(
        **rate_limit
    )
    # A file stream requires a directory or a glob. A glob that matches only this path also supports a single file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[str, DataFrame], None],
) -> None:
    """Call ``process_batch`` on each micro-batch of files added since the last run, then stop.

    Spark replays an unfinished batch with the same files and the same batch label. Tables skip labels they have
    already committed, which gives exactly-once semantics.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(f"batch-{batch_id}", batch_df)
    )
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
