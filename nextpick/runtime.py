"""Helpers for session setup, the cluster's shared directory, reliable checkpoints and concurrent Spark actions."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

log = logging.getLogger("nextpick")

CONCURRENT_ACTIONS = 8

# Spark's default size estimate for a table without statistics.
UNKNOWN_BYTES = (1 << 63) - 1

T = TypeVar("T")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with defaults tuned for these jobs. The defaults do not affect results."""
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("nextpick").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="nextpick-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the shared directory."""
    output_path = output_dir or f"{get_shared_dir(spark)}/nextpick-{uuid.uuid4().hex}"
    log.info("Writing to %s", output_path)
    return str(output_path).rstrip("/")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, in bytes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    spark = rows.sparkSession
    get_shared_dir(spark)
    checkpointed = rows.checkpoint()
    if estimate_size_bytes(checkpointed) <= UNKNOWN_BYTES:
        return checkpointed
    # Reset the size estimate: checkpoints inherit it and joins multiply estimates, so its digits would keep doubling.
    internal_rdd = checkpointed._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, checkpointed._jdf.schema(), False
        ),
        spark,
    )


def checkpoint_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate the named aggregates in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed, observation.get


def iter_concurrent_results(
    spark: SparkSession, *actions: Callable[[], T]
) -> Iterator[T]:
    """Run independent Spark actions concurrently, yielding results in submission order as they become available."""
    pool = ThreadPoolExecutor(CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        for future in futures:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and wait for all results."""
    return list(iter_concurrent_results(spark, *actions))
