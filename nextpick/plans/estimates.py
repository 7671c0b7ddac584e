"""Jobs that compute approximate statistics for planning, in a single low-cost pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextpick.functions.encoders import MONTH_BOUNDARIES
from nextpick.operators import sketches
from nextpick.runtime import resolve_output_dir
from nextpick.sources.tables import read_hits, read_table, write_table


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary and audience cardinalities, to plan hash bucket and class counts before a full build."""
    return sketches.estimate_sizes(read_hits(spark, data_dir))


def approx_article_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a reader sketch per article and day, and estimate each article's reach from the sketches alone."""
    daily_sketches = sketches.build_daily_reader_sketches(
        read_hits(spark, data_dir)
    ).sortWithinPartitions("day")
    return sketches.estimate_reach(
        write_table(
            daily_sketches, f"{resolve_output_dir(spark, output_dir)}/daily_readers"
        )
    )


def approx_month_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate month quantiles that would distribute examples evenly across the model's article-age buckets."""
    examples = read_table(spark, data_dir, "example_rows")
    return sketches.estimate_quantile_boundaries(
        examples, "months_since_epoch", len(MONTH_BOUNDARIES) + 1
    )


def approx_frequent_transitions(
    spark: SparkSession, data_dir: str, share: float = 0.0015
) -> DataFrame:
    """Find article-to-article transitions that account for approximately ``share`` or more of the examples."""
    return sketches.find_frequent_transitions(
        read_table(spark, data_dir, "example_rows"), share
    )
