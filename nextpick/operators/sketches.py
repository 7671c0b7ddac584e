"""Approximate aggregations using bounded-size sketches, which avoid shuffling all distinct values."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from nextpick.functions.articles import first_author
from nextpick.operators.clickstream import filter_page_hits
from nextpick.operators.examples import LABEL

# 2^14 HyperLogLog registers: at most 16 KB and a standard error of 0.8%. Low-cardinality sketches are much smaller.
LOG_REGISTERS = 14

# Tracking this many items bounds the error of a frequent-items count at about 0.02% of all rows.
TRACKED_ITEMS = 10_000

# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096

# Global sketches are merged in two stages, so that no single task receives a sketch from every partition.
MERGE_GROUPS = 256


def _hash_sketch_input(*cols: Column) -> Column:
    """Hash the columns, because sketches ignore empty strings. Return null if any column is null."""
    return when(reduce(and_, (col.isNotNull() for col in cols)), xxhash64(*cols))


def _estimate_cardinality(sketch: Column) -> Column:
    # A merged sketch is estimated from its registers alone, so the self-union removes any dependence on row order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_group", spark_partition_id() % MERGE_GROUPS)


def estimate_sizes(hits: DataFrame) -> DataFrame:
    """Estimate distinct counts of the three vocabularies, visitors and visitor-article pairs as ``(quantity, estimate)``."""
    visitor_id = F.col("visitor_id")
    content_id = F.col("content_id")
    metrics = {
        "content_ids": [content_id],
        "categories": [F.col("category")],
        "authors": [first_author("author_list")],
        "visitors": [visitor_id],
        "visitor_articles": [visitor_id, content_id],
    }
    hashes = filter_page_hits(hits).select(
        *(_hash_sketch_input(*cols).alias(name) for name, cols in metrics.items())
    )
    sketch_aggs = (hll_sketch_agg(name, LOG_REGISTERS).alias(name) for name in metrics)
    partial_df = _with_merge_group(hashes).groupBy("_group").agg(*sketch_aggs)
    estimates = partial_df.agg(
        *(_estimate_cardinality(hll_union_agg(name)).alias(name) for name in metrics)
    )
    return estimates.unpivot([], list(metrics), "quantity", "estimate")


def build_daily_reader_sketches(hits: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of visitors per article and day, as ``(content_id, day, readers)``."""
    reads = filter_page_hits(hits, "visitor_id", "content_id").withColumn(
        "day", F.col("visit_start").cast("date")
    )
    reader_sketch = hll_sketch_agg(
        _hash_sketch_input(F.col("visitor_id")), LOG_REGISTERS
    )
    return reads.groupBy("content_id", "day").agg(reader_sketch.alias("readers"))


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge the daily ``sketches`` into each article's ``active_days`` and estimated distinct ``readers``."""
    readers = _estimate_cardinality(hll_union_agg("readers")).alias("readers")
    return sketches.groupBy("content_id").agg(count("*").alias("active_days"), readers)


def estimate_quantile_boundaries(
    df: DataFrame, column: str, num_buckets: int
) -> DataFrame:
    """Estimate the equal-frequency bucket boundaries of ``column``, as ``(boundary_no, boundary)``."""
    values = _with_merge_group(df.select(column).dropna())
    partial_df = values.groupBy("_group").agg(
        kll_sketch_agg_bigint(column, QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    ranks = array(*(lit(i / num_buckets) for i in range(1, num_buckets)))
    # Group by a constant so that empty input yields no rows, since an empty sketch has no quantiles.
    merged_df = partial_df.groupBy(lit("all")).agg(
        kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    quantiles = kll_sketch_get_quantile_bigint("sketch", ranks)
    boundaries = merged_df.select(posexplode(quantiles).alias("position", "boundary"))
    return boundaries.select(
        (F.col("position") + 1).cast("long").alias("boundary_no"), "boundary"
    )


def find_frequent_transitions(examples: DataFrame, min_support: float) -> DataFrame:
    """Return transitions whose ``estimate`` is at least the fraction ``min_support`` of examples with both ids."""
    pair = to_json(array("content_id", LABEL)).alias("pair")
    pairs = _with_merge_group(
        examples.dropna(subset=["content_id", LABEL]).select(pair)
    )
    partial_df = pairs.groupBy("_group").agg(
        expr(f"approx_top_k_accumulate(pair, {TRACKED_ITEMS})").alias("sketch"),
        count("*").alias("rows"),
    )
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_ITEMS}), {TRACKED_ITEMS})"
    )
    # Group by a constant so that empty input yields no rows, since combining zero sketches would fail.
    merged_df = partial_df.groupBy(lit("all")).agg(
        top_items.alias("items"), F.sum("rows").alias("rows")
    )
    counts = merged_df.select("rows", inline("items"))
    ids = from_json("item", "array<string>")
    frequent_pairs = counts.filter(F.col("count") >= min_support * F.col("rows"))
    return frequent_pairs.select(
        ids[0].alias("content_id"),
        ids[1].alias(LABEL),
        F.col("count").alias("estimate"),
    )
