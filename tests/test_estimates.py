"""Test that approximate aggregations match the exact results within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import substring

from nextpick.operators import sketches
from nextpick.plans import estimates
from nextpick.plans.datasets_sql import PAGE_HITS
from nextpick.sources.tables import read_hits
from tests.awkward_tables import GROWING_TABLES, write_input_tables
from tests.helpers import to_multiset, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, tmp_path_factory):
    if request.param == "empty":
        return write_input_tables(
            tmp_path_factory.mktemp("empty"), empty=GROWING_TABLES
        )
    return f"{data_root}/sf0.1" if request.param == "sample" else awkward_dir


def test_vocabulary_and_audience_sizes(spark, data_dir):
    sql = f"""
        SELECT count(DISTINCT content_id) AS content_ids, count(DISTINCT category) AS categories,
            count(DISTINCT author) AS authors, count(DISTINCT visitor_id) AS visitors,
            count(DISTINCT (visitor_id, content_id)) FILTER (visitor_id || content_id IS NOT NULL) AS visitor_articles
        FROM ({PAGE_HITS})"""
    (exact,) = run_sql(sql, data_dir).to_pylist()
    assert dict(
        estimates.approx_vocabulary_sizes(spark, data_dir).collect()
    ) == pytest.approx(exact, rel=0.05, abs=1)


def test_article_reach(spark, data_dir):
    sql = f"""
        SELECT content_id, count(DISTINCT visit_start::DATE) AS active_days, count(DISTINCT visitor_id) AS readers
        FROM ({PAGE_HITS}) WHERE visitor_id IS NOT NULL AND content_id IS NOT NULL GROUP BY ALL"""
    exact = {
        (row["content_id"], row["active_days"]): row["readers"]
        for row in run_sql(sql, data_dir).to_pylist()
    }
    estimated = {
        row[:2]: row["readers"]
        for row in estimates.approx_article_reach(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, data_root):
    hits_df = read_hits(spark, f"{data_root}/sf0.01").withColumn(
        "content_id", substring("content_id", 1, 2)
    )
    shuffled_df = hits_df.union(hits_df).repartition(5, "hit_time")
    assert to_multiset(sketches.estimate_sizes(hits_df)) == to_multiset(
        sketches.estimate_sizes(shuffled_df)
    )
    reach_dfs = [
        sketches.estimate_reach(sketches.build_daily_reader_sketches(df))
        for df in (hits_df, shuffled_df)
    ]
    assert to_multiset(reach_dfs[0]) == to_multiset(reach_dfs[1])


def test_month_boundaries(spark, data_dir):
    months = np.asarray(
        run_sql("SELECT months_since_epoch FROM example_rows", data_dir)[0].drop_null()
    )
    boundaries = dict(estimates.approx_month_boundaries(spark, data_dir).collect())
    assert sorted(boundaries) == (list(range(1, 16)) if len(months) else [])
    for quantile_index, boundary in boundaries.items():
        tolerance = max(0.005, 1 / len(months))
        assert boundary in months
        assert (
            (months < boundary).mean() - tolerance
            <= quantile_index / 16
            <= (months <= boundary).mean() + tolerance
        )


def assert_frequency_estimates_close(estimates_df, exact: dict[tuple, int]) -> None:
    total = sum(exact.values())
    estimated = {row[:2]: row["estimate"] for row in estimates_df.collect()}
    assert {pair for pair, count in exact.items() if count >= 0.002 * total} <= set(
        estimated
    )
    assert all(exact[pair] >= 0.001 * total for pair in estimated)
    assert all(
        abs(estimate - exact[pair]) <= 0.0005 * total
        for pair, estimate in estimated.items()
    )


def test_frequent_transitions(spark, data_dir):
    pairs = (
        run_sql("SELECT content_id, next_content_id FROM example_rows", data_dir)
        .drop_null()
        .to_pylist()
    )
    assert_frequency_estimates_close(
        estimates.approx_frequent_transitions(spark, data_dir),
        to_multiset([pair.values() for pair in pairs]),
    )


def test_frequent_transitions_when_cardinality_exceeds_sketch_capacity(spark):
    content_id_expr = "string(if(id % 3 = 0, floor(sqrt(id % 9973)), id)) as content_id"
    transitions_df = spark.range(0, 150_000, 1, 3).selectExpr(
        content_id_expr, "'x' as next_content_id"
    )
    assert_frequency_estimates_close(
        sketches.find_frequent_transitions(transitions_df, 0.0015),
        to_multiset(transitions_df),
    )
