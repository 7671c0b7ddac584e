"""Test column expressions and matrix helpers with hand-written inputs."""

from __future__ import annotations

import csv
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from nextpick.functions import articles, encoders, hashing, matrices, vectors
from tests.helpers import make_df


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = make_df(spark, [(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_text_hash_uses_md5_prefix(apply):
    assert apply(hashing.text_hash, ["v1c1", "Österreich", None]) == [
        983348925373143072,
        812670314516470466,
        None,
    ]


def test_split_buckets_of_signed_hashes(apply):
    assert apply(hashing.split_bucket, [19, -19, -(2**63), None], "long") == [
        9,
        9,
        8,
        None,
    ]
    assert apply(hashing.set_name, [0, 8, 9, None], "long") == [
        "training",
        "training",
        "test",
        "neither",
    ]


def test_custom_dimension_returns_max_non_null_value(apply):
    dimension_arrays = [
        [(10, "10"), (7, "z"), (10, "9"), (10, None)],
        [(10, None)],
        [None, (None, "x"), (10, "")],
    ]
    dimension_arrays += [[(7, "a")], [], None]
    data_type = "array<struct<dim_index long, dim_value string>>"
    actual = apply(
        lambda dimensions: articles.custom_dimension(dimensions, 10),
        dimension_arrays,
        data_type,
    )
    assert actual == ["9", None, "", None, None, None]


def test_author_and_title_parsing_does_not_trim_whitespace(apply):
    author_lists = [" Ann , Bo", "Ann\nBo", ",Bo", "", None]
    assert apply(articles.first_author, author_lists) == [
        " Ann ",
        "Ann\nBo",
        None,
        None,
        None,
    ]
    assert apply(articles.clean_title, ["a, b,c ", ",", None]) == ["a bc ", "", None]
    assert apply(articles.tokens, [" a  b\tc\xa0d ", ""]) == [["a", "b\tc\xa0d"], []]


def test_months_since_epoch(apply):
    months_by_date = {
        "2021.11.28": 622,
        "2021.5": 616,
        "2021.5.3": 616,
        "03.05.2021": -23600,
        "1970.01": 0,
        " 99 . 1": -22452,
    }
    assert apply(articles.months_since_epoch, list(months_by_date)) == list(
        months_by_date.values()
    )
    malformed_dates = [
        "",
        "2021",
        "2021-05-03",
        "2021.13.01",
        "2021.0",
        "0.1",
        "12345.1",
        "ab.cd",
        "+21.5",
        "2021.5\n",
        None,
    ]
    assert apply(articles.months_since_epoch, malformed_dates) == [None] * len(
        malformed_dates
    )


def test_strict_months_since_epoch_reports_malformed_date(apply):
    def parse_strict(date):
        return articles.months_since_epoch(date, strict=True)

    assert apply(parse_strict, ["2017.11", None]) == [574, None]
    with pytest.raises(PySparkException, match="Malformed article date: '2017.13'"):
        apply(parse_strict, ["2017.13"])


def test_month_buckets_include_their_left_boundary(apply):
    months = [399, 400, 419, 420, 523, 574, 679, 680, 900]
    assert apply(encoders.bucketize, months, "long") == [0, 1, 1, 2, 7, 9, 14, 15, 15]


def test_one_hot(apply):
    assert apply(lambda index: encoders.one_hot(index, 3), [0, 2], "long") == [
        [1, 0, 0],
        [0, 0, 1],
    ]


def test_softmax_and_predicted_class(apply):
    logits = [[2.0, 1.0, 0.0], [0.0, 1.0, 1.0], [1000.0, 0.0, -1000.0]]
    expected = [
        [0.665241, 0.244728, 0.090031],
        [0.155362, 0.422319, 0.422319],
        [1, 0, 0],
    ]
    np.testing.assert_allclose(
        apply(vectors.softmax, logits, "array<double>"), expected, atol=1e-6
    )
    assert apply(vectors.predicted_class, logits, "array<double>") == [0, 1, 0]


def test_top_k_per_row_breaks_ties_by_column_and_skips_masked_scores():
    scores = np.array([[1, 3, 3, 2], [-np.inf, 0, -np.inf, -np.inf], [-np.inf] * 4])
    assert np.column_stack(matrices.top_k_per_row(scores, 3)).tolist() == [
        [0, 1, 1],
        [0, 2, 2],
        [0, 3, 3],
        [1, 1, 1],
    ]


def test_count_above_is_strict_and_allows_rows_without_thresholds():
    scores = np.array([[1.0, 2.0, 2.0], [9.0, 9.0, 9.0], [5.0, 4.0, 3.0]])
    assert matrices.count_above(
        scores, np.array([0, 0, 2]), np.array([2.0, 1.0, 4.0])
    ).tolist() == [0, 2, 1]
