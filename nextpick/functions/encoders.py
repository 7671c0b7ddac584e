"""Column expressions that encode numeric and categorical features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_repeat, concat, concat_ws, lit

from nextpick.functions.hashing import hash_bucket

# Boundaries of the article-age buckets, in months since January 1970: 400, 420, ..., 680.
MONTH_BOUNDARIES = tuple(range(400, 700, 20))


def bucketize(value: Column, boundaries: Sequence[float] = MONTH_BOUNDARIES) -> Column:
    """Return the bucket index: the number of boundaries less than or equal to ``value``."""
    return sum((value >= boundary).cast("long") for boundary in boundaries)


def cross_features(*indices: Column | str, size: int) -> Column:
    """Hash a combination of category indices into one of ``size`` buckets."""
    return hash_bucket(concat_ws("_", *indices), size)


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode a 0-based ``index`` as an array of length ``size``."""
    zero, offset = lit(0.0), index.cast("int")
    return concat(
        array_repeat(zero, offset),
        array(lit(1.0)),
        array_repeat(zero, size - 1 - offset),
    )
