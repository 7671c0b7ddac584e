"""Deterministic text hashing for embedding buckets and the train/test split."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, conv, count, md5, substring, when, xxhash64

HashFunction = Callable[[Column], Column]

SPLIT_BUCKETS = 10
TRAINING_BUCKETS = 9


def text_hash(text: Column | str) -> Column:
    """Return the first 15 MD5 hex digits as a long, which is non-negative and easy to reproduce in other systems."""
    return conv(substring(md5(text), 1, 15), 16, 10).cast("long")


def hash_bucket(text: Column | str, num_buckets: int) -> Column:
    """Hash text to a bucket index in ``[0, num_buckets)``."""
    return text_hash(text) % num_buckets


def split_bucket(hashed: Column, buckets: int = SPLIT_BUCKETS) -> Column:
    """Map a signed hash to a bucket. The modulo is applied first because ``abs`` overflows on the minimum bigint."""
    return F.abs(hashed % buckets)


def set_name(bucket: Column, training_buckets: int = TRAINING_BUCKETS) -> Column:
    """Return the split name: 'training' below ``training_buckets``, 'neither' for a null bucket, otherwise 'test'."""
    return (
        when(bucket.isNull(), "neither")
        .when(bucket < training_buckets, "training")
        .otherwise("test")
    )


def rows_digest(*columns: Column | str) -> Column:
    """Aggregate ``columns`` into a 32-digit hex checksum that is independent of row order."""
    hash_sum = F.sum(xxhash64(*columns).cast("decimal(20, 0)"))
    return md5(concat_ws(" ", count("*"), hash_sum))
