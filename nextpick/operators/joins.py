"""Join a large, skewed table to a smaller one, choosing the strategy from the smaller table's measured size."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from nextpick.runtime import (
    checkpoint,
    checkpoint_and_measure,
    estimate_size_bytes,
    log,
)

BROADCAST_BYTES_SETTING = "spark.nextpick.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Safety factor: Spark underestimates table size because it uses compressed file sizes.
ESTIMATE_MARGIN = 32

ROWS_PER_SALT = 500_000
# Key counts are estimated from a sample with about this many rows per full salt bucket.
SAMPLED_PER_SALT = 100
# Maximum number of hot keys whose salt counts are broadcast (16 MB).
MAX_HOT_KEYS = 1 << 20

# Maximum number of 64-bit words in a key bitmap (16 MB including their indices).
MARK_WORDS = 1 << 20

# Plan nodes that are cheaper to recompute than to checkpoint.
_NARROW_PLAN_NODES = {"Project", "Filter", "Generate", "Union"}


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def measure_for_broadcast(
    table: DataFrame, limit: int | None = None
) -> tuple[DataFrame, bool]:
    """Return the DataFrame to use in place of ``table`` and whether it is small enough to broadcast.

    A table estimated to be well below the limit is returned as is. Spark cannot reliably estimate the size of an
    aggregate over a large input, so any other table is checkpointed and its uncompressed size is measured.
    """
    limit = limit or get_broadcast_threshold(table.sparkSession)
    if estimate_size_bytes(table) * ESTIMATE_MARGIN <= limit:
        return table, True

    row_bytes = lit(16 * len(table.columns)).cast("long")
    for field in table.schema:
        if (field_bytes := _payload_bytes(field)) is not None:
            row_bytes += coalesce(field_bytes, lit(0))
    checkpointed_df, metrics = checkpoint_and_measure(table, size=F.sum(row_bytes))
    return checkpointed_df, (metrics["size"] or 0) <= limit


def _payload_bytes(field: StructField) -> Column | None:
    """Return an expression estimating a variable-length field's size in bytes, or None for fixed-width types."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return octet_length(field.name)
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return array_size(field.name) * 8
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return octet_length(to_json(field.name))
    return None


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    limit: int | None = None,
) -> DataFrame:
    """Use a broadcast join to avoid shuffling ``rows`` if ``table`` is small enough, otherwise a salted join.

    ``how`` is 'left', 'inner', 'semi' or 'anti'. ``limit`` overrides the session's broadcast threshold.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_df, can_broadcast = measure_for_broadcast(table, limit)
    return (
        rows.join(broadcast(lookup_df), join_keys, how)
        if can_broadcast
        else salted_join(rows, lookup_df, join_keys, how)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in ``rows`` in proportion to its row count.

    ``rows`` is read twice, so it is checkpointed first unless it comes directly from a scan.
    """
    if not _is_scan(rows._jdf.queryExecution().optimizedPlan()):
        rows = checkpoint(rows)
    key_hash = xxhash64(
        *(col(key).cast(rows.schema.toNullable()[key].dataType) for key in keys)
    )
    hot_keys = _find_hot_keys(rows.select(key_hash.alias("_key")), rows_per_salt)
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key", key_hash).join(
            broadcast(hot_keys), "_key", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    hashable_columns = (
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salted_df = add_salt(
        rows, pmod(xxhash64(spark_partition_id(), *hashable_columns), num_salts)
    )
    replicated_df = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def build_key_bitmap(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a bitmap of the hashed ``keys`` in ``rows``. Its size is bounded, so it can always be broadcast."""
    word_index, mask = _bitmap_word_and_mask(keys)
    return rows.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def filter_by_key_bitmap(
    rows: DataFrame, bitmap: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Keep rows whose ``keys`` match a :func:`build_key_bitmap` result, without a shuffle; 'anti' keeps the rest.

    Hash collisions can cause false positive matches. The keys must have the same types on both sides.
    """
    word_index, mask = _bitmap_word_and_mask(keys)
    return rows.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        how,
    )


def _bitmap_word_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index in the bitmap and its single-bit mask within that word."""
    key_hash = xxhash64(*keys)
    mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    return pmod(shiftright(key_hash, 6), MARK_WORDS), mask


def _is_scan(plan: JavaObject) -> bool:
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    return not children or (
        plan.nodeName() in _NARROW_PLAN_NODES and all(map(_is_scan, children))
    )


def _find_hot_keys(keys: DataFrame, rows_per_salt: int) -> DataFrame:
    """Return ``(_key, _salts)`` for keys needing multiple salts, doubling ``rows_per_salt`` while too many qualify."""
    sample_fraction = min(SAMPLED_PER_SALT / rows_per_salt, 1.0)
    counts = (
        keys.sample(sample_fraction, seed=0)
        .groupBy("_key")
        .agg((count("*") / sample_fraction).alias("_rows"))
    )
    while True:
        counts, metrics = checkpoint_and_measure(
            counts.filter(col("_rows") > rows_per_salt), keys=count("*")
        )
        if metrics["keys"] <= MAX_HOT_KEYS:
            return counts.select(
                "_key", ceil(col("_rows") / rows_per_salt).alias("_salts")
            )
        rows_per_salt *= 2
        log.warning(
            "%d keys are frequent, so a salt now takes %d rows",
            metrics["keys"],
            rows_per_salt,
        )
