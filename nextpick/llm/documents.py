"""Document keys, and helpers that join decisions computed on narrow tables back to the full rows.

Ids may be null or duplicated, so documents are identified by the composite ``DOC_KEY``: the id, with nulls sorted
last, and a hash of the columns the operator reads. Rows with the same key are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from nextpick.operators.joins import lookup

DOC_KEY = ("doc", "variant")
DOC_KEY_SCHEMA = "doc long, variant long"
MAX_DOC_ID = (1 << 63) - 1


def doc_id() -> Column:
    """Cast ``doc_id`` to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Cast ``text`` to string, so that even an all-null column has the right type."""
    return col("text").cast("string").alias("text")


def key_columns(*extra_columns: Column) -> list[Column]:
    """Build the ``DOC_KEY`` columns for an operator that reads the text and ``extra_columns``."""
    hash_inputs = [
        expr
        for column in (text(), *extra_columns)
        for expr in (column, column.isNull())
    ]
    return [
        coalesce(doc_id(), lit(MAX_DOC_ID)).alias("doc"),
        xxhash64(*hash_inputs).alias("variant"),
    ]


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str, *extra_columns: Column
) -> DataFrame:
    """Join ``decisions``, one per key, to ``docs``, whose columns are nested in a ``row`` struct to avoid name clashes.

    The texts are not shuffled if the measured size of ``decisions`` is small enough to broadcast.
    """
    return lookup(
        docs.select(*key_columns(*extra_columns), struct("*").alias("row")),
        decisions,
        DOC_KEY,
        how,
    )


def join_one_to_one(df: DataFrame, decisions: DataFrame, key: str) -> DataFrame:
    """Join each row of the materialized ``decisions`` to one of the identical rows in ``df`` that match on ``key``.

    Only rows whose decision is flagged as ``repeated`` are shuffled for deduplication.
    """
    unique, duplicated = (
        lookup(df, decisions.filter(col("repeated") == flag), key, "inner")
        for flag in (False, True)
    )
    return unique.unionByName(duplicated.dropDuplicates([key]))
