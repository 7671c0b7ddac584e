"""Vocabularies: tables of ``(vocabulary, entry, line_no)`` whose line numbers are the model's ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, create_map, lit, when

from nextpick.functions.articles import first_author
from nextpick.operators.clickstream import filter_page_hits
from nextpick.operators.joins import lookup
from nextpick.operators.ordering import number_rows

VOCABULARIES = ("content_ids", "categories", "authors")
UNKNOWN_LABEL = -1

_ENTRY_KEY = ["vocabulary", "entry"]


def extract_entries(hits: DataFrame, *keep: str) -> DataFrame:
    """Unpivot page hits into ``(vocabulary, entry)`` rows, dropping nulls and values that contain line breaks."""
    cols = (F.col("content_id"), F.col("category"), first_author("author_list"))
    wide_df = filter_page_hits(hits).select(
        *keep, *(col.alias(name) for name, col in zip(VOCABULARIES, cols))
    )
    entry = F.col("entry")
    return wide_df.unpivot(list(keep), list(VOCABULARIES), *_ENTRY_KEY).filter(
        ~entry.contains("\n") & ~entry.contains("\r")
    )


def build_vocabularies(hits: DataFrame) -> DataFrame:
    """Build vocabularies of the distinct content ids, categories and first authors, each indexed in code point order."""
    return number_rows(
        extract_entries(hits).distinct(), ["entry"], "line_no", restart="vocabulary"
    )


def count_entries(vocabularies: DataFrame) -> DataFrame:
    """Return a single row of entry counts, with one column per vocabulary."""
    return vocabularies.agg(
        *(count_if(F.col("vocabulary") == name).alias(name) for name in VOCABULARIES)
    )


def vocabulary_sizes(vocabularies: DataFrame) -> dict[str, int]:
    """Collect :func:`count_entries` into a dict keyed by vocabulary name."""
    return count_entries(vocabularies).first().asDict()


def extend_vocabularies(stored_df: DataFrame, hits: DataFrame) -> DataFrame:
    """Append new entries from ``hits`` to the stored vocabularies in code point order, flagged by ``is_new``."""
    unmatched_df = (
        extract_entries(hits)
        .distinct()
        .join(stored_df, _ENTRY_KEY, "left")
        .filter(F.col("line_no").isNull())
    )
    new_df = number_rows(
        unmatched_df.select(_ENTRY_KEY), ["entry"], "line_no", restart="vocabulary"
    )
    offsets = create_map(
        *(lit(item) for pair in vocabulary_sizes(stored_df).items() for item in pair)
    )
    new_df = new_df.withColumns(
        {
            "line_no": F.col("line_no") + offsets[F.col("vocabulary")],
            "is_new": lit(True),
        }
    )
    return stored_df.withColumn("is_new", lit(False)).unionByName(new_df)


def detect_vocabulary_drift(stored_df: DataFrame, hits: DataFrame) -> DataFrame:
    """Return every stored or observed entry with its page hit count and a status of 'new', 'gone' or 'kept'."""
    hit_counts = extract_entries(hits).groupBy(_ENTRY_KEY).count()
    status = (
        when(F.col("line_no").isNull(), "new")
        .when(F.col("count").isNull(), "gone")
        .otherwise("kept")
    )
    return hit_counts.join(stored_df, _ENTRY_KEY, "full").select(
        *_ENTRY_KEY,
        status.alias("status"),
        "line_no",
        coalesce("count", lit(0)).alias("page_hits"),
    )


def select_vocabulary(
    vocabularies: DataFrame, vocabulary: str, entry_col: str, index_col: str
) -> DataFrame:
    """Select one vocabulary, aliasing its entries as ``entry_col`` and their line numbers as ``index_col``."""
    entries = vocabularies.filter(F.col("vocabulary") == vocabulary)
    return entries.select(
        F.col("entry").alias(entry_col), F.col("line_no").alias(index_col)
    )


def add_vocabulary_index(
    df: DataFrame,
    vocabularies: DataFrame,
    vocabulary: str,
    entry_col: str,
    index_col: str,
    oov_index: int,
) -> DataFrame:
    """Add ``index_col``: the vocabulary index of ``entry_col``, or ``oov_index`` for out-of-vocabulary values."""
    joined_df = lookup(
        df, select_vocabulary(vocabularies, vocabulary, entry_col, index_col), entry_col
    )
    return joined_df.select(
        *df.columns, coalesce(index_col, lit(oov_index)).alias(index_col)
    )


def encode_labels(examples: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Add ``label_no``: the class index of ``next_content_id``, or ``UNKNOWN_LABEL`` if it is out of vocabulary."""
    return add_vocabulary_index(
        examples,
        vocabularies,
        "content_ids",
        "next_content_id",
        "label_no",
        UNKNOWN_LABEL,
    )


def count_unknown_labels(
    examples: DataFrame, vocabularies: DataFrame, *group_cols: str
) -> DataFrame:
    """Count ``examples`` by ``group_cols`` for each out-of-vocabulary ``next_content_id``."""
    counts = examples.groupBy(*group_cols, "next_content_id").agg(
        count("*").alias("examples")
    )
    return (
        encode_labels(counts, vocabularies)
        .filter(F.col("label_no") == UNKNOWN_LABEL)
        .drop("label_no")
    )


def decode_ids(
    df: DataFrame,
    vocabularies: DataFrame,
    vocabulary: str,
    index_col: str,
    entry_col: str,
) -> DataFrame:
    """Add ``entry_col``: the vocabulary entry for the index in ``index_col``."""
    return lookup(
        df, select_vocabulary(vocabularies, vocabulary, entry_col, index_col), index_col
    ).select(*df.columns, entry_col)
