"""Derive article attributes from the clickstream."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, grouping, lit, struct, when

from nextpick.functions.articles import first_author, months_since_epoch
from nextpick.operators.clickstream import filter_page_hits
from nextpick.operators.joins import lookup
from nextpick.runtime import checkpoint

ARTICLE_ATTRIBUTES = ("title", "category", "author", "months_since_epoch")

# Maps each attribute to its raw source column.
_SOURCE_COLUMNS = {
    "title": "title",
    "category": "category",
    "author": "author_list",
    "months_since_epoch": "article_date",
}


def get_article_attributes(
    hits: DataFrame, attributes: Sequence[str] = ARTICLE_ATTRIBUTES
) -> DataFrame:
    """Return each attribute's non-null value with the most page hits per ``content_id``; ties go to the greatest."""
    return select_most_frequent_attributes(count_variants(hits, attributes), attributes)


def count_variants(
    hits: DataFrame, attributes: Sequence[str], *group_by: str
) -> DataFrame:
    """Count ``page_hits`` by article, the source columns of ``attributes``, and any ``group_by`` columns."""
    source_columns = [_SOURCE_COLUMNS[attr] for attr in attributes]
    return (
        filter_page_hits(hits, "content_id")
        .groupBy("content_id", *source_columns, *group_by)
        .agg(count("*").alias("page_hits"))
    )


def select_most_frequent_attributes(
    variants: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute :func:`get_article_attributes` from the output of :func:`count_variants`."""
    return (
        _count_attribute_values(variants, attributes, ["page_hits"])
        .groupBy("content_id")
        .agg(*(_most_frequent_value(attr) for attr in attributes))
    )


def build_article_catalog(hits: DataFrame) -> DataFrame:
    """Compute :func:`get_article_attributes` plus ``page_hits``, ``visitors`` and ``title_variants`` in one scan."""
    source_columns = list(_SOURCE_COLUMNS.values())
    grouping_sets = [["content_id", *source_columns], ["content_id", "visitor_id"]]
    grouped_hits = filter_page_hits(hits, "content_id").groupingSets(
        grouping_sets, "content_id", *source_columns, "visitor_id"
    )
    hit_counts = grouped_hits.agg(
        (count("*") * grouping("visitor_id")).alias("page_hits")
    )
    variants = hit_counts.groupBy("content_id", *source_columns).agg(
        F.sum("page_hits").alias("page_hits"), count("visitor_id").alias("visitors")
    )
    count_columns = ["page_hits", "visitors"]
    # The counts are repeated for every attribute, so sum over just one to avoid double counting.
    totals = (
        F.sum(when(col("fact") == "title", col(name))).alias(name)
        for name in count_columns
    )
    by_article = _count_attribute_values(
        variants, ARTICLE_ATTRIBUTES, count_columns
    ).groupBy("content_id")
    return by_article.agg(
        *(_most_frequent_value(attr) for attr in ARTICLE_ATTRIBUTES),
        *totals,
        count("title").alias("title_variants"),
    )


def _count_attribute_values(
    variants: DataFrame, attributes: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Sum ``count_columns`` by article, attribute and value. Attributes other than the row's ``fact`` are null."""
    cleaned_columns = {
        "author": first_author("author_list"),
        "months_since_epoch": months_since_epoch("article_date"),
    }
    exploded_df = variants.withColumn("fact", explode(lit(list(attributes))))
    values = (
        when(col("fact") == attr, cleaned_columns.get(attr, col(attr))).alias(attr)
        for attr in attributes
    )
    exploded_df = exploded_df.select("content_id", "fact", *values, *count_columns)
    return exploded_df.groupBy("content_id", "fact", *attributes).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def _most_frequent_value(attribute: str) -> Column:
    return F.max(when(col(attribute).isNotNull(), struct("page_hits", attribute)))[
        attribute
    ].alias(attribute)


def get_article_titles(hits: DataFrame) -> DataFrame:
    """Return the most frequent ``title`` per ``content_id``, checkpointed for repeated lookups."""
    return checkpoint(get_article_attributes(hits, ["title"]))


def lookup_titles(
    df: DataFrame, titles: DataFrame, title_columns: Mapping[str, str]
) -> DataFrame:
    """Add the mapped title column for each ID column in ``title_columns``. Unmatched IDs get a null title."""
    for id_column, title_column in title_columns.items():
        df = lookup(df, titles.toDF(id_column, title_column), id_column).select(
            *df.columns, title_column
        )
    return df
