"""Transform nested sessions into hits, article reads and (current article, next article) examples."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    arrays_zip,
    col,
    explode,
    inline,
    sort_array,
    struct,
    timestamp_add,
    transform,
    when,
)

from nextpick.functions.articles import (
    clean_title,
    custom_dimension,
    first_author,
    sort_dimensions_desc,
    months_since_epoch,
)
from nextpick.operators.ordering import deduplicate_wide_rows
from nextpick.operators.successors import ROWS_PER_SLICE, is_cut, with_next

# The custom dimension index that the site uses for each article field.
DIMENSIONS = {
    "content_id": 10,
    "category": 7,
    "title": 6,
    "author_list": 2,
    "article_date": 4,
}
PAGE = "PAGE"

READ_ORDER = ("hit_time", "visit_id", "hit_number", "content_id")
VIEW_ORDER = ("viewed_at", "visit_id", "hit_number", "content_id")

SESSIONS_PER_SAMPLE = 50


def flatten_hits(
    sessions: DataFrame, dimensions: Mapping[str, int] = DIMENSIONS
) -> DataFrame:
    """Flatten sessions to one row per hit, keeping session columns and extracting custom dimensions as columns."""
    hits = sessions.withColumn("hit", explode("hits")).filter(col("hit").isNotNull())
    # Wrap the sort in explode so that filters on a dimension do not re-evaluate it.
    hits = hits.withColumn(
        "pairs", explode(array(sort_dimensions_desc("hit.custom_dimensions")))
    )
    hit_columns = {
        name: col("hit")[name] for name in ("hit_number", "hit_type", "hit_time")
    }
    dim_columns = {
        name: custom_dimension(col("pairs"), index, presorted=True)
        for name, index in dimensions.items()
    }
    flattened_hits = hits.withColumns(hit_columns | dim_columns).drop(
        "hits", "hit", "pairs"
    )
    return flattened_hits.withColumnRenamed("full_visitor_id", "visitor_id")


def filter_page_hits(hits: DataFrame, *required_columns: str) -> DataFrame:
    """Return the page hits where all ``required_columns`` are non-null."""
    page_hits = hits.filter(col("hit_type") == PAGE)
    for name in required_columns:
        page_hits = page_hits.filter(col(name).isNotNull())
    return page_hits


def clean_article_fields(hits: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Derive the model's ``title``, ``author`` and ``months_since_epoch`` from the raw dimension columns."""
    cleaned_columns = {
        "title": clean_title("title"),
        "author": first_author("author_list"),
        "months_since_epoch": months_since_epoch("article_date", strict_dates),
    }
    return hits.withColumns(cleaned_columns).drop("author_list", "article_date")


def filter_article_reads(hits: DataFrame) -> DataFrame:
    """Return page hits with a visitor ID and a content ID, excluding landing hits at time 0."""
    reads = filter_page_hits(hits, "visitor_id", "content_id").filter(
        col("hit_time") != 0
    )
    return reads.drop("hit_type", "visit_start")


def build_read_history(hits: DataFrame) -> DataFrame:
    """Apply :func:`filter_article_reads` and clean the article fields."""
    return clean_article_fields(filter_article_reads(hits))


def get_read_sort_columns(reads: DataFrame) -> list[str]:
    """Return the sort columns for a visitor's reads, followed by tiebreakers for duplicate reads."""
    return [
        *READ_ORDER,
        *(name for name in ("exported_at", "copy_id") if name in reads.columns),
    ]


def sample_range_boundaries(sessions: DataFrame) -> DataFrame:
    """Select range boundaries for :func:`add_next_content_id`, sampling sessions to avoid flattening every hit."""
    reads = filter_article_reads(
        flatten_hits(sessions.sample(1 / SESSIONS_PER_SAMPLE, seed=0))
    )
    return reads.filter(
        is_cut(get_read_sort_columns(reads), ROWS_PER_SLICE // SESSIONS_PER_SAMPLE)
    )


def add_next_content_id(
    reads: DataFrame, boundaries: DataFrame | None = None
) -> DataFrame:
    """Add ``next_content_id`` in hit time order, including reloads, and drop each visitor's last read.

    Hit times are relative to the visit start, so a visitor's visits interleave. ``boundaries`` is a small sample
    of the reads, used to range-partition long histories across tasks.
    """
    paired_reads = with_next(
        reads,
        "visitor_id",
        get_read_sort_columns(reads),
        ["content_id"],
        cuts=boundaries,
    )
    return paired_reads.filter(col("next_content_id").isNotNull())


def get_article_views(hits: DataFrame) -> DataFrame:
    """Return article page hits with an absolute ``viewed_at`` timestamp. Repeated exports are not deduplicated."""
    viewed_at = timestamp_add("MILLISECOND", "hit_time", "visit_start")
    views = filter_page_hits(hits, "hit_time", "content_id").withColumn(
        "viewed_at", viewed_at
    )
    return views.select("visitor_id", *VIEW_ORDER)


def latest_exports(sessions: DataFrame) -> DataFrame:
    """Deduplicate visits, keeping the latest export. Hits of visits exported only once need no shuffle."""
    return deduplicate_wide_rows(sessions, ["visit_id"], ["exported_at"])


def build_within_visit_pairs(
    sessions: DataFrame, content_index: int = DIMENSIONS["content_id"]
) -> DataFrame:
    """Pair consecutive article pages in click order, using each visit's latest export.

    A visit's hits are already in one row, so array functions can sort and pair them without a window.
    """

    def to_click(hit: Column) -> Column:
        content_dimensions = F.filter(
            hit["custom_dimensions"], lambda dim: dim["dim_index"] == content_index
        )
        content_id = when(
            hit["hit_type"] == PAGE, array_max(content_dimensions["dim_value"])
        )
        return struct(
            hit["hit_number"].alias("hit_number"), content_id.alias("content_id")
        )

    clicks = sort_array(
        F.filter(
            transform("hits", to_click), lambda click: click["content_id"].isNotNull()
        )
    )
    visitor_id = col("full_visitor_id").alias("visitor_id")
    visits = latest_exports(
        sessions.select("visit_id", "exported_at", visitor_id, clicks.alias("clicks"))
    )
    next_content_ids = F.slice("clicks.content_id", 2, array_size("clicks")).alias(
        "next_content_id"
    )
    pairs = visits.select(
        "visit_id", "visitor_id", inline(arrays_zip("clicks", next_content_ids))
    )
    complete_pairs = pairs.filter(col("next_content_id").isNotNull())
    return complete_pairs.select(
        "visit_id",
        "visitor_id",
        "clicks.hit_number",
        "clicks.content_id",
        "next_content_id",
    )
