"""Profile-based recommendations for catalogues too large to score in full for every visitor.

An article has at most two features, its category and its author. Articles are grouped (the ``shelf`` column) and
sorted by id, with one group per category and one per author within a category. An article can outrank its group's
first unread articles only if it also belongs to a higher-scoring group, so the only candidates are the first unread
articles of the groups matching a visitor's profile. The result is exact, and the cost scales with the number of
reads rather than with visitors times articles.

Reads are partitioned by visitor once. Groups are then scored and ranked within those partitions, so the candidates,
which outnumber the reads several times, are not shuffled as long as the catalogue can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from nextpick.operators.joins import lookup
from nextpick.operators.ordering import number_rows, top_k
from nextpick.runtime import checkpoint_and_measure

SLOTS_PER_SECTION = 1 << 16
# Small enough for a task to sort the resulting candidates in memory.
RATINGS_PER_TASK = 200_000


def recommend_unread(ratings: DataFrame, articles: DataFrame, k: int) -> DataFrame:
    """Return ``(visitor_id, place, content_id, score)`` for each visitor's top ``k`` unread articles scoring above 0.

    ``ratings`` is ``(visitor_id, content_id, rating)``, and is read twice. Ratings must be positive, and are summed
    per visitor and article. ``articles`` is ``(content_id, category, author)``. Ties go to the lower ``content_id``.
    """
    slots = _assign_group_slots(articles)
    groups, metrics = checkpoint_and_measure(
        _summarize_groups(slots), last=F.max("last")
    )
    article_groups = slots.join(groups, "shelf").select(
        "content_id", "slot", "feature", "first", "last"
    )
    num_partitions = max(
        ratings.sparkSession.sparkContext.defaultParallelism,
        -(-ratings.count() // RATINGS_PER_TASK),
    )
    # To avoid skew, partition by visitor before aggregating only if the whole catalogue fits in one section.
    if (metrics["last"] or 0) < SLOTS_PER_SECTION:
        visitor_groups = _aggregate_visitor_groups(
            lookup(
                ratings.repartition(num_partitions, "visitor_id"),
                article_groups,
                "content_id",
                "inner",
            ),
            k,
        )
    else:
        visitor_groups = _aggregate_visitor_groups(
            lookup(ratings, article_groups, "content_id", "inner"), k
        ).repartition(num_partitions, "visitor_id")
    weighted_groups = _compute_group_weights(visitor_groups, groups.drop("shelf"))

    # Once a group has k unread articles, all lower-scoring groups can be pruned.
    raw_score = col("raw_score")
    first = col("first")
    last = col("last")
    threshold = F.max(
        when(
            coalesce(array_size("unread"), last - first + 1) >= k, raw_score
        ).otherwise(0)
    )
    total = F.sum(when(first == col("feature"), col("weight")))
    visitor_window = Window.partitionBy("visitor_id")
    scored_groups = weighted_groups.withColumns(
        {"bar": threshold.over(visitor_window), "total": total.over(visitor_window)}
    )
    unread_slots = coalesce(
        "unread", _first_unused_slots(_empty_slot_array(), first, last, k)
    )
    candidate_slots = scored_groups.filter(raw_score >= col("bar")).select(
        "visitor_id",
        (raw_score / col("total")).alias("score"),
        explode(unread_slots).alias("slot"),
    )
    candidates = lookup(
        candidate_slots, slots.select("slot", "content_id"), "slot", "inner"
    )
    deduplicated = candidates.groupBy("visitor_id", "content_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_k(deduplicated, ["visitor_id"], [desc("score"), "content_id"], k)
    return ranked.select("visitor_id", "place", "content_id", "score")


def _assign_group_slots(articles: DataFrame) -> DataFrame:
    """Return ``(content_id, shelf, slot)``, numbering slots across all groups. Category groups have a null author."""
    category = col("category")
    author = col("author")
    category_key = when(
        category.isNotNull(), struct(category, lit(None).cast("string").alias("author"))
    )
    author_key = when(author.isNotNull(), struct(category, author))
    article_groups = articles.select(
        "content_id", explode(array(category_key, author_key)).alias("shelf")
    )
    return number_rows(
        article_groups.filter(col("shelf").isNotNull()), ["shelf", "content_id"], "slot"
    )


def _summarize_groups(slots: DataFrame) -> DataFrame:
    """Return each group's ``first`` and ``last`` slot, ``category``, and whether it is an author group (``of_author``).

    ``feature`` is the author if set, otherwise the category. Features and categories use their lowest slot as an id.
    """
    category = col("shelf.category")
    author = col("shelf.author")
    groups = slots.groupBy("shelf").agg(
        F.min("slot").alias("first"), F.max("slot").alias("last")
    )
    return groups.withColumns(
        {
            "category": F.min("first").over(Window.partitionBy(category)),
            "feature": F.min("first").over(
                Window.partitionBy(author, when(author.isNull(), category))
            ),
            "of_author": author.isNotNull(),
        }
    )


def _first_unused_slots(taken: Column, first: Column, last: Column, k: int) -> Column:
    """Return up to ``k`` of the lowest integers from ``first`` to ``last`` that are not in the ``taken`` array."""
    return F.slice(
        array_except(sequence(first, least(first + size(taken) + k - 1, last)), taken),
        1,
        k,
    )


def _aggregate_visitor_groups(reads: DataFrame, k: int) -> DataFrame:
    """For each visitor and group, return the sum of ratings as ``weight`` and the first ``k`` ``unread`` slots.

    Groups are split into sections to handle skew: a heavy visitor's reads within one group are spread over tasks.
    Only ``k`` slots per section are passed on.
    """
    group_keys = ["visitor_id", "feature", "first", "last"]
    first = col("first")
    last = col("last")

    def get_unread_slots(section: Column, read_slots: Column) -> Column:
        start = first + section * SLOTS_PER_SECTION
        return _first_unused_slots(
            read_slots, start, least(start + SLOTS_PER_SECTION - 1, last), k
        )

    reads_by_section = reads.groupBy(
        *group_keys, floor((col("slot") - first) / SLOTS_PER_SECTION).alias("section")
    )
    sections = reads_by_section.agg(
        F.sum("rating").alias("weight"), collect_list("slot").alias("slots")
    )
    unread_in_visited = flatten(
        collect_list(get_unread_slots(col("section"), col("slots")))
    )
    unvisited_sections = _first_unused_slots(
        collect_list("section"), lit(0), floor((last - first) / SLOTS_PER_SECTION), k
    )
    unread_in_unvisited = flatten(
        transform(
            unvisited_sections,
            lambda section: get_unread_slots(section, _empty_slot_array()),
        )
    )
    first_unread = F.slice(
        sort_array(concat(unread_in_visited, unread_in_unvisited)), 1, k
    )
    return sections.groupBy(*group_keys).agg(
        F.sum("weight").alias("weight"), first_unread.alias("unread")
    )


def _empty_slot_array() -> Column:
    return array().cast("array<long>")


def _compute_group_weights(visitor_groups: DataFrame, groups: DataFrame) -> DataFrame:
    """Score the groups a visitor has read from, plus the same authors' other groups, for which ``unread`` is null.

    ``weight`` is the weight of the group's feature. For author groups, ``raw_score`` also includes the category weight.
    """
    weight = col("weight")
    is_author_group = col("of_author")
    unread_by_group = map_from_entries(collect_list(struct("first", "unread"))).alias(
        "opened"
    )
    feature_weights = visitor_groups.groupBy("visitor_id", "feature").agg(
        F.sum(weight).alias("weight"), unread_by_group
    )
    candidate_groups = lookup(feature_weights, groups, "feature", "inner").withColumn(
        "unread", try_element_at("opened", "first")
    )
    category_weight = F.max(when(~is_author_group, weight).otherwise(0)).over(
        Window.partitionBy("visitor_id", "category")
    )
    return candidate_groups.drop("opened").withColumn(
        "raw_score", when(is_author_group, weight).otherwise(0) + category_weight
    )
