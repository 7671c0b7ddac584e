"""Data quality reports for the clickstream and stored examples."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    try_divide,
    when,
)

from nextpick.functions.articles import empty_to_null, months_since_epoch, tokens
from nextpick.functions.hashing import hash_bucket
from nextpick.operators.clickstream import PAGE, filter_page_hits
from nextpick.operators.examples import EXAMPLE_FIELDS, fill_defaults, hash_split
from nextpick.runtime import checkpoint

DROP_REASONS = ("not_page", "no_visitor", "null_time", "zero_time", "no_content_id")


def _unpivot_totals(
    totals: DataFrame, label_column: str, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Unpivot a single-row aggregate into one row per label, so every label appears even for empty input."""
    structs = (
        struct(
            lit(label).alias(label_column),
            *(value.alias(column) for column, value in values.items()),
        )
        for label, values in metrics.items()
    )
    return totals.select(inline(array(*structs)))


def count_hit_outcomes(hits: DataFrame) -> DataFrame:
    """Count the hits dropped by each dataset builder rule and the hits that become examples."""
    drop_reason = (
        when(~col("hit_type").eqNullSafe(PAGE), "not_page")
        .when(col("visitor_id").isNull(), "no_visitor")
        .when(col("hit_time").isNull(), "null_time")
        .when(col("hit_time") == 0, "zero_time")
        .when(col("content_id").isNull(), "no_content_id")
    )
    is_read = col("dropped").isNull()
    totals = hits.select("visitor_id", drop_reason.alias("dropped")).agg(
        *(count_if(col("dropped") == reason).alias(reason) for reason in DROP_REASONS),
        count_if(is_read).alias("reads"),
        count_distinct(when(is_read, col("visitor_id"))).alias("readers"),
        F.count("*").alias("hits"),
    )
    # Exactly one read per visitor has no successor, so no sort is needed.
    counts = {reason: col(reason) for reason in DROP_REASONS}
    counts |= {"last_read": col("readers"), "example": col("reads") - col("readers")}
    metrics = {
        outcome: {"hit_count": count, "share": try_divide(count, "hits")}
        for outcome, count in counts.items()
    }
    return _unpivot_totals(totals, "outcome", metrics)


def profile_dimension_usage(sessions: DataFrame) -> DataFrame:
    """Report usage, null and conflicting-value counts for each custom dimension index on page hits."""
    hits = sessions.select(inline("hits"))
    sorted_dimensions = filter_page_hits(hits).select(
        sort_array("custom_dimensions", asc=False).alias("pairs")
    )
    entries = sorted_dimensions.select(
        "pairs", posexplode("pairs").alias("position", "pair")
    )
    index = col("pair.dim_index")
    value = col("pair.dim_value")

    # Values for an index are contiguous and sorted descending. To count each hit once, only the first entry
    # flags it as having a value, and only the first differing entry flags it as conflicting.
    first_position = array_position("pairs.dim_index", index).cast("int") - 1
    is_first = col("position") == first_position
    max_value, previous_value = (
        get("pairs", pos)["dim_value"] for pos in (first_position, col("position") - 1)
    )
    is_conflict = ~is_first & (value != max_value) & (previous_value == max_value)

    flagged_df = entries.filter(index.isNotNull()).select(
        index, value, is_first.alias("opens"), is_conflict.alias("conflicts")
    )
    value_counts = flagged_df.groupBy("dim_index", "dim_value").agg(
        F.count("*").alias("entries"),
        count_if("opens").alias("opens"),
        count_if("conflicts").alias("conflicts"),
    )
    is_null = col("dim_value").isNull()
    return value_counts.groupBy("dim_index").agg(
        F.sum("entries").alias("entries"),
        F.sum(when(is_null, col("entries")).otherwise(0)).alias("null_entries"),
        F.sum(when(is_null, 0).otherwise(col("opens"))).alias("hits_with_value"),
        F.sum("conflicts").alias("conflicting_hits"),
        F.count("dim_value").alias("distinct_values"),
    )


def audit_article_dates(hits: DataFrame, strict: bool = False) -> DataFrame:
    """Report the page hit count, validity and month of each distinct article date."""
    date_counts = (
        filter_page_hits(hits, "article_date")
        .groupBy("article_date")
        .agg(F.count("*").alias("page_hits"))
    )
    months = months_since_epoch("article_date", strict)
    return date_counts.withColumns(
        {"well_formed": months.isNotNull(), "months_since_epoch": months}
    )


def compute_split_balance(examples: DataFrame) -> DataFrame:
    """Report each split bucket's share of examples and key skew. Rows with a null ID go to bucket -1."""
    key_counts = examples.groupBy(
        concat("visitor_id", "content_id").alias("key")
    ).count()
    by_bucket = hash_split(key_counts, ["key"]).groupBy(
        coalesce("bucket", lit(-1)).alias("bucket"), "set_name"
    )
    balance = by_bucket.agg(
        F.sum("count").alias("examples"),
        F.count("key").alias("split_keys"),
        F.max(when(col("key").isNull(), 0).otherwise(col("count"))).alias(
            "largest_key_examples"
        ),
    )
    share = col("examples") / examples.agg(F.count("*")).scalar()
    return balance.select(
        "bucket",
        "set_name",
        "examples",
        share.alias("share"),
        "split_keys",
        "largest_key_examples",
    )


def profile_fields(examples: DataFrame) -> DataFrame:
    """Count missing, present and distinct values per example field, and average ``months_since_epoch``."""
    string_df = examples.select(
        *(
            empty_to_null(col(name).cast("string")).alias(name)
            for name in EXAMPLE_FIELDS
        )
    )
    value_counts = (
        string_df.unpivot([], list(EXAMPLE_FIELDS), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    fields_df = examples.sparkSession.range(1).select(
        explode(lit(list(EXAMPLE_FIELDS))).alias("field_name")
    )
    value_counts = value_counts.unionByName(
        fields_df.withColumn("count", lit(0)), allowMissingColumns=True
    )

    count = col("count")
    is_missing = col("value").isNull()
    present_count = F.sum(when(is_missing, 0).otherwise(count))
    months = when(
        col("field_name") == "months_since_epoch", col("value").cast("double")
    )
    return value_counts.groupBy("field_name").agg(
        F.sum(when(is_missing, count).otherwise(0)).alias("missing"),
        present_count.alias("present"),
        F.count("value").alias("distinct_values"),
        try_divide(F.sum(months * count), present_count).alias("mean_value"),
    )


def find_bucket_collisions(
    examples: DataFrame, num_buckets: Mapping[str, int]
) -> DataFrame:
    """Count the values and examples that collide with each field value, using ``num_buckets[field]`` hash buckets."""
    field_values = fill_defaults(examples.select(*num_buckets)).unpivot(
        [], list(num_buckets), "field_name", "field_value"
    )
    value_counts = field_values.groupBy("field_name", "field_value").agg(
        F.count("*").alias("examples")
    )
    bucket_exprs = (
        when(col("field_name") == name, hash_bucket("field_value", n))
        for name, n in num_buckets.items()
    )
    bucketed_df = checkpoint(value_counts.withColumn("bucket", coalesce(*bucket_exprs)))
    bucket_totals = bucketed_df.groupBy("field_name", "bucket").agg(
        F.count("*").alias("all_values"), F.sum("examples").alias("load")
    )
    return bucketed_df.join(bucket_totals, ["field_name", "bucket"]).select(
        "field_name",
        "field_value",
        "bucket",
        "examples",
        (col("all_values") - 1).alias("sharing_values"),
        (col("load") - col("examples")).alias("sharing_examples"),
    )


def find_oov_tokens(examples: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Return out-of-vocabulary title tokens with their occurrence, example and title counts."""
    title_counts = examples.groupBy("title").agg(F.count("*").alias("examples"))
    # Identify titles by hash to avoid copying the full text to every exploded token.
    hashed_titles = title_counts.withColumn("digest", sha2("title", 256))
    title_tokens = hashed_titles.select(
        "digest", "examples", explode(tokens("title")).alias("token")
    )
    oov_tokens = title_tokens.join(
        word_vectors.select(col("word").alias("token")), "token", "anti"
    )
    oov_counts_per_title = oov_tokens.groupBy("token", "digest", "examples").count()
    return oov_counts_per_title.groupBy("token").agg(
        F.sum(col("count") * col("examples")).alias("occurrences"),
        F.sum("examples").alias("examples"),
        F.count("*").alias("titles"),
    )
