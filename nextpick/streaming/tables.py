"""State tables for the article pair and viewer profile streams, laid out to minimize reads per micro-batch."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    floor,
    inline,
    lit,
    log,
    struct,
    unix_date,
)

from nextpick.operators import clickstream, ratings
from nextpick.operators.examples import LABEL
from nextpick.operators.joins import lookup
from nextpick.operators.ordering import latest
from nextpick.operators.successors import relink
from nextpick.plans.films import build_viewer_profiles
from nextpick.runtime import checkpoint, checkpoint_and_measure
from nextpick.sources.batch_tables import (
    BUCKET_COLUMN,
    BatchTable,
    DerivedTable,
    build_bucket_filter,
    key_bucket,
)

# Growth factor of the lookback window between consecutive lateness bands, which gives at most 15 bands.
LATENESS_RATIO = 4


class PairTable:
    """Stores views with the schema of ``template_df``, each linked to the visitor's next view by event time.

    A visitor's latest view is an *open* link, and all others are *closed*. Links are clustered by end date and then
    by visitor, with a sentinel date for open links. In-order views need only the open links. Closed links are read
    only for visitors with late-arriving views, with a lookback that roughly matches each visitor's lateness.
    """

    def __init__(self, path: str, template_df: DataFrame):
        link_template_df = template_df.withColumns(
            {"next_viewed_at": col("viewed_at"), LABEL: col("content_id")}
        )
        last_day = coalesce(col("next_viewed_at").cast("date"), lit(date.max))
        self._links = DerivedTable(
            path,
            link_template_df,
            {"last_day": last_day, BUCKET_COLUMN: key_bucket("visitor_id")},
        )

    def add(self, batch_label: str, views_df: DataFrame) -> None:
        """Insert views not already in the table and update the affected links. Idempotent per batch label."""
        views_df = checkpoint(views_df.distinct())
        visitors_df = checkpoint(
            views_df.groupBy("visitor_id").agg(F.min("viewed_at").alias("earliest"))
        )
        open_links_df = checkpoint(self._open_links(visitors_df.select("visitor_id")))
        late_visitors_df = visitors_df.join(open_links_df, "visitor_id").filter(
            col("earliest") <= col("viewed_at")
        )
        existing_links_df = checkpoint(
            open_links_df.union(
                self._closed_links(late_visitors_df.select(visitors_df.columns))
            )
        )
        # Use a struct as the join key so that null fields compare equal.
        join_key = struct(*views_df.columns).alias("view")
        new_views_df = lookup(
            views_df.select(join_key),
            existing_links_df.select(join_key),
            "view",
            "anti",
        ).select("view.*")
        self._links.change(
            batch_label,
            relink(
                existing_links_df,
                new_views_df,
                "visitor_id",
                clickstream.VIEW_ORDER,
                ["viewed_at", "content_id"],
            ),
        )

    def read(self) -> DataFrame:
        """Return ``(visitor_id, viewed_at, content_id, next_content_id)`` for every closed link."""
        pairs_df = self._links.read(lambda df: df.filter(col(LABEL).isNotNull()))
        return pairs_df.select("visitor_id", "viewed_at", "content_id", LABEL)

    def _open_links(self, visitors_df: DataFrame) -> DataFrame:
        def filter_open_links(df: DataFrame) -> DataFrame:
            return lookup(
                df.filter(col("next_viewed_at").isNull()),
                visitors_df,
                "visitor_id",
                "semi",
            )

        bucket_filter = build_bucket_filter(visitors_df, key_bucket("visitor_id"))
        return self._links.read(
            filter_open_links, (col("last_day") == date.max) & bucket_filter
        )

    def _closed_links(self, late_visitors_df: DataFrame) -> DataFrame:
        """Return the links that end at or after a visitor's ``earliest`` new view. Older links cannot change."""
        earliest_day = col("earliest").cast("date")
        late_visitors_df, metrics = checkpoint_and_measure(
            late_visitors_df, newest=F.max(unix_date(earliest_day))
        )
        lateness_band = floor(
            log(
                float(LATENESS_RATIO),
                (metrics["newest"] or 0) - unix_date(earliest_day) + 1,
            )
        )

        def build_band_filter(band_index: int, first_day: int) -> Column:
            bucket_filter = build_bucket_filter(
                late_visitors_df.filter(lateness_band == band_index),
                key_bucket("visitor_id"),
            )
            return (
                col("last_day") >= date_from_unix_date(lit(first_day))
            ) & bucket_filter

        def filter_affected_links(df: DataFrame) -> DataFrame:
            return lookup(df, late_visitors_df, "visitor_id", "inner").filter(
                col("next_viewed_at") >= col("earliest")
            )

        bands = (
            late_visitors_df.groupBy(lateness_band)
            .agg(F.min(unix_date(earliest_day)))
            .collect()
        )
        return self._links.read(
            filter_affected_links,
            reduce(or_, (build_band_filter(*row) for row in bands), lit(False)),
        )


class ProfileTable:
    """Stores each viewer's genre profile and latest action per film, from a log with the schema of ``template_df``.

    Each profile version is a single row, and reads return the latest version. A batch can therefore write its viewers'
    profiles without reading the previous ones. A viewer who has withdrawn every rating gets an empty profile.
    """

    def __init__(
        self, path: str, template_df: DataFrame, films: DataFrame, genres: DataFrame
    ):
        actions_df = template_df.select(
            *ratings.RATING_KEY, col("rating").cast("double"), *ratings.RATING_VERSION
        )
        self._films = films
        self._genres = genres
        cluster_columns = {BUCKET_COLUMN: key_bucket("viewer_id")}
        self._actions = BatchTable(
            f"{path}/ratings", actions_df, ratings.latest_actions, cluster_columns
        )
        empty_df = self._actions.empty()
        get_latest_profiles = partial(latest, keys=["viewer_id"], version=["batch_no"])
        self._profiles = BatchTable(
            f"{path}/profiles",
            self._rows(empty_df.select("viewer_id"), empty_df, 0),
            get_latest_profiles,
        )

    def add(self, batch_label: str, actions_df: DataFrame) -> None:
        """Upsert valid rating actions and rebuild the affected viewers' profiles. Idempotent per batch label."""
        self._actions.upsert(
            batch_label, ratings.filter_valid_actions(actions_df, self._films)
        )
        viewers_df = checkpoint(
            self._actions.read_batch(batch_label).select("viewer_id").distinct()
        )
        bucket_filter = build_bucket_filter(viewers_df, key_bucket("viewer_id"))
        viewer_actions_df = self._actions.read(
            lambda df: lookup(df, viewers_df, "viewer_id", "semi"), bucket_filter
        )
        self._profiles.commit_all(
            {
                batch_label: self._rows(
                    viewers_df, viewer_actions_df, len(self._profiles.labels())
                )
            }
        )

    def read(self) -> DataFrame:
        """Return ``(viewer_id, genre_no, raw_weight, weight)`` for genres with a nonzero weight."""
        return self._profiles.read().select("viewer_id", inline("genres"))

    def _rows(
        self, viewers_df: DataFrame, actions_df: DataFrame, batch_no: int
    ) -> DataFrame:
        weights_df = build_viewer_profiles(
            ratings.drop_withdrawals(actions_df), self._films, self._genres
        )
        entries_df = weights_df.select(
            "viewer_id", struct("genre_no", "raw_weight", "weight").alias("genre")
        )
        grouped_by_viewer = entries_df.unionByName(
            viewers_df, allowMissingColumns=True
        ).groupBy("viewer_id")
        return grouped_by_viewer.agg(
            collect_list("genre").alias("genres"),
            lit(batch_no).cast("long").alias("batch_no"),
        )
