"""Job that incrementally updates each viewer's film recommendations and tracks their history (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
)

from nextpick.operators import ratings
from nextpick.operators.joins import lookup
from nextpick.operators.ordering import latest
from nextpick.plans.films import get_top_k_films
from nextpick.plans.merges import new_batches
from nextpick.runtime import checkpoint, resolve_output_dir
from nextpick.sources.batch_tables import BatchTable
from nextpick.sources.folders import Folder
from nextpick.sources.tables import read_table, write_table

# Score a backlog this many batches at a time to bound the size of the arrays collected per viewer and film.
BATCHES_PER_PASS = 32

_ACTION_COLUMNS = (*ratings.RATING_KEY, "rating", *ratings.RATING_VERSION)
_RECOMMENDATION_KEY = ("viewer_id", "place")
_HISTORY_SCHEMA = (
    "viewer_id long, film_id long, rating double, rated_at timestamp_ntz, rating_id long, "
    "place long, day date, pick struct<film_id: long, score: double>, batch_no long"
)


def film_recommendation_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 2
) -> DataFrame:
    """Apply daily rating batches and return the validity interval of each film at each of a viewer's top ``k`` ranks.

    Recommendations match ``recommend_films`` over all ratings received so far. Rerunning with the same ``output_dir``
    applies only new days, so the job resumes after an interruption and its input may contain just the latest ratings.
    """
    films = read_table(spark, data_dir, "films")
    genres = read_table(spark, data_dir, "genres")
    actions = ratings.filter_valid_actions(
        read_table(spark, data_dir, "film_ratings"), films, "received_at"
    )
    history = RecommendationHistory(
        spark, f"{resolve_output_dir(spark, output_dir)}/film_history"
    )
    with new_batches(
        actions, col("received_at").cast("date"), actions.columns, history.labels()
    ) as daily_batches:
        for chunk in batched(daily_batches.items(), BATCHES_PER_PASS):
            history.apply(dict(chunk), films, genres, k)
    return history.read()


class RecommendationHistory:
    """Recommendation history table stored at ``path``.

    The table holds two row types so that a batch updates both in a single commit: each viewer's latest action on
    each film, and the recommendation (``pick``) for a rank on each day it changed, or null if the rank became empty.
    """

    def __init__(self, spark: SparkSession, path: str):
        keys = [*ratings.RATING_KEY, "place", "day"]
        version = [*ratings.RATING_VERSION, "batch_no"]
        merge = partial(latest, keys=keys, version=version)
        partition_exprs = {"is_pick": col("place").isNotNull()}
        self._spark = spark
        self._rows = BatchTable(
            path, spark.createDataFrame([], _HISTORY_SCHEMA), merge, partition_exprs
        )

    def labels(self) -> set[str]:
        """Return the labels of the batches that have been applied."""
        return self._rows.labels()

    def read(self) -> DataFrame:
        """Return ``(viewer_id, place, valid_from, valid_to, film_id, score)`` as of the latest batch.

        ``score`` is the score on ``valid_from``, and ``valid_to`` is null for current recommendations.
        """
        day_window = Window.partitionBy(*_RECOMMENDATION_KEY).orderBy("day")
        recommendations = self._rows.read(within=col("is_pick")).withColumn(
            "before", lag("pick").over(day_window)
        )
        intervals = recommendations.filter(_film_changed()).withColumn(
            "valid_to", lead("day").over(day_window)
        )
        film_intervals = intervals.filter(col("pick").isNotNull())
        return film_intervals.select(
            *_RECOMMENDATION_KEY, col("day").alias("valid_from"), "valid_to", "pick.*"
        )

    def apply(
        self,
        batches: Mapping[str, DataFrame],
        films: DataFrame,
        genres: DataFrame,
        k: int,
    ) -> None:
        """Commit batches of valid actions in order. Labels must start with the batch date and be sorted oldest first.

        A viewer is rescored after each batch containing one of their actions, and one query plan computes all scores.
        Earlier days are never rewritten: a batch older than the last applied batch is assigned that batch's date.
        """
        applied = self.labels()
        batch_numbers = {
            label: len(applied) + offset for offset, label in enumerate(batches)
        }
        effective_dates = lit(
            [date.fromisoformat(max(label, *applied, "")[:10]) for label in batches]
        )
        numbered_batches = (
            df.withColumn("batch_no", lit(batch_numbers[label]).cast("long"))
            for label, df in batches.items()
        )
        new_actions = reduce(DataFrame.union, numbered_batches).select(
            *_ACTION_COLUMNS, "batch_no"
        )
        new_actions = checkpoint(
            latest(
                new_actions, [*ratings.RATING_KEY, "batch_no"], ratings.RATING_VERSION
            )
        )
        active_viewers = checkpoint(
            new_actions.groupBy("viewer_id").agg(
                collect_set("batch_no").alias("batches")
            )
        )
        stored = checkpoint(
            self._rows.read(
                lambda df: lookup(
                    df, active_viewers.select("viewer_id"), "viewer_id", "semi"
                )
            )
        )

        actions = (
            stored.filter(col("place").isNull())
            .select(new_actions.columns)
            .union(new_actions)
        )
        recommendations = _recommend_per_batch(
            _build_rating_snapshots(actions, active_viewers),
            active_viewers,
            films,
            genres,
            k,
        )
        with_day = recommendations.withColumn(
            "day", effective_dates[(col("batch_no") - len(applied)).cast("int")]
        )
        history = (
            stored.filter(col("place").isNotNull())
            .select(with_day.columns)
            .union(with_day)
        )
        batch_window = Window.partitionBy(*_RECOMMENDATION_KEY).orderBy("batch_no")
        with_previous = history.withColumns(
            {
                "before": lag("pick").over(batch_window),
                "day_before": lag("day").over(batch_window),
            }
        )
        # A later batch for the same day overwrites the rows stored by the earlier one.
        changes = with_previous.filter(
            _film_changed() | (col("day") == col("day_before"))
        ).select(with_day.columns)

        new_rows = changes.filter(col("batch_no") >= len(applied)).unionByName(
            new_actions, allowMissingColumns=True
        )
        with Folder.scratch(self._spark) as scratch:
            new_rows = write_table(new_rows, f"{scratch.path}/batches", "batch_no")
            self._rows.commit_all(
                {
                    label: new_rows.filter(col("batch_no") == batch_no)
                    for label, batch_no in batch_numbers.items()
                }
            )


def _film_changed() -> Column:
    return ~col("pick.film_id").eqNullSafe(col("before.film_id"))


def _build_rating_snapshots(actions: DataFrame, active_viewers: DataFrame) -> DataFrame:
    """Return a viewer's ratings as of each of their ``batches``, with ``viewer_id`` as a viewer-batch composite key."""
    version = struct(*ratings.RATING_VERSION, "rating", "batch_no")
    versions = actions.groupBy(*ratings.RATING_KEY).agg(
        collect_list(version).alias("versions")
    )
    versions_by_batch = lookup(
        versions, active_viewers, "viewer_id", "inner"
    ).withColumn("batch_no", explode("batches"))
    as_of_rating = array_max(
        F.filter("versions", lambda action: action["batch_no"] <= col("batch_no"))
    )["rating"]
    snapshots = versions_by_batch.select(
        struct("viewer_id", "batch_no").alias("viewer_id"),
        "film_id",
        as_of_rating.alias("rating"),
    )
    return ratings.drop_withdrawals(snapshots)


def _recommend_per_batch(
    rated: DataFrame,
    active_viewers: DataFrame,
    films: DataFrame,
    genres: DataFrame,
    k: int,
) -> DataFrame:
    """Return ``(viewer_id, batch_no, place, pick)`` for all ``k`` ranks, with a null ``pick`` for unfilled ranks."""
    recommendation = struct("film_id", "score").alias("pick")
    top_films = get_top_k_films(rated, films, genres, k).select(
        "viewer_id.*", "place", recommendation
    )
    viewer_batches = active_viewers.select(
        "viewer_id", explode("batches").alias("batch_no")
    )
    all_ranks = viewer_batches.withColumn(
        "place", explode(sequence(lit(1), lit(k).cast("long")))
    )
    return all_ranks.join(top_films, all_ranks.columns, "left")
