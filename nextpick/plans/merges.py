"""Jobs that incrementally merge daily or weekly exports into stored tables.

Each job applies only the batches not yet committed to its tables, so rerunning it with the same ``output_dir``
resumes after an interruption and picks up new exports.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    date_sub,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    weekday,
    when,
)

from nextpick.functions.articles import empty_to_null
from nextpick.functions.hashing import rows_digest
from nextpick.operators import clickstream, ratings
from nextpick.operators.examples import EXAMPLE_FIELDS, LABEL, TEXT_FIELDS, hash_split
from nextpick.operators.joins import build_key_bitmap, lookup, filter_by_key_bitmap
from nextpick.operators.successors import relink
from nextpick.runtime import (
    checkpoint,
    run_concurrently,
    iter_concurrent_results,
    resolve_output_dir,
)
from nextpick.sources import schemas
from nextpick.sources.batch_tables import (
    BUCKET_COLUMN,
    NUM_BUCKETS,
    BatchTable,
    DerivedTable,
    build_bucket_filter,
    key_bucket,
    to_changelog,
)
from nextpick.sources.folders import Folder
from nextpick.sources.tables import read_sessions, read_table, write_table_unsorted

MAX_DIRECT_SCANS = 6
# A batch may be written by only a few tasks. Small row groups let all cores read their output in parallel.
SCRATCH_ROW_GROUP_BYTES = 4 << 20

# Sessions with the same values in these columns are duplicates.
EXPORT_KEY = ("visit_id", "exported_at")

_VERSION_COLUMNS = (*EXPORT_KEY, "visitor_id")
_ATTRIBUTE_COLUMNS = ("category", "title", "author", "months_since_epoch")


@contextmanager
def new_batches(
    rows: DataFrame, period: Column, identity: Sequence[str], applied: set[str]
) -> Iterator[dict[str, DataFrame]]:
    """Yield a dict of the unapplied batches, one per date ``period``, keyed by label and ordered oldest first.

    Each label includes an order-independent digest of the ``identity`` columns, so a period is reprocessed
    whenever its rows differ from those already applied, while an identical replay is skipped.
    A large backlog is first staged in a table partitioned by period, to avoid scanning the source once per batch.
    """
    with_period = rows.withColumn("period", period)
    digests = with_period.groupBy("period").agg(rows_digest(*identity))
    periods_by_label = {
        f"{day}-{digest}": day for day, digest in sorted(digests.collect())
    }
    pending = {
        label: day for label, day in periods_by_label.items() if label not in applied
    }
    source = with_period.filter(col("period").isin(list(pending.values())))
    with Folder.scratch(rows.sparkSession) as scratch:
        if len(pending) > MAX_DIRECT_SCANS:
            source = write_table_unsorted(source, f"{scratch.path}/backlog", "period")
        yield {
            label: source.filter(col("period") == day).drop("period")
            for label, day in pending.items()
        }


def open_visit_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Open the visits table, including nested hits, that :func:`merge_session_exports` maintains in ``output_dir``."""
    schema_template = spark.createDataFrame([], schemas.TABLE_SCHEMAS["web_sessions"])
    return BatchTable(
        f"{output_dir}/visits", schema_template, clickstream.latest_exports
    )


def merge_session_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily session exports, keeping each visit's latest version, and return a summary row per visit."""
    sessions = read_table(spark, data_dir, "web_sessions")
    visits = open_visit_table(spark, resolve_output_dir(spark, output_dir))
    with new_batches(
        sessions, col("exported_at").cast("date"), EXPORT_KEY, visits.labels()
    ) as daily_batches:
        visits.upsert_all(daily_batches)

    pages = F.filter("hits.hit_type", lambda hit_type: hit_type == clickstream.PAGE)
    hit_count, page_hit_count = (
        coalesce(array_size(hits), lit(0)).cast("long")
        for hits in ("hits.hit_type", pages)
    )
    return visits.read(
        lambda rows: rows.select(
            "visit_id",
            col("full_visitor_id").alias("visitor_id"),
            "visit_start",
            "exported_at",
            hit_count.alias("hit_count"),
            page_hit_count.alias("page_hits"),
        )
    )


def merge_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily rating log into a table of current ratings, handling updates, withdrawals and late arrivals."""
    rating_log = read_table(spark, data_dir, "film_ratings")
    films = read_table(spark, data_dir, "films")
    actions = ratings.filter_valid_actions(rating_log, films, "received_at")
    path = f"{resolve_output_dir(spark, output_dir)}/ratings"
    table = BatchTable(path, actions.drop("received_at"), ratings.latest_actions)
    with new_batches(
        actions, col("received_at").cast("date"), actions.columns, table.labels()
    ) as daily_batches:
        table.upsert_all(daily_batches)
    return ratings.drop_withdrawals(table.read())


def refresh_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the example table in weekly batches, updating its labels for new, late and corrected exports."""
    sessions = read_sessions(spark, data_dir)
    table = ExampleTable(
        f"{resolve_output_dir(spark, output_dir)}/example_table", sessions
    )
    export_date = col("exported_at").cast("date")
    with new_batches(
        sessions,
        date_sub(export_date, weekday(export_date)),
        EXPORT_KEY,
        table.labels(),
    ) as weekly_batches:
        table.apply_all(weekly_batches)
    return table.examples()


class ExampleTable:
    """Table of examples built from each visit's latest export, for sessions with the schema of ``schema_template``.

    It stores the keys and label of every article read, bucketed by visitor. The label is null for a visitor's last
    read. Article attributes are stored in a separate table so that relabelling never shuffles or rewrites them. Each
    visit also has a version row, with a null ``content_id``, that records its export. Version rows are bucketed
    separately, by visit, but share the reads table so that a batch updates versions and labels in a single commit.
    """

    def __init__(self, path: str, schema_template: DataFrame):
        self._spark, reads = schema_template.sparkSession, self._reads(schema_template)
        articles = reads.select("article", *_ATTRIBUTE_COLUMNS)
        self._articles = BatchTable(
            f"{path}/articles", articles, lambda rows: rows.distinct()
        )
        partition_exprs = {
            BUCKET_COLUMN: when(_is_version_row(), _visit_bucket()).otherwise(
                key_bucket("visitor_id")
            )
        }
        self._rows = DerivedTable(
            f"{path}/reads",
            reads.drop(*_ATTRIBUTE_COLUMNS).withColumn(LABEL, col("content_id")),
            partition_exprs,
        )

    def labels(self) -> set[str]:
        """Return the labels of the batches that have been applied."""
        return self._rows.labels()

    def apply(self, label: str, sessions: DataFrame) -> None:
        """Relabel the reads of the visitors affected by the batch, and write only the changed rows."""
        self.apply_all({label: sessions})

    def apply_all(self, batches: Mapping[str, DataFrame]) -> None:
        """Apply the batches in order, flattening upcoming batches while the current one is relabelled and committed."""
        with Folder.scratch(self._spark) as scratch:
            staging_tasks = (
                partial(self._flattened, rows, f"{scratch.path}/{index}")
                for index, rows in enumerate(batches.values())
            )
            with closing(
                iter_concurrent_results(self._spark, *staging_tasks)
            ) as flattened_batches:
                for label, rows in zip(batches, flattened_batches):
                    # A failure between the two commits only leaves unreferenced articles, which are harmless.
                    changes, _ = run_concurrently(
                        self._spark,
                        partial(self._changes, rows.drop(*_ATTRIBUTE_COLUMNS)),
                        partial(
                            self._articles.upsert,
                            label,
                            rows.filter(~_is_version_row()).select(
                                "article", *_ATTRIBUTE_COLUMNS
                            ),
                        ),
                    )
                    self._rows.change(label, changes)

    def examples(self) -> DataFrame:
        """Return the seven example fields and ``set_name``, with empty strings converted to null."""
        labelled = self._rows.read(lambda rows: rows.filter(col(LABEL).isNotNull()))
        examples = hash_split(lookup(labelled, self._articles.read(), "article"))
        text_columns = {name: empty_to_null(name) for name in TEXT_FIELDS}
        return examples.withColumns(text_columns).select(*EXAMPLE_FIELDS, "set_name")

    def _flattened(self, sessions: DataFrame, path: str) -> DataFrame:
        """Stage the reads and version row of each visit's latest export, so later scans can read only key columns."""
        exports = sessions.withColumnRenamed("full_visitor_id", "visitor_id").select(
            *_VERSION_COLUMNS
        )
        reads = self._reads(clickstream.latest_exports(sessions))
        versions = clickstream.latest_exports(exports)
        rows = reads.unionByName(versions, allowMissingColumns=True)
        rows.write.option("parquet.block.size", SCRATCH_ROW_GROUP_BYTES).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def _changes(self, batch: DataFrame) -> DataFrame:
        """Compute the changelog of inserts (+1) and deletes (-1) for a flattened batch."""
        incoming_versions = batch.filter(_is_version_row())
        visit_bitmap = build_key_bitmap(incoming_versions, ["visit_id"])
        bucket_filter = build_bucket_filter(incoming_versions, _visit_bucket())
        stored_versions = self._rows.read(
            lambda rows: filter_by_key_bitmap(rows, visit_bitmap, ["visit_id"]),
            bucket_filter,
        ).select(*_VERSION_COLUMNS)
        matched_versions = checkpoint(
            stored_versions.join(
                incoming_versions.select(*EXPORT_KEY).toDF("visit_id", "offered_at"),
                "visit_id",
            )
        )
        is_newer = col("offered_at") > col("exported_at")
        old_versions = matched_versions.filter(is_newer).select(*_VERSION_COLUMNS)
        new_rows = lookup(
            batch,
            matched_versions.filter(~is_newer).select("visit_id"),
            "visit_id",
            "anti",
        )
        version_changes = to_changelog(
            new_rows.filter(_is_version_row()).select(*_VERSION_COLUMNS), 1
        ).union(to_changelog(old_versions, -1))

        visitor_bitmap, bucket_filter = run_concurrently(
            self._spark,
            lambda: checkpoint(build_key_bitmap(version_changes, ["visitor_id"])),
            lambda: build_bucket_filter(version_changes, key_bucket("visitor_id")),
        )
        join_old_versions = partial(
            lookup, table=old_versions.select("visit_id"), on="visit_id"
        )
        deleted_reads = self._rows.read(
            lambda rows: join_old_versions(rows, how="semi"), bucket_filter
        )
        # Visitors that are bitmap false positives are also relabelled, which leaves their rows unchanged.
        retained_reads = self._rows.read(
            lambda rows: join_old_versions(
                filter_by_key_bitmap(rows, visitor_bitmap, ["visitor_id"]), how="anti"
            ),
            bucket_filter,
        )
        read_changes = relink(
            retained_reads,
            new_rows.filter(~_is_version_row()),
            "visitor_id",
            clickstream.READ_ORDER,
            ["content_id"],
        )
        return read_changes.unionByName(to_changelog(deleted_reads, -1)).unionByName(
            version_changes, allowMissingColumns=True
        )

    @staticmethod
    def _reads(sessions: DataFrame) -> DataFrame:
        reads = clickstream.build_read_history(clickstream.flatten_hits(sessions))
        return reads.withColumn(
            "article", unhex(md5(to_json(struct(*_ATTRIBUTE_COLUMNS))))
        )


def _is_version_row() -> Column:
    return col("content_id").isNull()


def _visit_bucket() -> Column:
    return NUM_BUCKETS + key_bucket("visit_id")
