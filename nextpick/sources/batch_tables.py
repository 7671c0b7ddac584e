"""Incrementally updated Parquet tables for clusters without a transactional table format.

Each batch is written to a new directory under ``data`` and committed by creating an empty marker file under
``commits``. Storage is append-only, so an interrupted write always leaves the last commit readable, and write cost
scales with batch size rather than table size. Readers merge the latest snapshot with subsequent commits.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from nextpick.runtime import iter_concurrent_results, log
from nextpick.sources.folders import Folder

Transform = Callable[[DataFrame], DataFrame]
PartitionSpec = dict[str, Column]

SNAPSHOT = "snapshot"
MIN_COMMITS_PER_SNAPSHOT = 16

# Bucketing for tables read by key: the layout column, the bucket count and the maximum number of ranges per filter.
BUCKET_COLUMN = "key_bucket"
NUM_BUCKETS = 1 << 16
MAX_BUCKET_RANGES = 32
ROWS_PER_PAGE = 2_000
# Smaller gaps skip too few rows to justify an extra range in the filter.
MIN_BUCKET_GAP = 64


def key_bucket(key: str) -> Column:
    """Return the hash bucket of ``key``, for use as ``BUCKET_COLUMN``."""
    return pmod(xxhash64(key), NUM_BUCKETS).cast("int")


def build_bucket_filter(df: DataFrame, bucket_expr: Column) -> Column:
    """Build a ``BUCKET_COLUMN`` range filter that covers every bucket in ``df`` and skips the widest gaps."""
    buckets = np.sort(np.asarray(df.select(bucket_expr).distinct().toArrow()[0]))
    gap_widths = np.diff(buckets)
    gap_indices = np.sort(
        np.argsort(-gap_widths)[
            : min(MAX_BUCKET_RANGES - 1, np.count_nonzero(gap_widths > MIN_BUCKET_GAP))
        ]
    )
    bucket_groups = (
        group for group in np.split(buckets, gap_indices + 1) if len(group)
    )
    return reduce(
        or_,
        (
            col(BUCKET_COLUMN).between(int(group[0]), int(group[-1]))
            for group in bucket_groups
        ),
        lit(False),
    )


class Commit(NamedTuple):
    """Commit metadata parsed from a marker file name."""

    number: str
    folder: str
    label: str


class CommitLog:
    """Tracks the data directories that make up the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.data = Folder(spark, f"{path}/data")
        self._markers = Folder(spark, f"{path}/commits")

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [Commit(*name.split(".", 2)) for name in self._markers.names()]

    def live(self) -> list[Commit]:
        """Return the latest snapshot and subsequent commits, or all commits if there is no snapshot."""
        commits = self.commits()
        return commits[
            max(
                (i for i, commit in enumerate(commits) if commit.label == SNAPSHOT),
                default=0,
            ) :
        ]

    def commit(self, folder: str, label: str) -> None:
        """Commit a fully written data directory to the table."""
        number = max((int(commit.number) + 1 for commit in self.commits()), default=0)
        (self._markers / f"{number:010d}.{folder}.{label}").write_note()
        log.info("Committed %s in %s", label, self._markers.path)

    def superseded(self) -> list[str]:
        """List data directories that new readers no longer need. A retention job may delete them while no writer runs."""
        live_folders = {commit.folder for commit in self.live()}
        return [
            f"{self.data.path}/{name}"
            for name in self.data.names()
            if name not in live_folders
        ]


class BatchTable:
    """A merge-on-read table with the schema of ``template_df``. Without ``merge``, batches are simply appended.

    ``merge`` must preserve the columns and be associative, so its result does not depend on how earlier merges
    were grouped. Keeping the latest row per key is one example.

    ``layout`` defines additional derived columns by which the files are sorted. Filtering on them lets readers
    skip non-matching Parquet pages.
    """

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        merge: Transform | None = None,
        layout: PartitionSpec | None = None,
    ):
        self._spark = template_df.sparkSession
        self._columns = template_df.columns
        self._merge = merge
        self._layout = layout or {}
        self._schema = template_df.withColumns(self._layout).schema
        self._log = CommitLog(self._spark, path)

    def read(
        self, prefilter: Transform | None = None, within: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``within``, a predicate on the layout columns.

        ``within`` and ``prefilter`` apply before the merge, so they must keep or drop all rows of a key together.
        """
        live_commits = self._log.live()
        df = (
            prefilter(self._rows(live_commits, within))
            if prefilter
            else self._rows(live_commits, within)
        )
        return self._merged(df) if len(live_commits) > 1 else df

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema, for deriving the schemas of other tables."""
        return self._rows([])

    def read_batch(self, label: str) -> DataFrame:
        """Read the rows committed under ``label``."""
        return self._rows(
            [commit for commit in self._log.commits() if commit.label == label]
        )

    def labels(self) -> set[str]:
        """Return the labels of all committed batches."""
        return {commit.label for commit in self._log.commits()} - {SNAPSHOT}

    def upsert(self, label: str, df: DataFrame) -> None:
        """Merge one batch into the table, unless ``label`` has already been committed."""
        self.upsert_all({label: df})

    def upsert_all(self, batches: Mapping[str, DataFrame]) -> None:
        """Upsert the batches, writing their files concurrently and committing them in order."""
        self.commit_all({label: self._merged(df) for label, df in batches.items()})

    def commit_all(self, batches: Mapping[str, DataFrame]) -> None:
        """Commit batches like :meth:`upsert_all`, but without merging the rows within each batch."""
        committed_labels = self.labels()
        writes = {
            label: partial(self._write, df)
            for label, df in batches.items()
            if label not in committed_labels
        }
        for label, folder in zip(
            writes, iter_concurrent_results(self._spark, *writes.values())
        ):
            self._log.commit(folder, label)
        if self._snapshot_is_due():
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a snapshot that needs no merge on read."""
        self._log.commit(self._write(self.read()), SNAPSHOT)

    def _snapshot_is_due(self) -> bool:
        """Check whether to compact. Waiting until the deltas reach the snapshot's size limits write amplification."""
        live_commits = self._log.live()
        if not self._merge or len(live_commits) < MIN_COMMITS_PER_SNAPSHOT:
            return False
        base_size, *delta_sizes = (
            (self._log.data / commit.folder).size() for commit in live_commits
        )
        return sum(delta_sizes) >= base_size

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df) if self._merge else df

    def _rows(self, commits: list[Commit], within: Column | None = None) -> DataFrame:
        paths = (f"{self._log.data.path}/{commit.folder}" for commit in commits)
        df = self._spark.read.schema(self._schema).parquet(*paths)
        return (df if within is None else df.filter(within)).select(self._columns)

    def _write(self, df: DataFrame) -> str:
        folder = uuid.uuid4().hex
        writer = df.select(self._columns).write
        if self._layout:
            sorted_df = (
                df.select(self._columns)
                .withColumns(self._layout)
                .sortWithinPartitions(*self._layout)
            )
            writer = sorted_df.write.option(
                "parquet.page.row.count.limit", ROWS_PER_PAGE
            )
        writer.parquet(f"{self._log.data.path}/{folder}")
        return folder


class DerivedTable:
    """A derived table that is recomputed incrementally as its inputs change.

    Each batch stores only a changelog: the inserted and deleted rows, with the signed count change in ``copies``.
    """

    def __init__(
        self, path: str, template_df: DataFrame, layout: PartitionSpec | None = None
    ):
        self._columns = template_df.columns
        self._changes = BatchTable(
            path, to_changelog(template_df, 1), self._balance, layout
        )

    def read(
        self, prefilter: Transform | None = None, within: Column | None = None
    ) -> DataFrame:
        """Read the current rows. ``prefilter`` and ``within`` may be arbitrary filters and apply before the shuffle."""
        copy_index = explode(sequence(lit(1), "copies"))
        return (
            self._changes.read(prefilter, within)
            .withColumn("copies", copy_index)
            .select(self._columns)
        )

    def labels(self) -> set[str]:
        """Return the labels of all committed batches."""
        return self._changes.labels()

    def replace(self, label: str, old: DataFrame, new: DataFrame) -> None:
        """Replace ``old``, which must be freshly read from this table, with ``new``. Idempotent per label."""
        self._changes.upsert(
            label, to_changelog(old, -1).unionByName(to_changelog(new, 1))
        )

    def change(self, label: str, changes: DataFrame) -> None:
        """Insert and delete rows according to their signed ``copies`` count. Idempotent per label."""
        self._changes.commit_all(
            {label: changes.withColumn("copies", col("copies").cast("long"))}
        )

    def _balance(self, changes: DataFrame) -> DataFrame:
        return (
            changes.groupBy(self._columns)
            .agg(F.sum("copies").alias("copies"))
            .filter(col("copies") != 0)
        )


def to_changelog(df: DataFrame, copies: int) -> DataFrame:
    """Convert ``df`` to a :class:`DerivedTable` changelog. ``copies`` is 1 for inserts and -1 for deletes."""
    return df.withColumn("copies", lit(copies).cast("long"))
