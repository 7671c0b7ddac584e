"""Incrementally updated tables match a full rebuild, even after failures and restarts."""

from __future__ import annotations

import itertools
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from nextpick.operators import clickstream, joins
from nextpick.operators.ordering import latest, deduplicate_wide_rows
from nextpick.plans import film_history, films_sql, merges, merges_sql
from nextpick.sources import batch_tables
from nextpick.sources.batch_tables import BatchTable, CommitLog, DerivedTable
from nextpick.sources.folders import Folder
from nextpick.sources.tables import OPEN_FILES_SETTING, read_table, write_table_unsorted
from nextpick.streaming import jobs as streams
from nextpick.streaming import jobs_sql as streams_sql
from tests.awkward_tables import tables
from tests.helpers import (
    START_TIME,
    assert_matches_sql,
    to_multiset,
    make_df,
    make_hit,
    make_session,
    measure_shuffle_bytes,
    append_input_file,
)

LOG_TABLES = ("web_sessions", "film_ratings")
VERSIONED_SCHEMA = "key long, version long"


def inject_commit_failure(monkeypatch, fail_on_call: int) -> None:
    """Make the nth subsequent commit fail after its data files have been written."""
    original_commit = CommitLog.commit
    call_counter = itertools.count(1)

    def failing_commit(*args):
        if next(call_counter) == fail_on_call:
            raise InterruptedError
        original_commit(*args)

    monkeypatch.setattr(CommitLog, "commit", failing_commit)


def write_input_batch(data_dir, batch_index: int) -> None:
    """Append a third of each log table as a new file. Batch 0 also writes all other tables in full."""
    for name, rows in tables().items():
        if name in LOG_TABLES or batch_index == 0:
            append_input_file(
                data_dir, name, rows[batch_index::3] if name in LOG_TABLES else rows
            )


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(
        str(tmp_path),
        make_df(spark, [], VERSIONED_SCHEMA),
        lambda rows: latest(rows, ["key"], ["version"]),
    )


def test_upsert_keeps_latest_version_and_is_idempotent_per_label(spark, table):
    assert table.read().count() == 0
    table.upsert(
        "a", make_df(spark, [(1, 1), (1, 5), (1, 5), (2, 1)], VERSIONED_SCHEMA)
    )
    assert to_multiset(table.read()) == to_multiset([(1, 5), (2, 1)])
    table.upsert("b.1", make_df(spark, [(1, 4), (2, 2), (3, 1)], VERSIONED_SCHEMA))
    table.upsert("b.1", make_df(spark, [(9, 9)], VERSIONED_SCHEMA))
    assert to_multiset(table.read()) == to_multiset([(1, 5), (2, 2), (3, 1)])
    assert table.labels() == {"a", "b.1"}


def test_table_stays_readable_after_failed_commit(spark, table, monkeypatch):
    batches = {
        label: make_df(spark, [(1, version), (version, 0)], VERSIONED_SCHEMA)
        for version, label in enumerate("abc", 2)
    }
    inject_commit_failure(monkeypatch, 2)
    with pytest.raises(InterruptedError):
        table.upsert_all(batches)
    assert to_multiset(table.read()) == to_multiset([(1, 2), (2, 0)])
    table.upsert_all(batches)
    assert to_multiset(table.read()) == to_multiset([(1, 4), (2, 0), (3, 0), (4, 0)])


def test_snapshots_supersede_batches_and_preserve_labels(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "MIN_COMMITS_PER_SNAPSHOT", 3)
    for version in range(4):
        table.upsert(
            str(version), make_df(spark, [(1, version), (2, 0)], VERSIONED_SCHEMA)
        )
    assert to_multiset(table.read()) == to_multiset([(1, 3), (2, 0)])
    assert table.labels() == set("0123")
    superseded = CommitLog(spark, str(tmp_path)).superseded()
    assert len(superseded) == 3
    assert not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )


def test_scratch_folder_cleanup_leaves_siblings_intact(spark):
    with Folder.scratch(spark) as sibling:
        with Folder.scratch(spark) as scratch:
            (scratch / "deep/note").write_note("täxt")
            assert (scratch / "deep/note").read_note() == "täxt"
        assert sibling.exists() and not scratch.exists()


def test_derived_table_preserves_duplicate_rows(spark, tmp_path):
    derived = DerivedTable(str(tmp_path), make_df(spark, [], VERSIONED_SCHEMA))
    derived.replace(
        "a",
        derived.read(),
        make_df(spark, [(1, 1), (1, 1), (1, 1), (1, None), (2, 1)], VERSIONED_SCHEMA),
    )
    old_df = derived.read(lambda rows: rows.filter("key = 1"))
    derived.replace(
        "b", old_df, make_df(spark, [(1, 1), (1, 1), (1, 2)], VERSIONED_SCHEMA)
    )
    assert to_multiset(derived.read()) == to_multiset([(1, 1), (1, 1), (1, 2), (2, 1)])


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (merges.merge_session_exports, merges_sql.CURRENT_VISITS),
        (merges.merge_ratings, merges_sql.CURRENT_RATINGS),
        (merges.refresh_examples, merges_sql.CURRENT_EXAMPLES),
    ],
    ids=["visits", "ratings", "examples"],
)
def test_merges_resume_after_failure_and_ingest_late_rows(
    spark, tmp_path, monkeypatch, job, sql
):
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_input_batch(data_dir, 0)
    inject_commit_failure(monkeypatch, 3)
    with pytest.raises(InterruptedError):
        job(spark, str(data_dir), output_dir)

    write_input_batch(data_dir, 1)
    write_input_batch(data_dir, 2)
    job(spark, str(data_dir), output_dir)
    inject_commit_failure(monkeypatch, 1)
    assert_matches_sql(job(spark, str(data_dir), output_dir), sql, data_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.stream_vocabularies, streams_sql.VOCABULARY_REGISTER),
        (streams.stream_next_article_pairs, streams_sql.CLOCK_ORDER_PAIRS),
        (streams.stream_hourly_article_views, streams_sql.HOURLY_VIEWS),
        (streams.stream_recommend_next, streams_sql.VIEW_RECOMMENDATIONS),
        (streams.stream_viewer_profiles, streams_sql.GENRE_PROFILES),
    ],
    ids=["vocabularies", "pairs", "hourly views", "recommendations", "profiles"],
)
def test_streams_process_rows_exactly_once_after_restart(
    spark, tmp_path, monkeypatch, job, sql
):
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_input_batch(data_dir, 0)
    write_input_batch(data_dir, 1)
    original_commit = CommitLog.commit
    failed_labels = []

    def fail_after_commit(commit_log, folder, label):
        """Fail once after the second batch is committed but before it is checkpointed, forcing a replay."""
        original_commit(commit_log, folder, label)
        if label == "batch-1" and not failed_labels:
            failed_labels.append(label)
            raise InterruptedError

    monkeypatch.setattr(CommitLog, "commit", fail_after_commit)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job(spark, str(data_dir), output_dir, files_per_batch=1)

    write_input_batch(data_dir, 2)
    assert_matches_sql(
        job(spark, str(data_dir), output_dir, files_per_batch=1), sql, data_dir
    )


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (merges.merge_session_exports, "visit_id", [1, 2, 3, 4]),
        (merges.merge_ratings, "viewer_id", [2, 3]),
        (merges.refresh_examples, "next_content_id", ["a2", "a3", "a4"]),
    ],
    ids=["visits", "ratings", "examples"],
)
def test_merges_reprocess_changed_period_with_same_row_count(
    spark, tmp_path, monkeypatch, job, column, expected
):
    # Action 3 retracts the rating from action 1.
    actions = {1: (1, 7, 5.0), 2: (2, 7, 6.0), 3: (1, 7, 0.0), 4: (3, 7, 8.0)}

    def run_with_records(*record_ids):
        data_dir = tmp_path / "-".join(map(str, record_ids))
        append_input_file(data_dir, "films", [(7, 0, "Film", None, None)])
        append_input_file(
            data_dir,
            "film_ratings",
            [(n, *actions[n], START_TIME, START_TIME) for n in record_ids],
        )
        append_input_file(
            data_dir,
            "web_sessions",
            [make_session(n, "v", [make_hit(1, n, f"a{n}")]) for n in record_ids],
        )
        return sorted(
            row[column]
            for row in job(spark, str(data_dir), f"{tmp_path}/out").collect()
        )

    run_with_records(1, 2)
    assert run_with_records(3, 4) == expected
    inject_commit_failure(monkeypatch, 1)
    assert run_with_records(4, 3) == expected


@pytest.mark.parametrize("words", [1, joins.MARK_WORDS])
def test_deduplicate_wide_rows_keeps_latest_despite_hash_collisions(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "MARK_WORDS", words)
    rows = (
        [(key, 1) for key in [None, *range(-100, 100)]]
        + [(key, key % 3) for key in range(20)] * 2
        + [(None, 2)]
    )
    expected = dict(sorted(rows, key=lambda row: row[1]))
    assert to_multiset(
        deduplicate_wide_rows(
            make_df(spark, rows, VERSIONED_SCHEMA), ["key"], ["version"]
        )
    ) == to_multiset(list(expected.items()))


def write_wide_visits(data_dir) -> int:
    """Write visits with one large event each, including a few re-exports. Return the total event payload in bytes."""
    hits = [
        make_hit(1, 5, "a"),
        make_hit(2, 9, "b"),
        make_hit(3, 12, kind="EVENT", title="x" * 10_000),
    ]
    exports = [(visit_id, 0) for visit_id in range(300)] + [(7, 0), (8, 1), (9, 8)]
    append_input_file(
        data_dir,
        "web_sessions",
        [
            make_session(visit_id, str(visit_id // 2), hits, day)
            for visit_id, day in exports
        ],
    )
    return 10_000 * len(exports)


def test_deduplication_shuffles_full_rows_only_for_duplicate_visits(spark, tmp_path):
    payload_bytes = write_wide_visits(tmp_path)
    sessions = read_table(spark, str(tmp_path), "web_sessions")
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: clickstream.latest_exports(sessions))
        < payload_bytes / 10
    )
    merges.merge_session_exports(spark, str(tmp_path), f"{tmp_path}/out")
    stored_df = merges.open_visit_table(spark, f"{tmp_path}/out").read()
    assert sorted(stored_df.collect()) == sorted(
        latest(sessions, ["visit_id"], ["exported_at"]).collect()
    )


def test_unsorted_write_preserves_rows_and_session_config(spark, tmp_path):
    rows = [(n % 60, n) for n in range(180)]
    original_setting = spark.conf.get(OPEN_FILES_SETTING)
    stored_df = write_table_unsorted(
        make_df(spark, rows, VERSIONED_SCHEMA).coalesce(1), f"{tmp_path}/out", "key"
    )
    assert to_multiset(stored_df.select("key", "version")) == to_multiset(rows)
    assert spark.conf.get(OPEN_FILES_SETTING) == original_setting


def test_refresh_examples_does_not_shuffle_full_visit_rows(either_spark, tmp_path):
    payload_bytes = write_wide_visits(tmp_path)
    assert (
        0
        < measure_shuffle_bytes(
            either_spark, lambda: merges.refresh_examples(either_spark, str(tmp_path))
        )
        < payload_bytes / 5
    )


def test_refresh_examples_handles_reassigned_and_stale_visits_despite_hash_collisions(
    spark, tmp_path, monkeypatch
):
    def append_and_run(visit_ids, num_visitors, day):
        hits = [make_hit(1, 5, f"a{day}"), make_hit(2, 9 + day, "b")]
        append_input_file(
            tmp_path,
            "web_sessions",
            [make_session(n, str(n % num_visitors), hits, day) for n in visit_ids],
        )
        return merges.refresh_examples(spark, str(tmp_path), f"{tmp_path}/out")

    monkeypatch.setattr(joins, "MARK_WORDS", 1)
    append_and_run(range(600), num_visitors=200, day=8)
    append_and_run(range(570, 620), num_visitors=70, day=16)
    assert_matches_sql(
        append_and_run(range(590, 640), num_visitors=90, day=0),
        merges_sql.CURRENT_EXAMPLES,
        tmp_path,
    )


def test_bucket_filter_merges_nearby_buckets_into_one_range(spark):
    condition = batch_tables.build_bucket_filter(spark.range(1000), col("id") * 2)
    assert (
        spark.range(3000).toDF(batch_tables.BUCKET_COLUMN).filter(condition).count()
        == 1999
    )


def rows_read(rows) -> int:
    """Return the number of rows the Parquet scan decodes to produce the ``rows`` DataFrame."""
    execution = rows._jdf.queryExecution()
    execution.toRdd().count()
    return (
        execution.executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (merges.refresh_examples, merges_sql.CURRENT_EXAMPLES),
        (streams.stream_next_article_pairs, streams_sql.CLOCK_ORDER_PAIRS),
        (streams.stream_viewer_profiles, streams_sql.GENRE_PROFILES),
    ],
    ids=["examples", "pairs", "profiles"],
)
def test_small_batch_scans_small_fraction_of_large_table(
    spark, tmp_path, monkeypatch, job, sql
):
    data_dir = tmp_path / "in"
    scans = []
    original_scan = BatchTable._rows

    def append_and_run(record_ids, day):
        visits = [
            make_session(
                n,
                str(n % 20_000),
                [make_hit(1, 5, "a"), make_hit(2, 9, "b")],
                day,
                24 * day,
            )
            for n in record_ids
        ]
        append_input_file(data_dir, "web_sessions", visits)
        append_input_file(
            data_dir,
            "film_ratings",
            [(n, n % 20_000, 7, 1.0 + day, START_TIME, START_TIME) for n in record_ids],
        )
        return job(spark, str(data_dir), f"{tmp_path}/out")

    def recording_scan(table, commits, within=None):
        scans.append(
            (original_scan(table, commits, within), original_scan(table, commits))
        )
        return scans[-1][0]

    monkeypatch.setattr(batch_tables, "ROWS_PER_PAGE", 100)
    append_input_file(data_dir, "films", [(7, 0, "Film", [1.0], None)])
    append_input_file(data_dir, "genres", [(0, "Genre")])
    append_and_run(range(20_000), day=0)
    monkeypatch.setattr(BatchTable, "_rows", recording_scan)
    assert_matches_sql(append_and_run([5, 20_006], day=8), sql, data_dir)
    # Ignore the last large-table scan, which reads the job's result.
    *scan_fractions, _ = [
        rows_read(pruned_df) / row_count
        for pruned_df, full_df in scans
        if (row_count := full_df.count()) >= 20_000
    ]
    assert scan_fractions and max(scan_fractions) < 0.1


def record_scans(monkeypatch) -> list:
    """Return a list that captures every subsequent ``BatchTable`` scan."""
    scans, original_scan = [], BatchTable._rows

    def recording_scan(*args):
        scans.append(original_scan(*args))
        return scans[-1]

    monkeypatch.setattr(BatchTable, "_rows", recording_scan)
    return scans


def test_few_late_views_in_large_batch_do_not_trigger_full_history_scan(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "in"
    num_visitors = 2_000
    views_per_visitor = 30

    def make_visit(visitor, day, num_hits):
        hits = [make_hit(n, 10 * n, f"a{day + n}") for n in range(num_hits)]
        return make_session(1000 * visitor + day, str(visitor), hits, 40, 24 * day)

    def append_and_run(visits):
        append_input_file(data_dir, "web_sessions", visits)
        return streams.stream_next_article_pairs(
            spark, str(data_dir), f"{tmp_path}/out"
        )

    monkeypatch.setattr(batch_tables, "ROWS_PER_PAGE", 100)
    append_and_run(
        [
            make_visit(visitor, day, views_per_visitor // 2)
            for visitor in range(num_visitors)
            for day in (1, 20)
        ]
    )
    scans = record_scans(monkeypatch)
    # Late arrivals: views before all others, a view between two visits, and a duplicate of a visitor's last visit.
    late_visits = [
        make_visit(7, -300, 2),
        make_visit(8, 10, 1),
        make_visit(9, 20, views_per_visitor // 2),
    ]
    pairs = append_and_run(
        [*(make_visit(visitor, 30, 1) for visitor in range(num_visitors)), *late_visits]
    )
    assert_matches_sql(pairs, streams_sql.CLOCK_ORDER_PAIRS, data_dir)
    *rows_per_scan, _ = map(rows_read, scans)
    assert num_visitors <= sum(rows_per_scan) < 0.15 * num_visitors * views_per_visitor


def test_profiles_are_updated_and_deleted_without_scanning_existing_profiles(
    spark, tmp_path, monkeypatch
):
    def append_and_run(*actions):
        append_input_file(
            tmp_path,
            "film_ratings",
            [(*action, START_TIME, START_TIME) for action in actions],
        )
        return streams.stream_viewer_profiles(spark, str(tmp_path), f"{tmp_path}/out")

    append_input_file(
        tmp_path,
        "films",
        [(7, 0, "One", [1.0, 0.0], None), (8, 1, "Other", [0.0, 1.0], None)],
    )
    append_input_file(tmp_path, "genres", [(0, "First"), (1, "Second")])
    append_and_run((1, 1, 7, 4.0), (2, 2, 7, 5.0), (3, 3, 8, 6.0))
    scans = record_scans(monkeypatch)
    profiles = append_and_run((4, 1, 7, 0.0), (5, 2, 7, 0.0), (6, 2, 8, 2.0))
    assert to_multiset(profiles) == to_multiset([(2, 1, 2.0, 1.0), (3, 1, 6.0, 1.0)])
    assert sum("genres" in scan.columns for scan in scans) == 1


def test_film_history_resumes_after_failure_and_ignores_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run(data_dir):
        return film_history.film_recommendation_history(
            spark, str(data_dir), f"{tmp_path}/out"
        )

    monkeypatch.setattr(film_history, "BATCHES_PER_PASS", 9)
    inject_commit_failure(monkeypatch, 4)
    with pytest.raises(InterruptedError):
        run(awkward_dir)
    partial_history = film_history.RecommendationHistory(
        spark, f"{tmp_path}/out/film_history"
    ).read()
    assert {row.valid_from.day for row in partial_history.collect()} == {1, 2, 3}
    assert_matches_sql(run(awkward_dir), films_sql.RECOMMENDATION_HISTORY, awkward_dir)
    write_input_batch(tmp_path, 0)
    assert_matches_sql(run(tmp_path), films_sql.RECOMMENDATION_HISTORY, awkward_dir)
