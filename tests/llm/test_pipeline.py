"""Test that each corpus pipeline stage processes the output of the previous stage."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.helpers import make_arrow_table, to_multiset
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    make_documents,
    junk,
    prose,
    with_clashing_columns,
    words_of,
)
from tests.llm.test_packing import assert_round_trip

INPUT_SCHEMA = f"{DOCUMENTS_SCHEMA}, n_chars long, removed_words string, rest string, copies string, row string"


def run_pipeline(spark, data_dir, rows, labels):
    """Run the pipeline and return the packed pieces and the rows written by each earlier stage."""
    table = make_arrow_table(
        [(*row, row[1] and len(row[1]) or 0, *"abcd") for row in rows], INPUT_SCHEMA
    )
    pq.write_table(table, data_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table(labels, "doc_id long, quality int"),
        data_dir / "labels.parquet",
    )
    pieces = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out").collect()
    stage_outputs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_outputs
    )
    return pieces, [df.collect() for df in stage_outputs]


def test_removes_spam_and_duplicates_and_keeps_valid_rows(spark, tmp_path):
    rng = random.Random(1)
    clean = [
        (doc_id, prose(rng, 200), "en", "abc"[doc_id % 3]) for doc_id in range(100, 190)
    ]
    spam = [(doc_id, junk(rng, 100), "en", "a") for doc_id in range(200, 260)]
    passage = " ".join(words_of(clean[2][1])[20:80])
    unique_text = prose(rng, 150)
    duplicates = [
        (300, clean[0][1], "en", "a"),
        (301, f"{clean[1][1]} extra", "en", "b"),
    ]
    rows = [
        *clean,
        *spam,
        *duplicates,
        (302, f"{unique_text}\n{passage}", "en", "c"),
        (303, passage, "en", "c"),
        *make_edge_case_rows(),
    ]
    labels = [(row[0], int(row in clean)) for row in clean[:60] + spam[:40]]
    pieces, (filtered, deduped, passage_deduped, mixed) = run_pipeline(
        spark, tmp_path, rows, labels
    )

    def count_dropped_ids(before, after):
        return Counter(row[0] for row in before) - Counter(row[0] for row in after)

    # Document 11 is a single repeated letter, so it resembles none of the high-quality texts.
    assert count_dropped_ids(rows, filtered) == Counter(
        [1, 2, 3, 11, None, *range(200, 260)]
    )
    assert count_dropped_ids(filtered, deduped) == Counter([300, 301, 5, 7, None, 8])
    assert count_dropped_ids(deduped, passage_deduped) == Counter([303])
    changed = {row.doc_id: row for row in set(passage_deduped) - set(deduped)}
    assert changed.keys() == {302, 10} and changed[302][1:] == (
        unique_text,
        "en",
        "c",
        len(unique_text),
        *"abcd",
    )
    assert set(mixed) <= set(passage_deduped) and max(Counter(mixed).values()) == 3
    assert_round_trip(pieces, mixed, 1024)


def test_each_stage_handles_unfiltered_edge_case_rows(spark, tmp_path):
    pq.write_table(
        make_arrow_table([(None, 0), (4, None)], "doc_id long, quality int"),
        tmp_path / "labels.parquet",
    )
    rows = make_edge_case_rows()
    docs = with_clashing_columns(make_documents(spark, rows))
    *results, pieces = (
        stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    assert all(result.dtypes == docs.dtypes for result in results)
    filtered, deduped, passage_deduped, mixed = (
        to_multiset(result.select(docs.columns[:4])) for result in results
    )

    assert filtered == to_multiset([row for row in rows if words_of(row[1])])
    assert deduped == to_multiset(rows) - to_multiset(
        [rows[4], rows[6], rows[7], rows[10]]
    )
    trimmed_row = (10, rows[14][1].removesuffix(f"\n{rows[5][1]}"), *rows[14][2:])
    assert passage_deduped == to_multiset([*rows, trimmed_row]) - to_multiset(
        [rows[6], rows[7], rows[14]]
    )
    assert mixed and mixed <= to_multiset(rows * 3)
    assert_round_trip(pieces.collect(), rows, 1024)


def test_each_stage_handles_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []) == ([], [[]] * 4)
