"""Test building, writing and reading the model's input datasets."""

from __future__ import annotations

import csv

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit
from nextpick.operators.examples import assign_batches
from nextpick.plans import audits, examples, predictions
from nextpick.sources import schemas
from nextpick.sources.example_files import read_examples, write_examples
from nextpick.sources.tables import read_hits, read_table
from nextpick.sources.text_files import (
    add_line_ids,
    read_lines,
    read_vocabularies,
    write_vocabularies,
)
from tests.awkward_tables import TEXTS
from tests.helpers import (
    to_multiset,
    make_df,
    make_hit,
    make_session,
    append_input_file,
)


@pytest.fixture
def small_site(tmp_path) -> str:
    full_metadata = {
        "title": "Wien, Graz, Linz",
        "author_list": "Anna A, Bob B",
        "article_date": "2017.11.28",
    }
    first_session_hits = [
        make_hit(1, 0, "c1", category="News"),
        make_hit(2, 100, "c2", category="News", **full_metadata),
        make_hit(3, 150, "c9", kind="EVENT"),
        make_hit(4, 200, category="Stars"),
        make_hit(
            5, 300, "10", extra=[(10, "9")], author_list=",X", article_date="2017.5"
        ),
    ]
    sessions = [
        make_session(1, "v1", first_session_hits),
        make_session(
            2,
            "v1",
            [
                make_hit(1, 250, "c3", category="Lifestyle"),
                make_hit(2, 400, "c4", article_date="soon"),
            ],
        ),
        make_session(
            3,
            "v2",
            [
                make_hit(1, 10, "c5", article_date="2017.5.3"),
                make_hit(2, 10, "c5"),
                make_hit(3, None, "c1"),
            ],
        ),
        make_session(4, None, [make_hit(1, 50, "c6")]),
        make_session(5, "v3", []),
        make_session(6, "v3", None),
    ]
    append_input_file(tmp_path / "site", "web_sessions", sessions)
    return str(tmp_path / "site")


def read_output_lines(output_dir) -> list[str]:
    return "".join(
        path.read_text(encoding="utf-8") for path in sorted(output_dir.glob("part-*"))
    ).split("\n")[:-1]


def test_strict_date_validation_reports_malformed_date(spark, small_site):
    with pytest.raises(PySparkException, match="Malformed article date: 'soon'"):
        audits.validate_article_dates(spark, small_site, strict=True)


def test_narrower_integers_and_zoned_timestamps_are_read_losslessly(
    spark, small_site, tmp_path
):
    sessions_df = read_table(spark, small_site, "web_sessions")
    zoned_timestamp = concat(col("visit_start").cast("string"), lit("Z")).cast(
        "timestamp"
    )
    cast_df = sessions_df.withColumns(
        {"visit_id": col("visit_id").cast("int"), "visit_start": zoned_timestamp}
    )
    cast_df.write.parquet(f"{tmp_path}/web_sessions.parquet")
    assert to_multiset(read_hits(spark, tmp_path)) == to_multiset(
        read_hits(spark, f"{small_site}/")
    )


def test_examples_round_trip_through_csv(spark, tmp_path):
    rows = [
        (text, text, text, text * 2000, f"{text},{text}", -5, text)
        for text in TEXTS
        if text
    ] + [(None,) * 7]
    write_examples(
        make_df(spark, rows, schemas.EXAMPLES_SCHEMA).repartition(40, "visitor_id"),
        str(tmp_path),
    )
    assert to_multiset(read_examples(spark, f"{tmp_path}/part-*")) == to_multiset(rows)

    parsed_rows = []
    for path in tmp_path.glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            parsed_rows += csv.reader(file)
    assert to_multiset(parsed_rows) == to_multiset(
        [["" if value is None else str(value) for value in row] for row in rows]
    )


def test_vocabularies_round_trip_through_text_files(spark_without_broadcasts, tmp_path):
    texts = [text for text in TEXTS if "\n" not in text][::-1]
    bom_prefixed_ids = [f"\N{BYTE ORDER MARK}{index}" for index in range(60)]
    entries = {"authors": texts, "content_ids": bom_prefixed_ids}
    rows = [
        (name, entry, line_no)
        for name in entries
        for line_no, entry in enumerate(entries[name])
    ]
    vocabularies_df = make_df(
        spark_without_broadcasts, rows, "vocabulary string, entry string, line_no long"
    )
    write_vocabularies(vocabularies_df, str(tmp_path))
    assert len(list(tmp_path.glob("vocabulary=content_ids/part-*"))) > 1
    assert to_multiset(
        read_vocabularies(spark_without_broadcasts, str(tmp_path))
    ) == to_multiset(rows)


def test_read_vocabularies_reads_plain_files_and_raises_if_missing(spark, tmp_path):
    (tmp_path / "content_ids.txt").write_text("b\n\na\n")
    (tmp_path / "categories.txt").write_text("News")
    with pytest.raises(FileNotFoundError):
        read_vocabularies(spark, str(tmp_path))
    (tmp_path / "authors.txt").write_text("")
    expected = [
        ("content_ids", "b", 0),
        ("content_ids", "", 1),
        ("content_ids", "a", 2),
        ("categories", "News", 0),
    ]
    assert to_multiset(read_vocabularies(spark, str(tmp_path))) == to_multiset(expected)


def test_lines_are_numbered_in_order_across_splits_and_files(spark, tmp_path):
    small_split_spark = spark.newSession()
    small_split_spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    file_names = ["part-99999-a b+.txt", "part-100000-a b+.txt"]
    for index, name in enumerate(file_names):
        (tmp_path / name).write_text(
            "".join(f"{line}\n" for line in range(400 * index, 400 * index + 400))
        )
    lines_df = read_lines(small_split_spark, [f"{tmp_path}/*"])
    expected = [(str(n), file_names[n // 400], n) for n in range(800)]
    assert to_multiset(add_line_ids(lines_df)) == to_multiset(expected)
    assert to_multiset(
        add_line_ids(lines_df, only=col("line_text").endswith("99"))
    ) == to_multiset(expected[99::100])


def test_read_example_files_filters_by_pattern_and_reports_malformed_lines(
    spark, tmp_path
):
    # Synthetic lines; the last two are intentionally malformed.
    lines = [
        '007,c2,News,"Österreich sagt ""ja""", Anna A,574,c3',
        "v1,c3,,,,,c4",
        "v2,c5,a\\,b,c,568.0,",
        'a,b"',
        "",
    ]
    (tmp_path / "test_set-1.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "training_set-1.csv").write_text("a,b,c,d,e,1,f\n")
    examples_df = examples.read_example_files(
        spark, "", f"{tmp_path}/out", examples_dir=str(tmp_path), pattern="test_set*"
    )
    assert to_multiset(examples_df) == to_multiset(
        [
            (
                "test_set-1.csv",
                "007",
                "c2",
                "News",
                'Österreich sagt "ja"',
                " Anna A",
                574,
                "c3",
            ),
            ("test_set-1.csv", "v1", "c3", "Unknown", "Unknown", "Unknown", 523, "c4"),
            ("test_set-1.csv", "v2", "c5", "a\\", "b", "c", 568, "Unknown"),
        ]
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/broken_lines").select(
        "line_id", "reason"
    )
    assert to_multiset(rejected_df) == to_multiset([(3, "bad_quotes"), (4, "blank")])


def test_prediction_sample_and_ids_are_written_in_line_order(
    spark, awkward_dir, tmp_path
):
    sample_df = (
        predictions.predict_first_five(spark, awkward_dir, str(tmp_path))
        .filter("predicted")
        .orderBy("line_id")
    )
    content_ids = [row["content_id"] for row in sample_df.collect()]
    assert len(content_ids) == 5
    assert read_output_lines(tmp_path / "sample_content_ids") == content_ids
    assert [
        fields[1] for fields in csv.reader(read_output_lines(tmp_path / "sample"))
    ] == content_ids


def test_written_splits_match_reported_counts_and_have_disjoint_keys(
    spark, awkward_dir, tmp_path
):
    balance_df = audits.split_balance(spark, awkward_dir, str(tmp_path))
    splits_df = spark.read.parquet(f"{tmp_path}/split")
    assert to_multiset(splits_df.groupBy("set_name").count()) == to_multiset(
        balance_df.groupBy("set_name").sum("examples")
    )
    keys_df = splits_df.select(
        concat("visitor_id", "content_id"), "set_name"
    ).distinct()
    assert keys_df.count() == keys_df.drop("set_name").distinct().count()


def test_fingerprint_split_of_stored_examples(spark, tmp_path):
    id_pairs = [
        ("01234567890123456786", "10000001"),
        ("0123456789012345678", "610000001"),
        (None, "1"),
        ("", ""),
    ]
    append_input_file(
        tmp_path,
        "example_rows",
        [(example_id, *pair, *[None] * 5) for example_id, pair in enumerate(id_pairs)],
    )
    expected_split = (-8829016555347313654, 4, "training")
    expected = [
        (0, *expected_split),
        (1, *expected_split),
        (3, -7286425919675154353, 3, "training"),
    ]
    assert to_multiset(
        examples.split_by_fingerprint(spark, str(tmp_path))
    ) == to_multiset(expected)


def test_training_batches_are_reshuffled_each_epoch(spark, data_root):
    batch_rows = sorted(
        examples.training_batches(spark, f"{data_root}/sf0.001").collect(),
        key=lambda row: row["slot"],
    )
    ids = sorted(
        row["example_id"]
        for row in read_table(spark, f"{data_root}/sf0.001", "example_rows").collect()
    )
    expected = [(slot // len(ids), slot, slot // 512) for slot in range(2 * len(ids))]
    assert [
        (row["epoch_no"], row["slot"], row["batch_no"]) for row in batch_rows
    ] == expected

    epoch_orders = [
        [row["example_id"] for row in batch_rows if row["epoch_no"] == epoch]
        for epoch in (0, 1)
    ]
    assert sorted(epoch_orders[0]) == sorted(epoch_orders[1]) == ids
    epoch0_pairs, epoch1_pairs, source_pairs = (
        {frozenset(pair) for pair in zip(order, order[1:])}
        for order in (*epoch_orders, ids)
    )
    assert len(epoch0_pairs & (epoch1_pairs | source_pairs)) + len(
        epoch1_pairs & source_pairs
    ) < 0.05 * len(ids)


def test_batch_assignment_is_independent_of_partitioning(
    spark, spark_without_broadcasts
):
    input_dfs = spark.range(0, 300, numPartitions=1), spark_without_broadcasts.range(
        0, 300, numPartitions=7
    )
    batched_dfs = [assign_batches(df, "id", epochs=2, seed=1) for df in input_dfs]
    assert (
        to_multiset(batched_dfs[0])
        == to_multiset(batched_dfs[1])
        != to_multiset(assign_batches(spark.range(300), "id", 2, seed=2))
    )
