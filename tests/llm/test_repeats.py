"""Tests for passage and sentence deduplication against a sequential reference implementation."""

from __future__ import annotations

import random
import re

import pytest

from nextpick.llm.sentence_spans import SpanRule, remove_repeated_sentences
from nextpick.llm.sparse_suffixes import remove_repeated_passages
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents,
    generate_words,
    prose,
    with_clashing_columns,
    words_of,
)


def make_window_spans_fn(window_size):
    return lambda text: [
        (start, start + window_size)
        for start in range(len(words_of(text)) - window_size + 1)
    ]


STOP = "[.!?。！।؟]"
WIDE_STOP = "[。！।؟]"
MARK = """[.!?。！।؟"')\\]”“」»]"""


def sentence_words(text):
    """Tokenize on whitespace, after unspaced sentence endings and before each Chinese or Japanese character."""

    def pad_sentence_end(match):
        is_sentence_end = re.search(WIDE_STOP, match[0]) or (
            re.search(STOP, match[0]) and match.string[match.end() :][:1].isupper()
        )
        return match[0] + " " * bool(is_sentence_end)

    spaced_text = " ".join(
        re.sub(f"{MARK}+", pad_sentence_end, word) for word in words_of(text)
    )
    return words_of(re.sub("(?=[ぁ-ゖ一-鿿])", " ", spaced_text))


def sentence_runs(text, rule=SpanRule()):
    boundaries, line_offset = [0], 0
    for line in map(sentence_words, (text or "").split("\n")):
        for position, word in enumerate(line, start=1):
            if position == len(line) or re.search(rf"{STOP}{MARK}*\Z", word):
                boundaries.append(line_offset + position)
        line_offset += len(line)
    for i, start in enumerate(boundaries):
        for num_sentences, end in enumerate(
            boundaries[i + 1 : i + 1 + rule.enough_words], start=1
        ):
            if (
                num_sentences >= rule.sentences and end - start >= rule.min_words
            ) or end - start >= rule.enough_words:
                yield start, end
                break


def reference_remove_repeats(rows, spans_fn, tokenize=words_of):
    """Return (doc_id, remaining words, removed positions) for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = tokenize(text), set()
        for start, end in spans_fn(text):
            if (span := tuple(words[start:end])) in seen:
                removed.update(range(start, end))
            seen.add(span)
        results[doc_id, text] = (
            doc_id,
            [word for position, word in enumerate(words) if position not in removed],
            sorted(removed),
        )
    return sorted((results[row[:2]] for row in rows), key=repr)


def collect_results(result_df, tokenize=words_of):
    results = []
    for row in result_df.collect():
        removed = [
            position
            for start, end in row.removed_spans
            for position in range(start, end)
        ]
        assert row.removed_words == len(removed)
        results.append((row.doc_id, tokenize(row.text), removed))
    return sorted(results, key=repr)


def make_overlapping_texts(seed, num_docs):
    """Generate texts sharing randomly trimmed passages of varying length. About a third share the same passage."""
    rng = random.Random(seed)
    passages = [
        prose(rng, length).split(" ") for length in (90, 30, 49, 50, 51, 70, 200)
    ]
    rows = []
    for doc_id in rng.sample(range(10 * num_docs), num_docs):
        parts = [prose(rng, rng.randint(1, 40))]
        for passage in rng.sample(passages, rng.randint(0, 2)) + passages[:1] * (
            doc_id % 3 == 0
        ):
            trim_start, trim_end = (
                rng.choice((0, rng.randrange(25))) for _ in range(2)
            )
            parts += passage[trim_start : len(passage) - trim_end] + generate_words(
                rng, rng.randint(0, 2)
            )
        rows.append((doc_id, " ".join(parts)))
    return rows


@pytest.mark.parametrize("slice_rows", [1024, 3])
def test_passage_dedup_matches_reference(spark, slice_rows):
    rows = make_overlapping_texts(1, 120)
    result = remove_repeated_passages(
        make_documents(spark, rows), slice_rows=slice_rows
    )
    assert collect_results(result) == reference_remove_repeats(
        rows, make_window_spans_fn(50)
    )


def test_passage_dedup_handles_periodic_text_with_tied_minimizers(
    spark_without_broadcasts,
):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("ab", (5, 1), k=rng.randint(5, 60))))
        for doc_id in range(40)
    ]
    result = remove_repeated_passages(
        make_documents(spark_without_broadcasts, rows), 12, 3, slice_rows=20
    )
    assert collect_results(result) == reference_remove_repeats(
        rows, make_window_spans_fn(12)
    )


@pytest.mark.parametrize("slice_rows", [1024, 16])
def test_passage_dedup_handles_tandem_repeats_of_varying_period_and_length(
    spark, slice_rows
):
    # Synthetic tandem repeats: a phrase repeated consecutively, either alone or between other words.
    rng, rows = random.Random(4), []
    phrases = [
        generate_words(rng, period) for period in (1, 2, 3, 7, 19, 30, 31, 32, 55)
    ]
    for doc_id in rng.sample(range(1000), 150):
        words = []
        for phrase in rng.choices(
            [*phrases, generate_words(rng, 2)], k=rng.randint(1, 3)
        ):
            repeated_words = (phrase * 300)[
                rng.randrange(5) : rng.choice((50, 52, 55, 90, 300))
            ]
            words += generate_words(rng, rng.choice((0, 1, 40))) + repeated_words
        rows.append((doc_id, " ".join(words)))
    rows += [*rows[:20], *[(1000, "tick tock " * 20_000)] * 2]
    result = remove_repeated_passages(
        make_documents(spark, rows), slice_rows=slice_rows
    )
    assert collect_results(result) == reference_remove_repeats(
        rows, make_window_spans_fn(50)
    )


def test_sentence_dedup_matches_reference(either_spark):
    rows = make_overlapping_texts(3, 120)
    assert collect_results(
        remove_repeated_sentences(make_documents(either_spark, rows))
    ) == reference_remove_repeats(rows, sentence_runs)


def test_sentence_dedup_handles_non_latin_scripts_and_unspaced_text(spark):
    rng, rows = random.Random(6), []

    def make_sentence(terminator):
        if terminator[0] in "。！":
            return (
                "".join(rng.choices("山川日月火水木金のにはを", k=rng.randint(6, 14)))
                + terminator
            )
        return (
            " ".join(generate_words(rng, rng.randint(6, 14)))
            .capitalize()
            .replace("mi", "3.5")
            + terminator
        )

    for terminator in (".” ", ".“» ", "। ", "؟ ", "؟", ".", '?")', "。", "。」", "！ "):
        passage = [make_sentence(terminator) for _ in range(8)]
        for start in (0, 0, 3, 7):
            rows.append(
                (
                    len(rows),
                    "".join(
                        [
                            make_sentence(terminator),
                            *passage[start:],
                            make_sentence(terminator),
                        ]
                    ),
                )
            )
    actual = collect_results(
        remove_repeated_sentences(make_documents(spark, rows)), sentence_words
    )
    assert actual == reference_remove_repeats(rows, sentence_runs, sentence_words)
    assert all(bool(removed) == (doc_id % 4 in (1, 2)) for doc_id, _, removed in actual)


def test_span_removal_adds_no_space_to_unspaced_text(spark):
    result = remove_repeated_sentences(
        make_documents(spark, [(1, "山川。日月。"), (2, "火。山川。日月。水。")]),
        SpanRule(2, 4, 9),
    )
    assert {row.doc_id: row.text for row in result.collect()} == {
        1: "山川。日月。",
        2: "火。水。",
    }


def test_span_removal_preserves_surrounding_lines(spark):
    rows = [
        (1, " A b. C d!  Rest. "),
        (2, "Top\tline\nA  b. C d!\nEnd."),
        (3, "Before. A b.\tC d! After."),
        (4, "A b. C d!"),
        (5, "A b. c d!"),
    ]
    result = remove_repeated_sentences(make_documents(spark, rows), SpanRule(2, 4, 10))
    expected = {
        1: " A b. C d!  Rest. ",
        2: "Top\tline\nEnd.",
        3: "Before. After.",
        4: "",
        5: "A b. c d!",
    }
    assert {row.doc_id: row.text for row in result.collect()} == expected


@pytest.mark.parametrize(
    ("remove", "spans_of"),
    [
        (remove_repeated_passages, make_window_spans_fn(50)),
        (remove_repeated_sentences, sentence_runs),
    ],
)
def test_handles_edge_case_rows_and_preserves_other_columns(spark, remove, spans_of):
    docs = with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    result = remove(docs.withColumn("removed_words", docs.lang))
    assert result.columns == [*docs.columns, "removed_words", "removed_spans"]
    assert collect_results(result) == reference_remove_repeats(
        make_edge_case_rows(), spans_of
    )
    unchanged = {
        row.doc_id: (row.text, row.spans, row.tags)
        for row in result.filter("doc_id in (1, 2, 3)").collect()
    }
    assert unchanged == {
        row[0]: (row[1], "spans", {"key": 1}) for row in make_edge_case_rows()[:3]
    }


@pytest.mark.parametrize(
    "remove", [remove_repeated_passages, remove_repeated_sentences]
)
@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_is_unchanged(spark, remove, rows):
    assert [
        (row.doc_id, row.text) for row in remove(make_documents(spark, rows)).collect()
    ] == rows
