"""Run every corpus job on Parquet tables with known test cases. All texts, chat turns and junk are synthetic."""

from __future__ import annotations

import json
import random
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nextpick.cli import discover_jobs, build_parser
from nextpick.llm import jobs
from tests.helpers import make_arrow_table
from tests.llm.corpora import DOCUMENTS_SCHEMA, junk, prose, words_of
from tests.llm.test_conversation_repair import CONVERSATIONS_SCHEMA
from tests.llm.test_tool_calls import (
    MESSAGES_SCHEMA,
    TOOLS,
    make_tool_response,
    make_message,
)

_generator = random.Random(1)
# Sixty clean texts, an exact duplicate of the first, and low-quality texts.
TEXTS = [prose(_generator, 100) for _ in range(60)]
TEXTS += [
    TEXTS[0],
    *(junk(_generator, 100) for _ in range(10)),
    "spelling " * 6 + "speling " * 3,
]
CLEAN = set(range(61))
COPY = 60
EVERY = set(range(len(TEXTS)))


def ids(rows, predicate):
    return {row.doc_id for row in rows if predicate(row)}


EXPECTATIONS = {
    "read_corpus_table": lambda rows: [row.text for row in rows] == TEXTS,
    "packed_pieces": lambda rows: ids(
        rows, lambda row: row.start + row.length == row.doc_tokens
    )
    == EVERY,
    "training_sequences": lambda rows: rows
    and all(len(row.ids) in (4096, 4 * row.tokens) for row in rows),
    "document_quality": lambda rows: ids(rows, lambda row: row.kept) == CLEAN,
    "quality_rule_verdicts": lambda rows: ids(rows, lambda row: row.kept) == CLEAN,
    "near_duplicate_documents": lambda rows: ids(rows, lambda row: row.kept)
    == EVERY - {COPY},
    "without_repeated_sentences": lambda rows: ids(rows, lambda row: row.removed_words)
    & CLEAN
    == {COPY},
    "without_repeated_passages": lambda rows: ids(rows, lambda row: row.removed_words)
    & CLEAN
    == {COPY},
    "source_mix": lambda rows: sum(row.taken for row in rows)
    == pytest.approx(sum(row.size for row in rows), rel=0.05),
    "pseudo_likelihoods": lambda rows: ids(
        rows, lambda row: row.n_tokens == len(words_of(TEXTS[row.doc_id]))
    )
    == EVERY,
    "near_duplicate_vectors": lambda rows: sorted(rows)
    == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    "sentence_piece_ids": lambda rows: len({row.ids for row in rows}) == len(TEXTS) - 1,
    "sentence_piece_digests": lambda rows: len({row[2:] for row in rows})
    == len(TEXTS) - 1,
    "spelling_variants": lambda rows: ("speling", "spelling", "spelling", 3, 1, 6)
    in rows,
    "conversation_faults": lambda rows: rows == [(1, 0, 0, 0, 0, 1, 3, "KR")],
    "repaired_conversations": lambda rows: [row.role for row in sorted(rows)]
    == ["user", "assistant"],
    "tool_call_events": lambda rows: [row.problems for row in sorted(rows)]
    == [[], ["$.x: required"], []],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs = [
        (doc_id, text, "en", "ab"[doc_id % 2], "http://a.example/b/")
        for doc_id, text in enumerate(TEXTS)
    ]
    tables = {
        "documents": (docs, f"{DOCUMENTS_SCHEMA}, url string"),
        "labels": (
            [(doc_id, int(doc_id in CLEAN)) for doc_id in EVERY],
            "doc_id long, quality int",
        ),
        "embeddings": (
            [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0])],
            "vec_id long, embedding array<float>",
        ),
        "conversations": (
            [(1, 0, "user", "Ready?"), (1, 1, "user", "Yes.")],
            CONVERSATIONS_SCHEMA,
        ),
        "messages": (
            [make_message(0, ("a", "add", "{}")), make_tool_response(1, "a")],
            MESSAGES_SCHEMA,
        ),
        "tools": (
            [(name, json.dumps(schema)) for name, schema in TOOLS.items()],
            "name string, schema string",
        ),
    }
    for name, table in tables.items():
        pq.write_table(make_arrow_table(*table), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, folder):
    """Run the jobs concurrently, since small Spark jobs spend most of their time waiting."""
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(
                lambda name: getattr(jobs, name)(spark, folder).collect(), job
            )
            for job in EXPECTATIONS
        }


@pytest.mark.parametrize("name", discover_jobs([jobs]))
def test_job_returns_expected_rows(results, name):
    assert EXPECTATIONS[name](results[name].result())
    assert build_parser([jobs]).parse_args([name, "folder"]).job == name


def test_document_quality_derives_site_from_url_column(spark, folder):
    assert {
        row[1:3] for row in jobs.document_quality(spark, folder, url="url").collect()
    } == {("a.example", "b")}


def test_pipeline_imports_without_tokenizer_packages():
    script = "import sys; sys.modules.update(tokenizers=None, sentencepiece=None); import corpus_pipeline"
    subprocess.run(
        [sys.executable, "-c", script], check=True, cwd=Path(__file__).parents[2]
    )
