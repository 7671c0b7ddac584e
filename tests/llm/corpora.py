"""Small test corpora. All text, including the low-quality samples, is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = ("ka", "lo", "mi", "ru", "sen", "ta", "vé", "zor", "in", "ba")

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "doc",
    "variant",
    "row",
    "node",
    "digest",
    "spans",
    "words",
    "size",
    "copies",
    "group",
    "count",
    "kept",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(generator: random.Random, count: int) -> list[str]:
    return [
        "".join(generator.choices(SYLLABLES, k=generator.randint(1, 5)))
        for _ in range(count)
    ]


def prose(generator: random.Random, count: int) -> str:
    """Generate ``count`` words in sentences and lines of varying length."""
    separators = generator.choices((" ", ". ", ".\n"), (24, 3, 1), k=count)
    return (
        "".join(
            word + separator
            for word, separator in zip(generate_words(generator, count), separators)
        ).rstrip(". \n")
        + "."
    )


def junk(generator: random.Random, count: int) -> str:
    """Generate low-quality text: all caps, excessive symbols, a navigation menu or repeated words."""
    words = generate_words(generator, count)
    repeated_words = [word for word in words[: count // 12 + 1] for _ in range(12)]
    return generator.choice(
        (
            "!! ".join(words).upper(),
            "### ".join(words),
            " | ".join(words),
            " ".join(repeated_words),
        )
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text)`` rows with optional language and source."""
    return make_df(
        spark, [(*row, "en", "web")[:4] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column, empty and long texts, duplicate texts, rows and ids, and odd whitespace."""
    rng = random.Random(5)
    shared_text = prose(rng, 120)
    duplicate_text = prose(rng, 90)
    return [
        (1, None, "en", "a"),
        (2, "", "en", "a"),
        (3, " \t\r\n\x0b\x0c", None, "a"),
        (4, "one", "de", None),
        (5, "ONE", None, None),
        (-6, shared_text, "en", "b"),
        (7, shared_text, "en", "B"),
        (None, shared_text.replace(" ", " \t "), "en", "b"),
        (None, prose(rng, 70), "en", "é"),
        (None, None, None, None),
        (8, duplicate_text, "en", "a"),
        (8, duplicate_text, "en", "a"),
        (9, prose(rng, 60), "fr", ""),
        (9, prose(rng, 65), "fr", ""),
        (10, prose(rng, 150_000) + "\n" + shared_text, "en", "b"),
        (
            11,
            "x" * 70_000
            + " no\xa0break \u2003 \x1c \x00 \U0001f600 <|endoftext|>  it's\n\n 42 ",
            "en",
            "a",
        ),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit(name) for name in (*CLASHING_COLUMNS, "a.b")}
    return df.withColumns(extra_columns | {"tags": create_map(lit("key"), lit(1))})
