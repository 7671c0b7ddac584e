"""Tests for spelling variant grouping against a brute-force single-edit search, using synthetic words and typos."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from nextpick.llm import pivotal_grams
from nextpick.llm.spelling import group_spelling_variants, extract_letter_runs
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents,
    generate_words,
    with_clashing_columns,
)


def extract_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def brute_force_corrections(occurrences, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word or "") >= min_length and n >= min_count
    }
    neighbors = {word: set() for word in counts}
    alphabet = set("".join(counts))
    for word in counts:
        edits = (
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in ("", *alphabet)
        )
        for candidate in (
            candidate
            for candidate in edits
            if candidate in counts and candidate != word
        ):
            neighbors[word].add(candidate)
            neighbors[candidate].add(word)
    best_neighbors = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in best_neighbors.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word in counts
    ]


def make_occurrences(spark, words):
    return with_clashing_columns(
        make_df(spark, [(word,) for word in words], "word string")
    )


@pytest.mark.parametrize(
    ("letters", "block_rows"), [("ab", 1000), ("abcé\U0001f600", 1000), ("abc", 8)]
)
def test_matches_brute_force_on_dense_vocabularies_with_repeated_bigrams(
    spark, letters, block_rows
):
    rng = random.Random(len(letters))
    words = ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(4000)]
    words = [word for word in words for _ in range(rng.choice((1, 1, 2, 5, 12)))]
    result = group_spelling_variants(
        make_occurrences(spark, words), min_length=4, min_uses=2, block_rows=block_rows
    )
    assert to_multiset(result) == to_multiset(brute_force_corrections(words, 4, 2))


def test_handles_correction_chains_ties_nulls_and_long_words(spark_without_broadcasts):
    long_word = "".join(random.Random(1).choices("abc", k=3000))
    counts = {"chain" + "s" * i: 3 << i for i in range(7)} | {
        "table": 3,
        "cable": 6,
        "fable": 6,
        "tables": 5,
    }
    counts |= {
        long_word: 6,
        long_word[:1500] + long_word[1501:]: 3,
        "z" * 999: 3,
        "z" * 1000: 3,
        None: 9,
        "": 9,
    }
    words = list(Counter(counts).elements())
    actual = group_spelling_variants(
        make_occurrences(spark_without_broadcasts, words)
    ).collect()
    assert to_multiset(actual) == to_multiset(brute_force_corrections(words))
    assert {
        ("chain", "chains", "chainssssss", 3, 1, 6),
        ("table", "cable", "cable", 3, 3, 6),
    } <= set(map(tuple, actual))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*make_edge_case_rows(), (12, "ÉCOLE École écOLE×2 école's " * 3, "fr", "a")]
    words_df = extract_letter_runs(with_clashing_columns(make_documents(spark, rows)))
    expected = brute_force_corrections(
        word for row in rows for word in extract_words(row[1])
    )
    assert to_multiset(group_spelling_variants(words_df)) == to_multiset(expected)
    assert (
        group_spelling_variants(
            extract_letter_runs(make_documents(spark, []))
        ).collect()
        == []
    )


def test_pivots_are_minimum_weight_non_overlapping_bigrams():
    rng = np.random.default_rng(2)
    positions = np.sort([rng.choice(6, 3, replace=False) for _ in range(300)])
    weights = rng.random((300, 3))
    for row_positions, row_weights, pivots in zip(
        positions, weights, pivotal_grams.choose_pivots(positions, weights)
    ):
        disjoint_pairs = [
            pair
            for pair in map(list, combinations(range(3), 2))
            if row_positions[pair[1]] - row_positions[pair[0]] >= 2
        ]
        assert (
            pivots.tolist()
            == row_positions[
                min(disjoint_pairs, key=lambda pair: row_weights[pair].sum())
            ].tolist()
        )


def test_candidate_count_stays_linear_when_all_words_share_pivots():
    words = sorted({f"qxjq{word}" for word in generate_words(random.Random(3), 60_000)})
    code_points = pivotal_grams.WordCodePoints.of(pa.array(words))
    gram_counts = np.ones(pivotal_grams.GRAM_CELLS)
    gram_counts[code_points.grams()[2][:3]] = 0
    postings, _ = pivotal_grams.build_postings(
        code_points, gram_counts, np.argsort(np.argsort(gram_counts))
    )
    candidates = pivotal_grams.generate_candidates(
        code_points, postings, postings.lists(code_points.bounds, code_points.hasher())
    )
    assert len(words) > 15_000 and sum(
        len(pivots.word) for pivots, _ in candidates
    ) < 100 * len(words)
