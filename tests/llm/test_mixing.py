"""Tests for source mixing: target sizes, balance and unbiased sampling."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from nextpick.llm.jobs import assign_round_robin_weights
from nextpick.llm.mixing import (
    run_flight_phase,
    run_landing_phase,
    mix_documents,
    plan_mix,
)
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents,
    with_clashing_columns,
    words_of,
)


def reference_target_sizes(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_balanced(plan, rows):
    sizes, targets = reference_target_sizes(rows)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(words_of(row[1]))) for row in rows
    )
    for source, target in targets.items():
        source_rows, rate = [row for row in plan if row.source == source], target / max(
            sizes[source], 1
        )
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size
            and abs(row.copies - rate) < 1
            and row.copies <= 3
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 2


def make_skewed_sources():
    rng = random.Random(1)
    sources = rng.choices(
        ["a", "b", "c", "d", "e", None], (60, 14, 4, 12, 6, 1), k=1200
    )
    return [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), "en", source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize("block_documents", [4096, 16])
def test_word_and_document_counts_are_balanced_per_source(spark, block_documents):
    docs = make_documents(spark, make_skewed_sources())
    assert_balanced(
        plan_mix(
            docs, assign_round_robin_weights(docs), block_documents=block_documents
        ).collect(),
        make_skewed_sources(),
    )


def test_mix_depends_only_on_rows_and_seed(spark, spark_without_broadcasts):
    docs = make_documents(spark, make_skewed_sources())
    reversed_docs = make_documents(
        spark_without_broadcasts, make_skewed_sources()[::-1]
    )
    plan = to_multiset(plan_mix(docs, assign_round_robin_weights(docs)))
    assert plan == to_multiset(
        plan_mix(reversed_docs, assign_round_robin_weights(reversed_docs))
    )
    assert plan != to_multiset(plan_mix(docs, assign_round_robin_weights(docs), seed=2))


def test_mix_matches_plan_for_edge_case_rows(spark):
    rows = make_edge_case_rows() + [(12, "a b c", "en", "b")] * 5000
    docs = with_clashing_columns(make_documents(spark, rows))
    plan = plan_mix(docs, assign_round_robin_weights(docs)).collect()
    mixed = mix_documents(docs, assign_round_robin_weights(docs))
    assert_balanced(plan, rows)
    assert mixed.columns == docs.columns
    expected = Counter(
        (row.doc_id, row.size) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, len(words_of(row.text))) for row in mixed.collect())
        == expected
    )


def test_source_without_weight_is_not_sampled(spark):
    docs = make_documents(
        spark,
        [
            (1, "a b", "en", "listed"),
            (2, "c d", "en", "unlisted"),
            (3, None, "en", "empty"),
        ],
    )
    weights = make_df(
        spark,
        [("listed", 1.0), ("empty", 5.0), ("absent", 9.0)],
        "source string, weight double",
    )
    assert to_multiset(
        plan_mix(docs, weights).select("doc_id", "target", "taken")
    ) == to_multiset([(1, 4, 4), (2, 0, 0), (3, 0, 0)])


def test_empty_input_returns_empty_plan(spark):
    docs = make_documents(spark, [])
    assert plan_mix(docs, assign_round_robin_weights(docs)).collect() == []


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(2)
    probabilities = rng.random(12)
    sizes = np.array([900, 300, 80, 80, 80, 80, 40, 20, 9, 3, 0, 0])
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(4000)]
    )
    np.testing.assert_allclose(samples.sum(axis=1), probabilities.sum())
    np.testing.assert_allclose(samples @ sizes, probabilities @ sizes)
    np.testing.assert_allclose(samples.mean(axis=0), probabilities, atol=0.03)
    assert (samples % 1 > 0).sum(axis=1).max() <= 2


def test_very_long_document_is_resolved_before_landing_phase():
    rng = np.random.default_rng(3)
    sizes = np.append(20_000, -np.sort(-rng.lognormal(5.5, 1, 500).astype(int)))
    for _ in range(20):
        sampled_words = (
            run_landing_phase(
                run_flight_phase(np.full(len(sizes), 0.5), sizes, rng), sizes
            )
            @ sizes
        )
        assert sampled_words == pytest.approx(sizes.sum() / 2, rel=0.005)


def test_landing_phase_minimizes_word_count_error():
    assert run_landing_phase(
        np.array([1, 0.3, 0.4, 0]), np.array([5, 100, 50, 7])
    ).tolist() == [1, 0, 1, 0]
