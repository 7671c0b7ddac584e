"""Tests for the masked language model's numerical correctness and its performance on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from nextpick.llm import jobs, pseudo_likelihood, window_network
from nextpick.llm.lexicon import KINDS, build_lexicon, word_keys
from nextpick.llm.pseudo_likelihood import (
    ModelSettings,
    score_pseudo_likelihood,
    train_masked_model,
)
from nextpick.llm.window_network import BRANCHES, WindowShape, WordTree
from nextpick.llm.words import Words
from nextpick.runtime import run_concurrently
from tests.helpers import to_multiset
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents,
    with_clashing_columns,
    words_of,
)


def make_paired_text(rng, num_pairs, num_pair_types=10):
    """Generate random pairs like 'open7 close7': predicting the first word needs right context, the second left."""
    return " ".join(
        f"open{pair_id} close{pair_id}"
        for pair_id in rng.choices(range(num_pair_types), k=num_pairs)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, f"{make_paired_text(rng, 200)} rare{doc_id}") for doc_id in range(2500)
    ]
    return train_masked_model(make_documents(spark, rows))


def test_predicts_held_out_words_from_bidirectional_context(spark, model):
    words = make_paired_text(random.Random(2), 300).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(3).sample(words, len(words)))),
    ]
    original, shuffled = (
        score_pseudo_likelihood(make_documents(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    # A unidirectional model could not reach a perplexity below sqrt(10).
    assert original.pseudo_perplexity < 1.3 and shuffled.pseudo_perplexity > 20


def test_distinguishes_two_thousand_equally_frequent_words(spark):
    rng = random.Random(7)
    model = train_masked_model(
        make_documents(
            spark,
            [(doc_id, make_paired_text(rng, 200, 1000)) for doc_id in range(5000)],
        )
    )
    scored = score_pseudo_likelihood(
        make_documents(spark, [(1, make_paired_text(rng, 1000, 1000))]), model
    )
    assert scored.first().pseudo_perplexity < 1.3


def test_model_is_independent_of_partitioning_and_row_order(spark):
    rng = random.Random(8)
    settings = ModelSettings(step_words=256, average_every=8)
    rows = [
        (doc_id, make_paired_text(rng, rng.choice([1, 20, 60]), 40))
        for doc_id in range(300)
    ]
    rows += [(300, make_paired_text(rng, 5000, 40)), *rows[1:3] * 100]

    def train_and_score(num_partitions):
        docs = make_documents(
            spark, random.Random(num_partitions).sample(rows, len(rows))
        ).repartition(num_partitions)
        model = train_masked_model(docs, settings)
        return model.parameters, [
            row[2] for row in sorted(score_pseudo_likelihood(docs, model).collect())
        ]

    (expected_params, expected_scores), *other_runs = run_concurrently(
        spark, *(partial(train_and_score, count) for count in (1, 4, 48))
    )
    for params, scores in other_runs:
        assert np.array_equal(params, expected_params) and scores == pytest.approx(
            expected_scores, rel=1e-6
        )


def test_sharding_covers_each_context_window_once_and_spreads_duplicates(spark):
    rng = random.Random(9)
    settings = ModelSettings(average_every=5)
    texts = [make_paired_text(rng, num_pairs) for num_pairs in (0, 1, 70, 4500)] + [
        make_paired_text(rng, 10)
    ] * 4000
    docs = make_documents(spark, list(enumerate(texts))).select("text")
    lexicon, _, num_words = build_lexicon(
        docs, settings.max_words, settings.embedded_words
    )
    shards = pseudo_likelihood._shard_passages(
        docs, spark.sparkContext.broadcast(tuple(lexicon)), settings, 8
    ).collect()

    window_counts = Counter()
    for shard in shards:
        leaves = np.frombuffer(shard.leaves, np.int32)
        batches = list(
            pseudo_likelihood._shuffled_minibatches(
                leaves, lexicon, settings, np.random.default_rng(1)
            )
        )
        assert len(batches) == 5 and len(leaves) < num_words / 3
        for symbols, _, weights in batches:
            window_counts.update(
                tuple(symbols[pos : pos + 5]) for pos in np.flatnonzero(weights)
            )
    stream = lexicon.read(pa.array(texts), 2)
    symbols = lexicon.symbols[stream.leaves]
    assert window_counts == Counter(
        tuple(symbols[pos - 2 : pos + 3]) for pos in stream.places
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_root):
    docs = jobs.read_corpus_table(spark, f"{data_root}/sf0.01")
    model = train_masked_model(docs.filter("doc_id % 10 > 0"))
    model_totals, baseline_totals = (
        score_pseudo_likelihood(docs.filter("doc_id % 10 = 0"), candidate)
        .groupBy()
        .sum()
        .first()
        for candidate in (
            model,
            model._replace(parameters=np.zeros_like(model.parameters)),
        )
    )
    assert math.exp((baseline_totals[2] - model_totals[2]) / model_totals[1]) < 0.8


def reference_pseudo_likelihood(model, text):
    lexicon, shape, params, tail = model
    embeddings, hidden, output = shape.views(params.astype(float))
    leaf_by_word = dict(zip(lexicon.keys, lexicon.leaves.tolist()))
    tail_counts = dict(tail.collect())
    words = word_keys(Words.of(pa.array([text]))).tolist()
    leaves = [leaf_by_word.get(word, word % KINDS) for word in words]
    tail_totals = [
        sum(count for word, count in tail_counts.items() if word % KINDS == kind) + 0.5
        for kind in range(KINDS)
    ]
    symbols = lexicon.symbols[[-1, -1, *leaves, -1, -1]]
    total = 0.0
    for pos, leaf in enumerate(leaves):
        context = np.concatenate(
            [*(embeddings[:, symbols[pos + offset]] for offset in (0, 1, 3, 4)), [1]]
        )
        logits = (output @ np.append(np.maximum(hidden @ context, 0), 1)).reshape(
            BRANCHES, -1
        )
        first_node = 0
        for level in range(shape.levels):
            remaining_path, node = divmod(leaf, BRANCHES**level)
            odds = np.exp(logits[:, level] + lexicon.log_shares[first_node + node])
            odds = np.maximum(odds, odds.max() * math.exp(window_network.MIN_EXPONENT))
            total = total + math.log(odds[remaining_path % BRANCHES] / odds.sum())
            first_node = first_node + BRANCHES**level
        total += (
            math.log(tail_counts.get(words[pos], 0.5) / tail_totals[leaf])
            if leaf < KINDS
            else 0
        )
    return total


def test_scores_match_reference_regardless_of_adjacent_documents(spark, model):
    rng = random.Random(4)
    texts = [
        "open1",
        "unseen close2",
        *(make_paired_text(rng, num_pairs) + " unseen" for num_pairs in (1, 40, 3000)),
    ]
    scored = score_pseudo_likelihood(
        make_documents(spark, list(enumerate(texts))).coalesce(1), model
    ).orderBy("doc_id")
    expected = [reference_pseudo_likelihood(model, text) for text in texts]
    assert [row.pseudo_log_likelihood for row in scored.collect()] == pytest.approx(
        expected, rel=1e-4
    )


def test_untrained_model_predicts_unigram_frequencies_for_all_words(spark):
    rows = [(count, f"w{count} " * count) for count in range(1, 31)]
    model = train_masked_model(
        make_documents(spark, rows), ModelSettings(max_words=20, epochs=0)
    )
    assert len(model.lexicon.keys) == 20
    assert sorted(row.uses for row in model.tail.collect()) == list(range(1, 11))
    # 467 = 465 word occurrences plus a pseudocount of 0.5 per word kind for unseen words.
    scored = (
        score_pseudo_likelihood(make_documents(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    np.testing.assert_allclose(
        [row.pseudo_perplexity for row in scored], 467 / np.arange(1, 31), rtol=1e-5
    )


def test_tail_words_keep_exact_counts_with_small_vocabulary(either_spark):
    rows = [(count, f"w{count} " * count) for count in range(1, 31)]
    model = train_masked_model(
        make_documents(either_spark, rows), ModelSettings(max_words=5)
    )
    single_word_docs = make_documents(
        either_spark, list(enumerate([*(f"w{i}" for i in range(31)), "W", "w.", "W."]))
    )
    scored = (
        score_pseudo_likelihood(single_word_docs, model).orderBy("doc_id").collect()
    )
    probabilities = np.exp([row.pseudo_log_likelihood for row in scored])
    # w0 and the other word kinds are unseen in training. All words share one context, so their probabilities sum to 1.
    np.testing.assert_allclose(
        probabilities[:26] / probabilities[1], [0.5, *range(1, 26)], rtol=1e-5
    )
    assert len(model.lexicon.keys) <= 5 and probabilities.sum() == pytest.approx(
        1, rel=1e-5
    )


def test_tail_word_scores_are_summed_per_row_with_null_or_duplicate_ids(either_spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    texts = [
        " ".join(rng.choices(words, range(1, 61), k=length))
        for length in (1, 30, 200, 700)
    ]
    model = train_masked_model(
        make_documents(either_spark, list(enumerate(texts))), ModelSettings(max_words=8)
    )
    rows = [
        (doc_id, text)
        for doc_id in (None, 1, 1)
        for text in ("", "unseen w30 unseen", *texts)
    ]
    scored = score_pseudo_likelihood(
        make_documents(either_spark, rows), model
    ).collect()
    assert to_multiset([row[:2] for row in scored]) == to_multiset(
        [(doc_id, len(words_of(text))) for doc_id, text in rows]
    )
    expected = {
        len(words_of(text)): reference_pseudo_likelihood(model, text)
        for _, text in rows[:6]
    }
    assert [row[2] for row in scored] == pytest.approx(
        [expected[row.n_tokens] for row in scored], rel=1e-5
    )


def test_trains_on_and_scores_edge_case_rows(spark):
    docs = with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    scored = score_pseudo_likelihood(docs, train_masked_model(docs)).collect()
    assert to_multiset([row[:2] for row in scored]) == to_multiset(
        [(row[0], len(words_of(row[1]))) for row in make_edge_case_rows()]
    )
    assert all(
        1 < row.pseudo_perplexity < math.inf if row.n_tokens else row[2:] == (0, None)
        for row in scored
    )


def test_model_trained_on_empty_input_can_score(spark):
    empty_model = train_masked_model(make_documents(spark, []))
    assert (
        score_pseudo_likelihood(make_documents(spark, []), empty_model).collect() == []
    )
    (scored,) = score_pseudo_likelihood(
        make_documents(spark, [(1, "a B.")]), empty_model
    ).collect()
    assert tuple(scored) == pytest.approx((1, 2, -2 * math.log(KINDS), KINDS))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(5)
    shape = WindowShape(symbols=5, levels=3, radius=2, embedding=2, hidden=4)
    params = rng.normal(0, 0.7, shape.size)
    weights = rng.random(8)
    tree = WordTree.of(rng.integers(1, 9, 20))
    windows = rng.integers(0, 5, 12), rng.integers(0, 20, 8)

    def loss(theta):
        return -weights @ window_network.log_probabilities(shape, tree, theta, *windows)

    numerical_gradient = [
        (loss(params + delta) - loss(params - delta)) / 2e-6
        for delta in np.eye(shape.size) * 1e-6
    ]
    gradient = window_network.loss_gradient(shape, tree, params, *windows, weights)
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)
