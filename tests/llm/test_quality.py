"""Tests for the site-aware quality classifier and the adaptive rules, using holdout data and reference results."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from nextpick.llm import jobs
from nextpick.llm.quality_rules import (
    SIGNALS,
    Signal,
    apply_adaptive_rules,
    fit_thresholds,
    compute_text_metrics,
    sketch_signals,
)
from nextpick.llm.site_quality import drop_low_quality, score_quality, parse_site
from tests.helpers import to_multiset, make_df, get_physical_plan
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents,
    generate_words,
    junk,
    prose,
    with_clashing_columns,
    words_of,
)

LABELS_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_classifier_is_accurate_on_holdout_documents(spark, data_root):
    docs, labels = (
        jobs.read_corpus_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(docs, labels.where("doc_id < 5000"), max_labels=1000)
    holdout_df = scored_df.drop("quality").join(
        labels.where("doc_id >= 5000"), "doc_id"
    )
    keep_rates = dict(
        holdout_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.08


def generate_gibberish(rng, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate random lowercase text with the same word and sentence lengths as prose."""
    return re.sub(r"\w", lambda _: rng.choice(alphabet), prose(rng, num_words))


def test_classifier_learns_gibberish_and_word_order_from_ngrams(spark):
    rng = random.Random(5)
    vocabulary = generate_words(random.Random(6), 60)

    def make_phrases(ordered):
        words = [
            word
            for start in rng.sample(range(0, 60, 5), 8)
            for word in vocabulary[start : start + 5]
        ]
        return " ".join(words if ordered else rng.sample(words, len(words)))

    text_groups = [
        (
            generate_gibberish(rng, 60),
            prose(rng, 60),
            make_phrases(False),
            make_phrases(True),
        )
        for _ in range(300)
    ]
    rows = list(enumerate(text for group in text_groups for text in group))
    labels = make_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(800)], LABELS_SCHEMA
    )
    holdout_rows = (
        score_quality(make_documents(spark, rows), labels, reject_unfamiliar=False)
        .where("doc_id >= 800")
        .collect()
    )
    assert sum(row.kept == row.doc_id % 2 for row in holdout_rows) >= 0.98 * 400


def test_rejects_out_of_distribution_text(spark, data_root):
    docs, labels = (
        jobs.read_corpus_table(spark, f"{data_root}/sf0.01", name)
        for name in ("documents", "labels")
    )
    outlier_texts = [
        generate_gibberish(random.Random(7), 100, "bcdfghjklmnpqrstvwxz"),
        "a" * 50_000,
        ".- -.. " * 3 + "..--" * 200,
    ]
    outliers_df = make_documents(spark, [(-1, text) for text in outlier_texts])
    scored_df = score_quality(
        docs.select(outliers_df.columns).union(outliers_df), labels
    )
    assert [row.kept for row in scored_df.where("doc_id < 0").collect()] == [False] * 3


def reference_posteriors(scored_rows):
    """Yield (host prior, path prior, quality) for each document, using a nested ANOVA of the text scores."""
    host_scores = defaultdict(list)
    path_scores = defaultdict(list)
    for row in scored_rows:
        host_scores[row.host].append(row.text_score)
        path_scores[row.host, row.path].append(row.text_score)
    count = len(scored_rows)
    mean = np.mean([row.text_score for row in scored_rows])
    weighted_path_sizes = sum(
        len(scores) ** 2 / len(host_scores[host])
        for (host, _), scores in path_scores.items()
    )
    within_variance = sum(
        len(scores) * np.var(scores) for scores in path_scores.values()
    ) / (count - len(path_scores))
    sum_squares = sum(
        len(scores) * (np.mean(scores) - np.mean(host_scores[host])) ** 2
        for (host, _), scores in path_scores.items()
    )
    path_variance = (
        sum_squares - (len(path_scores) - len(host_scores)) * within_variance
    ) / (count - weighted_path_sizes)
    sum_squares = (
        sum(
            len(scores) * (np.mean(scores) - mean) ** 2
            for scores in host_scores.values()
        )
        - (len(host_scores) - 1) * within_variance
    )
    sum_squares -= (
        weighted_path_sizes
        - sum(len(scores) ** 2 for scores in path_scores.values()) / count
    ) * path_variance
    host_variance = sum_squares / (
        count - sum(len(scores) ** 2 for scores in host_scores.values()) / count
    )

    def estimate_prior(scores, excluded_score, parent_prior, strength):
        return (sum(scores) - excluded_score + strength * parent_prior) / (
            len(scores) - 1 + strength
        )

    corpus_prior = (mean * count + 1) / (count + 2)
    for row in scored_rows:
        host_prior = estimate_prior(
            host_scores[row.host],
            row.text_score,
            corpus_prior,
            (within_variance + path_variance) / host_variance,
        )
        path_prior = estimate_prior(
            path_scores[row.host, row.path],
            row.text_score,
            host_prior,
            within_variance / path_variance,
        )
        positive = row.text_score * path_prior / corpus_prior
        negative = (1 - row.text_score) * (1 - path_prior) / (1 - corpus_prior)
        yield host_prior, path_prior, positive / (positive + negative)


def test_host_and_path_posteriors_match_reference(spark):
    rng, rows, labels = random.Random(8), [], []
    for host in range(30):
        host_rate = rng.uniform(0.25, 0.75)
        for path in range(rng.randint(1, 4)):
            path_rate = host_rate + rng.uniform(-0.25, 0.25)
            for _ in range(rng.choice([1, 2, 10, 40])):
                labels.append((len(rows), int(rng.random() < path_rate)))
                url = f"https://Site{host}.example.org/part{path}/{len(rows)}"
                rows.append(
                    (len(rows), (prose if labels[-1][1] else junk)(rng, 40), url)
                )
    docs = make_df(spark, rows, "doc_id long, text string, url string")
    labels = make_df(spark, labels[::2], LABELS_SCHEMA)
    scored_rows = score_quality(docs, labels, *parse_site("url")).collect()
    assert len({row.host for row in scored_rows}) == 30 and {
        row.path for row in scored_rows
    } == {f"part{n}" for n in range(4)}
    actual = [(row.host_prior, row.path_prior, row.quality) for row in scored_rows]
    np.testing.assert_allclose(
        actual, list(reference_posteriors(scored_rows)), rtol=1e-4
    )


def make_site_documents(positive_rates):
    """Build 60 labelled documents per (host, path) at the given positive rate, plus unlabelled probe documents."""
    rng, rows, labels = random.Random(1), [], []
    for (host, path), positive_rate in positive_rates.items():
        for i in range(60):
            labels.append((len(rows), int(i < 60 * positive_rate)))
            rows.append(
                (len(rows), (prose if labels[-1][1] else junk)(rng, 80), path, host)
            )
    probe_sites = [
        *positive_rates,
        ("new", "x"),
        (next(iter(positive_rates))[0], "new"),
    ]
    return (
        rows
        + [
            (None, "Some words, and MORE words!! ###", path, host)
            for host, path in probe_sites
        ],
        labels,
    )


def score_probes(spark, positive_rates):
    rows, labels = make_site_documents(positive_rates)
    scored_rows = score_quality(
        make_documents(spark, rows), make_df(spark, labels, LABELS_SCHEMA)
    ).collect()
    corpus_prior = (sum(row.text_score for row in scored_rows) + 1) / (
        len(scored_rows) + 2
    )
    return {
        (row.host, row.path): row for row in scored_rows if row.doc_id is None
    }, corpus_prior


def test_site_prior_adjusts_scores_and_sparse_sites_shrink_to_parent(spark):
    positive_rates = {
        ("good", "x"): 0.95,
        ("good", "y"): 0.8,
        ("bad", "x"): 0.25,
        ("bad", "y"): 0.05,
        ("fair", "x"): 0.6,
    }
    probes, corpus_prior = score_probes(spark, positive_rates)
    assert sorted(positive_rates, key=lambda site: probes[site].quality) == sorted(
        positive_rates, key=positive_rates.get
    )
    assert {site: probes[site].path_prior for site in positive_rates} == pytest.approx(
        positive_rates, abs=0.04
    )
    assert probes["new", "x"].path_prior == pytest.approx(corpus_prior)
    assert probes["good", "new"].path_prior == pytest.approx(
        probes["good", "new"].host_prior
    )
    assert probes["good", "new"].host_prior == pytest.approx(0.87, abs=0.03)
    for probe in probes.values():
        odds = math.prod(
            prob / (1 - prob)
            for prob in (probe.text_score, probe.path_prior, 1 - corpus_prior)
        )
        assert probe.quality == pytest.approx(odds / (1 + odds), rel=1e-4)


def test_sites_within_sampling_noise_use_corpus_prior(spark):
    probes, corpus_prior = score_probes(
        spark, {("a", "x"): 0.7, ("a", "y"): 0.73, ("b", "x"): 0.68, ("b", "y"): 0.72}
    )
    assert all(
        probe.path_prior == pytest.approx(corpus_prior) for probe in probes.values()
    )


def test_scores_and_filters_edge_case_rows_without_usable_labels(either_spark):
    docs = with_clashing_columns(make_documents(either_spark, make_edge_case_rows()))
    labels = make_df(
        either_spark, [(None, 0), (4, None), (999, 0), (1, 0)], LABELS_SCHEMA
    )
    expected = [(row[0], bool(words_of(row[1]))) for row in make_edge_case_rows()]
    assert to_multiset(
        score_quality(docs, labels).select("doc_id", "kept")
    ) == to_multiset(expected)
    filtered_df = drop_low_quality(docs, labels)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select(docs.columns[:4])) == to_multiset(
        [row for row in make_edge_case_rows() if words_of(row[1])]
    )


def test_averages_duplicate_and_conflicting_labels(spark):
    docs = make_documents(spark, [(doc_id, "same words") for doc_id in range(200)])
    labels = make_df(
        spark,
        [(doc_id, label) for doc_id in range(200) for label in (0, 0, 0, 1)],
        LABELS_SCHEMA,
    )
    assert score_quality(docs, labels).first().quality == pytest.approx(0.25, abs=0.01)


def test_empty_input_returns_no_scores_or_verdicts(spark):
    assert (
        score_quality(
            make_documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
        ).collect()
        == []
    )
    assert apply_adaptive_rules(make_documents(spark, [])).collect() == []


def test_parse_site_extracts_host_and_first_directory(spark):
    urls = make_df(
        spark,
        [("https://News.example.org/en/1?a=/b/",), ("http://example.org/2",), ("a b",)],
        "url string",
    )
    assert to_multiset(urls.select(*parse_site("url"))) == to_multiset(
        [("news.example.org", "en"), ("example.org", ""), (None, None)]
    )


def reference_quality_counts(doc_id, text, *_):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_rule_counts_match_reference_on_edge_cases_and_repetitive_text(spark):
    rng, fragments = random.Random(2), [
        "a ",
        "a ",
        "a ",
        "b# ",
        "\n",
        "\r\n",
        "é\U0001f600\t",
        "<> ",
    ]
    rows = [
        (100 + n, "".join(rng.choices(fragments, k=rng.randrange(120))), "en", "web")
        for n in range(150)
    ]
    repeated_words = generate_words(rng, 9) * 2
    rows += [
        (
            300 + n,
            " ".join(repeated_words + [f"w{word}" for word in range(n)]),
            "en",
            "web",
        )
        for n in (41, 42)
    ]
    rows += make_edge_case_rows()
    verdicts = apply_adaptive_rules(with_clashing_columns(make_documents(spark, rows)))
    assert to_multiset(verdicts.select(COUNT_COLUMNS)) == to_multiset(
        [reference_quality_counts(*row) for row in rows]
    )
    assert dict(
        verdicts.where("doc_id > 300").select("doc_id", "base_failed").collect()
    ) == {341: True, 342: False}
    assert verdicts.where("kept is null or (kept and base_failed)").count() == 0


def test_thresholds_are_per_group_with_fallback_for_small_groups(either_spark):
    rng = random.Random(3)

    def make_symbol_heavy_text():
        return " ".join(
            word + "#" * (rng.random() < 0.5) for word in generate_words(rng, 100)
        )

    rows = [(doc_id, prose(rng, 100), "en", "news") for doc_id in range(400)]
    rows += [
        (doc_id, make_symbol_heavy_text(), "en", None) for doc_id in range(400, 460)
    ]
    sites = [("en", None), ("en", "news"), ("en", "tiny"), (None, None)]
    rows += [
        (1000 + i, make_symbol_heavy_text(), *site) for i, site in enumerate(sites)
    ]
    verdicts = (
        apply_adaptive_rules(make_documents(either_spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.kept for row in verdicts[:461])
    assert [
        (row.threshold_level, row.outlying, row.kept) for row in verdicts[461:]
    ] == [
        (level, ["symbols_per_word"], False)
        for level in ("source", "language", "corpus")
    ]


RATIO_SIGNALS = {"ratio": Signal("x", "n", two_sided=True)}


def make_ratio_metrics(spark, ratios_by_source):
    """Build a metrics DataFrame for 1,000-word documents with the given ratios per source."""
    rows = [
        ("en", source, 1000 * ratio, 1000)
        for source, ratios in ratios_by_source.items()
        for ratio in ratios.tolist()
    ]
    return make_df(spark, rows, "lang string, source string, x double, n long")


def test_sketches_merge_and_estimate_quartiles_within_error_bound(spark):
    values = np.random.default_rng(4).lognormal(0, 2, 3000)
    metrics_df = make_ratio_metrics(spark, {"web": values})
    partial_sketches = sketch_signals(
        metrics_df.where("x < 3000"), RATIO_SIGNALS
    ).union(sketch_signals(metrics_df.where("x >= 3000"), RATIO_SIGNALS))
    sketches = sketch_signals(metrics_df, RATIO_SIGNALS), partial_sketches
    single_pass, merged = (
        fit_thresholds(sketch, RATIO_SIGNALS, fence_width=0, tail=0.25).first()
        for sketch in sketches
    )
    assert single_pass == merged
    assert list(single_pass.fences.ratio) == pytest.approx(
        np.quantile(values, [0.25, 0.75]), rel=0.012
    )


def test_fence_width_scales_with_group_spread(spark):
    offsets = np.linspace(-1, 1, 1001)
    ratios_by_source = {
        "tight": 5 + 0.2 * offsets,
        "wide": 5 + offsets,
        "constant": 5 + 0 * offsets,
    }
    thresholds = fit_thresholds(
        sketch_signals(make_ratio_metrics(spark, ratios_by_source), RATIO_SIGNALS),
        RATIO_SIGNALS,
    ).collect()
    widths = {
        row.group.source: row.fences.ratio.high - row.fences.ratio.low
        for row in thresholds
    }
    assert widths == pytest.approx(
        {"tight": 7 * 0.28, "wide": 7 * 1.4, "constant": 6 / 1000}, rel=0.1
    )


def test_verdicts_match_exact_quantiles_within_sketch_error(spark, data_root):
    verdicts = jobs.quality_rule_verdicts(spark, f"{data_root}/sf0.01").collect()
    groups = defaultdict(list)
    for row in verdicts:
        for key in ((row.lang, row.source), (row.lang,), ()):
            groups[key].append(row)

    def compute_fences(rows, signal, error):
        ratios = np.array(
            [
                [row[signal.count] / row[signal.total], signal.step / row[signal.total]]
                for row in rows
            ]
        )
        (lower, _), (_, step), (upper, _) = np.quantile(
            ratios + 0.001, [0.15, 0.5, 0.85], 0, method="inverted_cdf"
        )
        lower = lower * (1 - error) - 0.001
        step = step * (1 + error) - 0.001
        upper = upper * (1 + error) - 0.001
        margin = 3 * max(upper - lower, step)
        return lower - margin if signal.two_sided else -math.inf, upper + margin

    def reference_kept_ids(error):
        large_groups = {key: rows for key, rows in groups.items() if len(rows) >= 50}
        fences = {
            key: {
                signal: compute_fences(rows, signal, error)
                for signal in SIGNALS.values()
            }
            for key, rows in large_groups.items()
        }
        for row in (row for row in verdicts if not row.base_failed):
            group_fences = (
                fences.get((row.lang, row.source))
                or fences.get((row.lang,))
                or fences[()]
            )
            limits = (
                (signal, *(bound * row[signal.total] for bound in bounds))
                for signal, bounds in group_fences.items()
            )
            if all(
                low - signal.step <= row[signal.count] <= high + signal.step
                for signal, low, high in limits
            ):
                yield row.doc_id

    strict_ids = set(reference_kept_ids(-0.0025))
    lenient_ids = set(reference_kept_ids(0.0025))
    assert (
        strict_ids <= {row.doc_id for row in verdicts if row.kept} <= lenient_ids
        and len(lenient_ids - strict_ids) < 5
    )
    assert len(lenient_ids) < 0.95 * sum(not row.base_failed for row in verdicts)


def test_rules_use_no_python_udfs(spark):
    docs = make_documents(spark, [(1, "a b")])
    assert not re.search(
        "Python|Pandas|Arrow",
        get_physical_plan(compute_text_metrics(docs))
        + get_physical_plan(apply_adaptive_rules(docs)),
    )
