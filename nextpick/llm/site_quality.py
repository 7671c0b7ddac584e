"""Document quality scoring with hierarchical empirical Bayes.

A classifier predicts the probability that each document is high quality. These probabilities are aggregated by path,
by host and over the corpus. Each host's rate is shrunk towards the corpus rate, and each path's towards its host's,
as in a beta-binomial model with prior strengths estimated from the between-group variance. The path's rate is then
used as the prior and updated with the document's own evidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    try_parse_url,
)

from nextpick.llm.batches import rebatch_by_text_size
from nextpick.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_id,
    key_columns,
    text,
    join_decisions,
)
from nextpick.llm.text_classifier import MAX_LABELS, TextClassifier, fit_classifier
from nextpick.operators.joins import lookup
from nextpick.runtime import checkpoint, checkpoint_and_measure

# Minimum and maximum prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_RANGE = (2.0, 1e12)
# Keeps rates away from 0 and 1 so that their logits stay finite.
RATE_EPSILON = 1e-6


def parse_site(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's lowercase host and first directory for use as ``host`` and ``path``. Null if malformed."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return lower(host), regexp_extract(path, "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str = "source",
    path: Column | str = "lang",
    threshold: float = 0.5,
    max_labels: int = MAX_LABELS,
    reject_unfamiliar: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path``, ``text_score``, both priors, ``quality`` and ``kept`` for each row.

    ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1; the classifier is trained on at most ``max_labels`` of them.
    Host and path rates are leave-one-out estimates. A document is kept if its ``quality``, the posterior probability
    of being high quality, is at least ``threshold``. With no labels, all scored documents pass the default threshold.
    For ``reject_unfamiliar``, see :func:`~nextpick.llm.text_classifier.fit_classifier`.

    Texts are not truncated. A text that is null or has no words gets null scores, is not kept and is excluded from
    site statistics. A null host or path forms its own group, null ids are unlabelled, and duplicate rows are each
    counted and scored. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    classifier = fit_classifier(docs, labels, max_labels, reject_unfamiliar)
    return _compute_posteriors(
        docs, classifier, _site_columns(host, path), threshold
    ).drop(*DOC_KEY)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str = "source",
    path: Column | str = "lang",
    threshold: float = 0.5,
    max_labels: int = MAX_LABELS,
    reject_unfamiliar: bool = True,
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, with all their original columns."""
    site_cols = _site_columns(host, path)
    classifier = fit_classifier(docs, labels, max_labels, reject_unfamiliar)
    rejected = _compute_posteriors(docs, classifier, site_cols, threshold).filter(
        ~col("kept")
    )
    return join_decisions(
        docs, rejected.select(*DOC_KEY).distinct(), "anti", *site_cols
    ).select("row.*")


def _site_columns(host: Column | str, path: Column | str) -> list[Column]:
    return [
        (col(part) if isinstance(part, str) else part).cast("string")
        for part in (host, path)
    ]


def _classify(
    docs: DataFrame, classifier: TextClassifier, site_cols: list[Column]
) -> DataFrame:
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(classifier))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield batch.drop_columns("text").append_column(
                "logit", TextClassifier(*model_bc.value).logits(batch["text"])
            )

    texts = docs.select(
        *key_columns(*site_cols),
        doc_id(),
        site_cols[0].alias("host"),
        site_cols[1].alias("path"),
        text(),
    )
    return texts.mapInArrow(
        classify,
        f"{DOC_KEY_SCHEMA}, doc_id long, host string, path string, logit double",
    )


def _compute_posteriors(
    docs: DataFrame,
    classifier: TextClassifier,
    site_cols: list[Column],
    threshold: float,
) -> DataFrame:
    scored = checkpoint(_classify(docs, classifier, site_cols))
    has_words = col("logit").isNotNull()
    scored = scored.withColumn("text_score", _sigmoid(col("logit")))
    # Wrap the join keys in structs so that null hosts and paths still match.
    scored = scored.withColumns(
        {"at_host": struct("host"), "at_path": struct("host", "path")}
    )

    score = col("text_score")
    path_aggs = (
        count("*").alias("path_n"),
        F.sum(score).alias("path_good"),
        F.sum(score**2).alias("squares"),
    )
    path_stats = checkpoint(
        scored.filter(has_words).groupBy("at_host", "at_path").agg(*path_aggs)
    )
    host_stats, corpus_rate, host_strength, path_strength = _fit_hierarchy(path_stats)

    def shrink_rate(level: str, prior: Column | float, strength: float) -> Column:
        return (col(f"{level}_good") - score + strength * prior) / (
            col(f"{level}_n") - 1 + strength
        )

    host_prior = shrink_rate("host", corpus_rate, host_strength)
    path_prior = shrink_rate("path", host_prior, path_strength)
    # The classifier's log-odds already include the corpus prior, so replace it with the path prior.
    quality = _sigmoid(col("logit") - _logit(lit(corpus_rate)) + _logit(path_prior))
    site_stats = lookup(path_stats.drop("squares"), host_stats, "at_host").drop(
        "at_host"
    )
    return lookup(scored, site_stats, "at_path").select(
        *DOC_KEY,
        "doc_id",
        "host",
        "path",
        "text_score",
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
        quality.alias("quality"),
        coalesce(quality >= threshold, lit(False)).alias("kept"),
    )


def _fit_hierarchy(path_stats: DataFrame) -> tuple[DataFrame, float, float, float]:
    """Return the per-host totals, the corpus rate, and the host and path prior strengths.

    Each strength is the ratio of within-group to between-group variance. The variance components are estimated
    with an unbalanced nested ANOVA.
    """
    host_stats = path_stats.groupBy("at_host").agg(
        F.sum("path_n").alias("host_n"),
        F.sum("path_good").alias("host_good"),
        F.sum("squares").alias("squares"),
        count("*").alias("paths"),
        F.sum(col("path_good") ** 2 / col("path_n")).alias("by_path"),
        F.sum(col("path_n") ** 2).alias("path_pairs"),
    )
    host_stats, metrics = checkpoint_and_measure(
        host_stats,
        **{
            name: F.sum(name)
            for name in (
                "host_n",
                "host_good",
                "squares",
                "paths",
                "by_path",
                "path_pairs",
            )
        },
        hosts=count("*"),
        by_host=F.sum(col("host_good") ** 2 / col("host_n")),
        host_pairs=F.sum(col("host_n") ** 2),
        path_sizes=F.sum(col("path_pairs") / col("host_n")),
    )
    totals = {name: value or 0 for name, value in metrics.items()}
    num_docs = max(totals["host_n"], 1)

    def estimate_variance(sum_squares: float, weight: float) -> float:
        return max(sum_squares, 0) / weight if weight > 0.5 else 0.0

    def prior_strength(within: float, between: float) -> float:
        return min(
            max(within / between if between else math.inf, PRIOR_STRENGTH_RANGE[0]),
            PRIOR_STRENGTH_RANGE[1],
        )

    residual_var = estimate_variance(
        totals["squares"] - totals["by_path"], num_docs - totals["paths"]
    )
    path_var = estimate_variance(
        totals["by_path"]
        - totals["by_host"]
        - (totals["paths"] - totals["hosts"]) * residual_var,
        num_docs - totals["path_sizes"],
    )
    sampling_noise = (totals["hosts"] - 1) * residual_var + (
        totals["path_sizes"] - totals["path_pairs"] / num_docs
    ) * path_var
    host_var = estimate_variance(
        totals["by_host"] - totals["host_good"] ** 2 / num_docs - sampling_noise,
        num_docs - totals["host_pairs"] / num_docs,
    )
    corpus_rate = (totals["host_good"] + 1) / (totals["host_n"] + 2)
    host_totals = host_stats.select("at_host", "host_n", "host_good")
    return (
        host_totals,
        corpus_rate,
        prior_strength(residual_var + path_var, host_var),
        prior_strength(residual_var, path_var),
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _logit(rate: Column) -> Column:
    return log((rate + RATE_EPSILON) / (1 - rate + RATE_EPSILON))
