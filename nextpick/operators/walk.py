"""Weighted PageRank: the stationary distribution of a random walk over observed transitions, with teleportation.

Scores are proportional to the solution of ``rank = 1 + inflow(rank)``, found by fixed-point iteration. Each iteration
joins the ranks to their outgoing edges and sums the contributions per destination. To limit skew from hubs, incoming
edges are partially aggregated before the shuffle and outgoing edges are salted across several buckets.
"""

from __future__ import annotations

import math
from itertools import pairwise, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from nextpick.operators.examples import LABEL
from nextpick.operators.joins import ROWS_PER_SALT, lookup
from nextpick.runtime import checkpoint, checkpoint_and_measure, log

DAMPING = 0.85
TOLERANCE = 1e-10

# Iterations between checkpoints run as one query and reuse a single shuffle of the edges.
CHECKPOINT_INTERVAL = 6
RIDGE = 1e-14


def compute_pagerank(
    counts: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    edges_per_part: int = ROWS_PER_SALT,
) -> DataFrame:
    """Compute PageRank scores ``(content_id, share)`` from ``(content_id, next_content_id, transitions)``.

    Iterate until every article's remaining relative error, estimated from the last iteration's change, is within
    ``tolerance``.
    """
    counts = checkpoint(counts)
    articles = checkpoint(_articles(counts, edges_per_part))
    edges = checkpoint(_build_edges(counts, articles, damping))

    rank = col("rank")
    steps = range(CHECKPOINT_INTERVAL)
    rank_history = [*(col(f"before_{step}") for step in steps), rank]
    relative_deltas = [
        (current - previous) / rank for previous, current in pairwise(rank_history)
    ]
    inner_products = array(
        *(F.sum(a * b) for a, b in product(relative_deltas, repeat=2))
    )

    ranks = articles.withColumn("rank", lit(1.0))
    min_residual = math.inf
    # Each iteration scales the error by at most the damping factor, so past this limit only rounding error
    # could keep it above the tolerance.
    max_iterations = math.ceil(math.log(tolerance * 2**-128) / math.log(damping))
    for iteration in range(
        CHECKPOINT_INTERVAL, max_iterations + CHECKPOINT_INTERVAL, CHECKPOINT_INTERVAL
    ):
        for step in steps:
            ranks = _propagate_ranks(ranks.withColumn(f"before_{step}", rank), edges)
        ranks, metrics = checkpoint_and_measure(
            ranks,
            change=F.max(F.abs(relative_deltas[-1])),
            moved=F.sum(F.abs(rank - rank_history[-2])),
            total=F.sum(rank),
            products=inner_products,
        )
        if (metrics["change"] or 0) * damping / (1 - damping) <= tolerance:
            log.info("The walk settled after %d passes", iteration)
            return ranks.select(
                "content_id", (rank / lit(metrics["total"])).alias("share")
            )
        # Plain iteration always converges, so fall back to it unless the best residual so far has been halved.
        next_rank = (
            _extrapolate_ranks(rank_history[1:], metrics["products"])
            if metrics["moved"] < min_residual / 2
            else rank
        )
        ranks = ranks.select("content_id", "parts", next_rank.alias("rank"))
        min_residual = min(min_residual, metrics["moved"])
    raise ArithmeticError(f"A tolerance of {tolerance} is finer than the arithmetic.")


def _extrapolate_ranks(ranks: list[Column], inner_products: list[float]) -> Column:
    """Combine successive ``ranks`` to minimize the residual, given the ``inner_products`` of their deltas.

    This is reduced rank extrapolation. It removes the error components in closed subgraphs, which decay slowly
    under plain iteration.
    """
    gram = np.reshape(inner_products, (len(ranks), -1))
    weights = np.linalg.solve(
        gram / gram.trace() + RIDGE * np.eye(len(ranks)), np.ones(len(ranks))
    )
    corrections = (
        (rank - ranks[-1]) * weight
        for rank, weight in zip(ranks, (weights / weights.sum()).tolist())
    )
    return greatest(sum(corrections, ranks[-1]), lit(1.0))


def _articles(counts: DataFrame, edges_per_part: int) -> DataFrame:
    """Return every vertex with its weighted out-degree (``departures``) and number of salt buckets (``parts``)."""
    out_edges = counts.select("content_id", "transitions", lit(1).alias("edges"))
    by_article = out_edges.union(counts.select(LABEL, lit(0), lit(0))).groupBy(
        "content_id"
    )
    num_salts = floor(F.sum("edges") / edges_per_part) + 1
    return by_article.agg(
        F.sum("transitions").alias("departures"), num_salts.alias("parts")
    )


def _build_edges(counts: DataFrame, articles: DataFrame, damping: float) -> DataFrame:
    """Build salted edges weighted by damped transition probability (``chance``).

    A zero-weight self-loop on each article keeps it from being dropped during an iteration.
    """
    edges = lookup(counts, articles, "content_id").select(
        "content_id",
        pmod(xxhash64(LABEL), "parts").alias("part"),
        LABEL,
        (damping * col("transitions") / col("departures")).alias("chance"),
    )
    self_loops = articles.withColumns(
        {"part": lit(0), LABEL: col("content_id"), "chance": lit(0.0)}
    )
    return edges.unionByName(self_loops.drop("departures"), allowMissingColumns=True)


def _propagate_ranks(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one iteration to update ``rank``. Each article's self-loop preserves its ``parts`` and rank history."""
    history_cols = [name for name in ranks.columns if name.startswith("before_")]
    salt = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    salted_ranks = ranks.select("content_id", "rank", *history_cols, salt)
    by_destination = edges.join(
        salted_ranks.hint("shuffle_hash"), ["content_id", "part"]
    ).groupBy(col(LABEL).alias("content_id"))
    passthrough_aggs = (
        F.max(when(col("parts").isNotNull(), col(name))).alias(name)
        for name in ("parts", *history_cols)
    )
    return by_destination.agg(
        (1 + F.sum(col("chance") * col("rank"))).alias("rank"), *passthrough_aggs
    )
