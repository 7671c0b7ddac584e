"""Fit the pivots of a pivot-permutation index to a sample, and compare vectors by their pivot signatures."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from nextpick.functions.matrices import MAX_MATRIX_CELLS, expand_run_lengths

# Pivots per square root of the vector count. Roughly balances the costs of computing signatures and searching lists.
PIVOTS_PER_ROOT = 8
# Minimum number of unrelated sample vectors needed to estimate recall. Below it, all vectors share one posting list.
MIN_VECTORS_TO_FIT = 128
# Minimum batch size when multiplying vectors by the pivots, regardless of the pivot count.
VECTORS_PER_PRODUCT = 16
# Pivots shared by more than this fraction of a tile's pairs are counted with a matrix product instead of pair by pair.
COMMON_PIVOT_FRACTION = 1 / 64


@dataclass(frozen=True)
class PivotIndexConfig:
    """Settings for fitting an index to a sample of at most ``sample_bytes`` of distinct vectors.

    Up to ``probes`` sampled vectors get a synthetic neighbour exactly at the similarity threshold. The index is made
    as selective as possible while meeting the target ``recall`` on those pairs; closer pairs have higher recall.
    A signature has ``described`` pivots, or more if needed to meet the target. A small sample produces longer posting
    lists but does not reduce recall.
    """

    described: int = 32
    recall: float = 0.99
    probes: int = 2048
    sample_bytes: int = 64 << 20
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            self.described < 1
            or not 0 < self.recall <= 1
            or 2 * self.probes < MIN_VECTORS_TO_FIT
        ):
            raise ValueError(
                f"described must be positive, recall a share, and probes at least {MIN_VECTORS_TO_FIT // 2}."
            )


class Pivots(NamedTuple):
    """Fitted pivots and thresholds of a pivot-permutation index.

    A vector's signature is its ``described`` nearest ``points``, and it is added to the posting lists of the first
    ``listed``. Candidate pairs have at least ``shared`` pivots in common. Pivots are ranked by inner product minus
    their entry in ``offsets``.
    """

    points: np.ndarray
    offsets: np.ndarray
    described: int
    listed: int
    shared: int

    def describe(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's signature: the indices of its nearest pivots, nearest first."""
        signatures = []
        for chunk in _chunk_rows(unit_vectors, len(self.points)):
            scores = chunk @ self.points.T - self.offsets
            nearest = np.argpartition(scores, -self.described, axis=1)[
                :, -self.described :
            ]
            order = np.argsort(-np.take_along_axis(scores, nearest, axis=1), axis=1)
            signatures.append(
                np.take_along_axis(nearest, order, axis=1).astype(np.int32)
            )
        return np.vstack(signatures)


def choose_pivot_count(num_vectors: int) -> int:
    """Return the number of pivots to use for an index of ``num_vectors`` vectors."""
    return PIVOTS_PER_ROOT * math.isqrt(num_vectors)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length and cast to float32."""
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
    ).astype(np.float32)


def fit_pivots(
    sample: np.ndarray, num_vectors: int, min_cosine: float, config: PivotIndexConfig
) -> Pivots:
    """Fit an index for ``num_vectors`` vectors to a randomly ordered, L2-normalised ``sample`` of them.

    Each group of near-duplicates is reduced to one sample vector so that pivots do not concentrate there. The pivots
    are sample vectors, mean-centred to remove the component common to all vectors and then renormalised. Each pivot's
    offset is a high quantile of its own inner products, which roughly balances the posting list lengths.
    """
    leaders = sample[: config.probes]
    match_masks = (
        chunk @ leaders.T >= min_cosine for chunk in _chunk_rows(sample, len(leaders))
    )
    first_matches = [
        np.where(mask.any(axis=1), mask.argmax(axis=1), len(sample))
        for mask in match_masks
    ]
    sample = sample[np.concatenate([[], *first_matches]) >= np.arange(len(sample))]
    if len(sample) < MIN_VECTORS_TO_FIT:
        return Pivots(
            np.zeros((1, sample.shape[1]), np.float32), np.zeros(1, np.float32), 1, 1, 1
        )

    probes, pivot_candidates = np.split(sample, [min(config.probes, len(sample) // 2)])
    points = l2_normalize(
        pivot_candidates[: choose_pivot_count(num_vectors)] - sample.mean(axis=0)
    )
    signature_size = min(config.described, len(points))
    top_k = max(signature_size * len(probes) // len(points) // 2, 8)
    offsets = [
        np.partition(chunk @ probes.T, -top_k, axis=1)[:, -top_k]
        for chunk in _chunk_rows(points, len(probes))
    ]
    pivots, neighbours = Pivots(
        points, np.concatenate(offsets), signature_size, 1, 1
    ), _synthesize_neighbours(probes, min_cosine)

    while True:
        signature_pairs = zip(pivots.describe(probes), pivots.describe(neighbours))
        depths = [
            np.maximum(*np.intersect1d(*pair, return_indices=True)[1:]) + 1
            for pair in signature_pairs
        ]
        min_depths = np.array(
            [pair_depths.min(initial=pivots.described + 1) for pair_depths in depths]
        )
        # Split the false-negative budget evenly between pairs sharing no posting list and pairs sharing too few pivots.
        num_lists = int(
            np.quantile(min_depths, (1 + config.recall) / 2, method="higher")
        )
        if num_lists <= pivots.described:
            overlap = np.quantile(
                (min_depths <= num_lists) * list(map(len, depths)),
                1 - config.recall,
                method="lower",
            )
            return pivots._replace(listed=num_lists, shared=max(int(overlap), 1))
        pivots = pivots._replace(described=min(2 * pivots.described, len(points)))


def _synthesize_neighbours(probes: np.ndarray, cosine: float) -> np.ndarray:
    """Return a unit vector at the given cosine similarity to each probe, in the direction of its nearest other probe."""
    similarities = probes @ probes.T
    np.fill_diagonal(similarities, -np.inf)
    tangents = l2_normalize(
        probes[similarities.argmax(axis=1)] - similarities.max(axis=1)[:, None] * probes
    )
    return l2_normalize(cosine * probes + math.sqrt(max(1 - cosine**2, 0)) * tangents)


def _chunk_rows(rows: np.ndarray, num_columns: int) -> list[np.ndarray]:
    chunk_size = max(MAX_MATRIX_CELLS // max(num_columns, 1), VECTORS_PER_PRODUCT)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of ``left`` and ``right`` signatures. Negative entries are ignored."""
    right_order, (left_rows, left_cols) = np.argsort(right, axis=None), np.nonzero(
        left >= 0
    )
    pivots, pivot_idx, left_counts = np.unique(
        left[left_rows, left_cols], return_inverse=True, return_counts=True
    )
    start, end = (
        np.searchsorted(right.ravel()[right_order], pivots, side)
        for side in ("left", "right")
    )
    right_rows = right_order // right.shape[1]
    is_common = left_counts * (end - start) > COMMON_PIVOT_FRACTION * len(left) * len(
        right
    )

    entry, offset = expand_run_lengths(np.where(is_common, 0, end - start)[pivot_idx])
    counts = np.bincount(
        left_rows[entry] * len(right) + right_rows[start[pivot_idx[entry]] + offset],
        minlength=len(left) * len(right),
    )

    left_indicator, right_indicator = (
        np.zeros((is_common.sum(), len(side)), np.float32) for side in (left, right)
    )
    left_indicator[
        (np.cumsum(is_common) - 1)[pivot_idx[is_common[pivot_idx]]],
        left_rows[is_common[pivot_idx]],
    ] = 1
    entry, offset = expand_run_lengths((end - start)[is_common])
    right_indicator[entry, right_rows[start[is_common][entry] + offset]] = 1
    return (
        counts.reshape(len(left), -1).astype(np.float32)
        + left_indicator.T @ right_indicator
    )
