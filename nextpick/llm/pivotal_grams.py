"""The pivotal prefix filter (Deng, Li and Feng, 2014) for words that are one edit apart, for use inside tasks.

A word's *prefix* is its three rarest bigrams, and its *pivots* are two of these that do not overlap. One edit spoils
at most one pivot. So of two near words, the one whose prefix ends in the rarer bigram has a pivot in the prefix of
the other. More exactly, either the edit comes after the first pivot, which then has the same position and the same
text before it in both words, or it comes before the second pivot, for which the same holds from the end.

A *list* therefore holds the words that agree in their first ``front`` or last ``back`` code points, up to and
including a bigram: those of one ``length`` that have it in their prefix, and the near lengths that have it as a pivot.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from nextpick.functions.matrices import (
    MAX_MATRIX_CELLS,
    counts_to_offsets,
    expand_run_lengths,
)
from nextpick.llm.words import RunHasher, mix64

GRAM_SIZE = 2
NUM_PIVOTS = 2
PREFIX_LENGTH = GRAM_SIZE + 1
MIN_WORD_LENGTH = GRAM_SIZE * NUM_PIVOTS

# Bigrams are counted in this many cells. Those that share a cell only share their rank.
GRAM_CELLS = 1 << 18

# A list that would give more candidates than this for each of its entries is split further.
CANDIDATES_PER_ENTRY = 2


class WordCodePoints(NamedTuple):
    """The code points of some words. Word ``w`` has those from ``bounds[w]`` up to ``bounds[w + 1]``."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> WordCodePoints:
        """Decode a column of words that are not null."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), ""
        )[0].as_py()
        return cls(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"),
            counts_to_offsets(np.asarray(pc.utf8_length(words))),
        )

    def grams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word, position and cell of every bigram."""
        word, position = expand_run_lengths(np.diff(self.bounds) - GRAM_SIZE + 1)
        first = self.bounds[word] + position
        cells = (
            mix64(self.points[first].astype(np.uint64) << 32 | self.points[first + 1])
            % GRAM_CELLS
        )
        return word, position, cells.view(np.int64)

    def hasher(self) -> RunHasher:
        """Hashes any run of the code points."""
        return RunHasher(mix64(self.points + np.uint64(1)))


class Postings(NamedTuple):
    """Words on lists. A pivot's ``limit`` is above the position of any edit that it answers for; the others' is 0."""

    word: np.ndarray
    length: np.ndarray
    front: np.ndarray
    back: np.ndarray
    limit: np.ndarray

    def take(self, rows: np.ndarray) -> Postings:
        """The chosen entries."""
        return self._make(column[rows] for column in self)

    def lists(self, bounds: np.ndarray, hasher: RunHasher) -> np.ndarray:
        """A 64-bit name of each entry's list."""
        start = bounds[self.word]
        end = bounds[self.word + 1]
        sizes = mix64((self.length.astype(np.int64) << 32 | self.front).view(np.uint64))
        return (
            mix64(hasher(start, start + self.front) + sizes)
            + hasher(end - self.back, end)
        ).view(np.int64)


def choose_pivots(positions: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each row of bigrams at ascending ``positions``, those of the lightest ``PIVOTS`` that do not overlap.

    ``lightest`` is the least weight of as many bigrams as have been placed, if each bigram is the last of them.
    """
    fits = positions[:, None, :] + GRAM_SIZE <= positions[:, :, None]
    lightest = weights
    steps = []
    for _ in range(NUM_PIVOTS - 1):
        before = np.where(fits, lightest[:, None, :], np.inf)
        steps.append(before.argmin(axis=2))
        lightest = weights + before.min(axis=2)
    chosen = [lightest.argmin(axis=1)]
    for step in reversed(steps):
        chosen.insert(0, step[np.arange(len(step)), chosen[0]])
    return np.take_along_axis(positions, np.column_stack(chosen), axis=1)


def build_postings(
    words: WordCodePoints, uses: np.ndarray, ranks: np.ndarray
) -> tuple[Postings, np.ndarray]:
    """The entries of all words, and the rank at which each word's prefix ends. ``uses`` and ``ranks`` are per cell."""
    (word, position, cell), lengths = words.grams(), np.diff(words.bounds)
    order = np.argsort(word * GRAM_CELLS + ranks[cell], kind="stable")
    prefix = order[position < PREFIX_LENGTH].reshape(-1, PREFIX_LENGTH)
    last_rank = ranks[cell[prefix[:, -1]]]
    prefix.sort(axis=1)
    first, second = choose_pivots(position[prefix], uses[cell[prefix]]).T

    # An edit adds at most two bigrams, which may push one that ties with the end of the prefix just beyond it.
    probed = order[
        (position < PREFIX_LENGTH + GRAM_SIZE) & (ranks[cell[order]] <= last_rank[word])
    ]
    own = word[probed]
    at = position[probed]
    everyone = np.arange(len(lengths))
    kinds = [
        (own, lengths[own], at + GRAM_SIZE, 0, 0),
        (own, lengths[own], 0, lengths[own] - at, 0),
    ]
    for length in (lengths - 1, lengths, lengths + 1):
        kinds.append((everyone, length, first + GRAM_SIZE, 0, lengths + 1))
        kinds.append((everyone, length, 0, lengths - second, first + GRAM_SIZE))
    entries = Postings(
        *np.hstack([np.broadcast_arrays(*kind) for kind in kinds], dtype=np.int32)
    )
    return entries.take(entries.front + entries.back <= entries.length), last_rank


def generate_candidates(
    words: WordCodePoints, entries: Postings, lists: np.ndarray
) -> Iterator[tuple[Postings, Postings]]:
    """Pivots, each beside another entry of its list. Every near pair of a list comes once within the pivot's limit.

    The edit lies between ``front`` and ``back``, so one half of that stretch is untouched as well. A crowded list is
    split by either half, again and again, which keeps the candidates in proportion to the entries and the links.
    """
    hasher = words.hasher()
    while len(lists):
        lists, is_pivot = pd.factorize(lists)[0], entries.limit > 0
        pivots, others = (
            np.bincount(lists, side).astype(np.int64) for side in (is_pivot, ~is_pivot)
        )
        free = entries.length - entries.front - entries.back
        crowded = (pivots * others > CANDIDATES_PER_ENTRY * (pivots + others))[
            lists
        ] & (free > 1)

        asking = np.flatnonzero(is_pivot & ~crowded)
        asked = np.flatnonzero(~is_pivot)
        asked = asked[np.argsort(lists[asked])]
        starts = counts_to_offsets(others)[lists[asking]]
        partners = others[lists[asking]]
        portion = np.cumsum(partners * (free[asking] + 1)) // MAX_MATRIX_CELLS
        for some in np.split(
            np.arange(len(asking)), np.flatnonzero(np.diff(portion)) + 1
        ):
            pivot, place = expand_run_lengths(partners[some])
            yield entries.take(asking[some][pivot]), entries.take(
                asked[starts[some][pivot] + place]
            )

        entries = entries.take(crowded)
        parents = lists[crowded]
        free = free[crowded]
        middle = entries.front + free // 2
        early_edit = entries._replace(
            back=entries.back + free - free // 2,
            limit=np.minimum(entries.limit, middle),
        )
        entries = Postings(*np.hstack([entries._replace(front=middle), early_edit]))
        lists = entries.lists(words.bounds, hasher) + np.tile(parents, 2)


def one_edit_apart(
    words: WordCodePoints, pivots: Postings, others: Postings
) -> np.ndarray:
    """Whether the words differ by exactly one edit between ``front`` and ``back``, which starts below the ``limit``."""
    (start, end), (other_start, other_end) = (
        words.bounds[[own.word, own.word + 1]] for own in (pivots, others)
    )
    shorter = (
        np.minimum(end - start, other_end - other_start) - pivots.front - pivots.back
    )

    def agreeing(
        first: np.ndarray, other_first: np.ndarray, direction: int, most: np.ndarray
    ) -> np.ndarray:
        (pair, step), counts = expand_run_lengths(most), most.copy()
        differs = (
            words.points[first[pair] + direction * step]
            != words.points[other_first[pair] + direction * step]
        )
        np.minimum.at(counts, pair[differs], step[differs])
        return counts

    # With a repeated letter, the common beginning may reach into the common end, and so up to the limit.
    ahead = agreeing(
        start + pivots.front, other_start + pivots.front, 1, shorter + (pivots.back > 0)
    )
    behind = agreeing(end - pivots.back - 1, other_end - pivots.back - 1, -1, shorter)
    near = np.where(
        end - start == other_end - other_start,
        ahead + behind == shorter - 1,
        ahead + behind >= shorter,
    )
    return near & (pivots.front + ahead < pivots.limit)
