"""Shingle sets and their similarity sketches, for use inside tasks."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextpick.functions.matrices import counts_to_offsets, expand_run_lengths
from nextpick.llm.words import GOLDEN_GAMMA, Words, run_hashes, mix64

_EMPTY_BIN = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """Each text's distinct shingles as ascending 64-bit hashes, from ``bounds[t]`` up to ``bounds[t + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Runs of ``shingle_words`` words, with A to Z in lower case. A shorter text is a single shingle."""
        words = Words.of(pc.ascii_lower(texts))
        width = np.minimum(words.counts, shingle_words)
        counts = np.where(width > 0, words.counts - width + 1, 0)
        row, place = expand_run_lengths(counts)
        starts = words.bounds[row] + place
        hashes = run_hashes(words.hashes(), starts, starts + width[row])
        bounds = counts_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        distinct = place == 0
        distinct[1:] |= hashes[1:] != hashes[:-1]
        return cls(hashes[distinct], counts_to_offsets(distinct)[bounds])

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.bounds)

    def split(self) -> list[np.ndarray]:
        """One array per set."""
        return np.split(self.hashes, self.bounds[1:-1])


def similarity_sketches(sets: ShingleSets, bins: int) -> np.ndarray:
    """The fast similarity sketch of each set (Dahlgaard, Knudsen and Thorup, 2017), as 16 bits per bin.

    In each of the first ``bins`` passes, a fresh hash throws every element into one bin, and a bin keeps the
    least value of the earliest pass that reached it. Each later pass sends all elements to one bin in turn, so
    none can stay empty. A set leaves once its bins are full, after about ``size + bins * log(bins)`` throws.

    Two sketches agree in a bin with the probability of the sets' Jaccard similarity, and the number of agreeing
    bins obeys Chernoff bounds.
    """
    values = np.full((len(sets.sizes), bins), _EMPTY_BIN)
    elements = sets.hashes
    rows = np.flatnonzero(sets.sizes)
    sizes = sets.sizes[rows]
    origins = np.repeat(rows * bins, sizes)
    for throw in range(2 * bins):
        if not len(rows):
            break
        drawn = mix64(elements + np.uint64((throw + 1) * GOLDEN_GAMMA % (1 << 64)))
        target = (
            ((drawn >> 32) * np.uint64(bins) >> 32).view(np.int64)
            if throw < bins
            else throw - bins
        )
        np.minimum.at(
            values.ravel(),
            origins + target,
            drawn & np.uint64(0xFFFFFFFFFF) | np.uint64(throw << 40),
        )
        unfilled = values[rows].max(axis=1) == _EMPTY_BIN
        if not unfilled.all():
            stays = np.repeat(unfilled, sizes)
            elements = elements[stays]
            origins = origins[stays]
            rows = rows[unfilled]
            sizes = sizes[unfilled]
    return values.astype(np.uint16)
