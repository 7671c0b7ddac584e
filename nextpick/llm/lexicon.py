"""Compute exact word counts for a corpus and map words to leaves of the window network's output tree.

Only frequent words (the *head*) get their own leaves and are broadcast. All other words (the *tail*) share one
leaf per word kind, and their counts stay in a table that grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, pmod, when

from nextpick.llm.batches import rebatch_by_text_size
from nextpick.llm.window_network import BRANCHES, WordTree
from nextpick.llm.words import Words
from nextpick.runtime import checkpoint

POOL_BYTES = 8 << 20

# The tree's first level encodes a word's kind: whether it is capitalized and whether it ends a sentence.
KINDS = BRANCHES
TERMINAL_PUNCTUATION = b".!?"

# Smoothing count for words absent from the corpus; lower than the count of any observed word.
UNSEEN_PSEUDOCOUNT = 0.5


class Lexicon(NamedTuple):
    """The head vocabulary: word ``keys`` by descending frequency and their ``leaves``. About 35 MB for 500,000 words.

    ``symbols`` maps each leaf to the network's input symbol; its last entry is the padding symbol.
    ``unseen_log_shares`` holds, for each kind, the log probability of an unseen word within that kind's shared leaf.
    """

    keys: pd.Index
    leaves: np.ndarray
    symbols: np.ndarray
    unseen_log_shares: np.ndarray
    levels: int
    log_shares: np.ndarray

    @property
    def tree(self) -> WordTree:
        """The word tree over all leaves."""
        return WordTree(self.levels, self.log_shares)

    def read(self, texts: pa.Array, padding: int) -> TokenStream:
        """Tokenize texts into one stream, with ``padding`` pad tokens between texts and at both ends."""
        words = Words.of(texts)
        keys = word_keys(words)
        rows = np.repeat(np.arange(len(texts)), words.counts)
        head_indices = self.keys.get_indexer(keys)
        positions = np.arange(len(rows)) + (rows + 1) * padding
        leaves = np.full(
            len(rows) + (len(texts) + 1) * padding, len(self.symbols) - 1, np.int32
        )
        leaves[positions] = np.where(
            head_indices < 0, keys % KINDS, self.leaves[head_indices]
        )
        return TokenStream(leaves, positions, rows, keys)


class TokenStream(NamedTuple):
    """Padded texts as one sequence of ``leaves``, with each word's position, source row and key."""

    leaves: np.ndarray
    places: np.ndarray
    rows: np.ndarray
    keys: np.ndarray


def word_keys(words: Words) -> np.ndarray:
    """Hash each word to a key such that ``key % KINDS`` is the word's kind."""
    is_capitalized = words.data[words.starts] - np.uint8(ord("A")) <= ord("Z") - ord(
        "A"
    )
    ends_sentence = np.isin(np.arange(256), list(TERMINAL_PUNCTUATION))[
        words.data[words.ends - 1]
    ]
    return (
        words.hashes().view(np.int64) & -KINDS
        | is_capitalized + np.uint8(2) * ends_sentence
    )


def build_lexicon(
    texts: DataFrame, max_words: int, embedded_words: int
) -> tuple[Lexicon, DataFrame, int]:
    """Return the lexicon, the checkpointed tail counts (``word`` key and ``uses``), and the corpus's total word count.

    The head holds at most ``max_words`` words, each seen at least twice. The ``embedded_words`` most frequent get
    their own input symbols; the rest use the symbol for their kind.
    """
    partial_counts = texts.mapInArrow(_count_words, "word long, uses long")
    counts = checkpoint(partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")))

    # Find the head's cutoff from a log-scale frequency histogram, which has at most a few hundred bins.
    kind_totals = (
        F.sum(when(pmod("word", KINDS) == kind, col("uses")).otherwise(0))
        for kind in range(KINDS)
    )
    histogram = (
        counts.groupBy(floor(8 * log2("uses")))
        .agg(F.min("uses"), count("*"), *kind_totals)
        .collect()
    )
    histogram = np.array(sorted(histogram, reverse=True), np.int64).reshape(
        -1, 3 + KINDS
    )
    min_counts = histogram[:, 1]
    words_per_bin = histogram[:, 2]
    bin_totals = histogram[:, 3:]
    is_head_bin = (np.cumsum(words_per_bin) <= max_words) & (min_counts > 1)
    in_head = col("uses") >= int(
        min_counts[is_head_bin].min(initial=np.iinfo(np.int64).max)
    )
    head = (
        counts.where(in_head)
        .toArrow()
        .sort_by([("uses", "descending"), ("word", "ascending")])
    )

    keys = np.asarray(head["word"])
    leaves = keys % KINDS
    for kind_mask in [leaves == kind for kind in range(KINDS)]:
        leaves[kind_mask] += KINDS * np.arange(1, kind_mask.sum() + 1)
    leaf_counts = np.bincount(leaves, head["uses"], KINDS).astype(np.float64)
    leaf_counts[:KINDS] = bin_totals[~is_head_bin].sum(axis=0) + UNSEEN_PSEUDOCOUNT

    symbols = np.append(np.arange(len(leaf_counts)) % KINDS, KINDS).astype(np.int32)
    symbols[leaves[:embedded_words]] = (
        KINDS + 1 + np.arange(min(embedded_words, len(keys)))
    )
    fields = (
        pd.Index(keys),
        np.append(leaves, 0).astype(np.int32),
        symbols,
        np.log(UNSEEN_PSEUDOCOUNT / leaf_counts[:KINDS]),
    )
    return (
        Lexicon(*fields, *WordTree.of(leaf_counts)),
        counts.where(~in_head),
        int(bin_totals.sum()),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pooled_batch in rebatch_by_text_size(batches, POOL_BYTES):
        keys = np.concatenate(
            [
                word_keys(Words.of(batch["text"]))
                for batch in rebatch_by_text_size([pooled_batch])
            ]
        )
        unique_keys, counts = np.unique(keys, return_counts=True)
        yield pa.record_batch({"word": unique_keys, "uses": counts})
