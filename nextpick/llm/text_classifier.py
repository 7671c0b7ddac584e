"""A linear text quality classifier over hashed n-grams, trained on a bounded sample of labelled documents.

Spark counts the byte trigrams, words and word bigrams in each class. As in Wang and Manning (2012), each n-gram is
scored by the log-count ratio between the two classes. A logistic regression then combines the mean score per n-gram
type, trigram novelty, and ratios that capture character usage (such as all caps) and repetition. Training features
are computed out of fold, so the model relies on n-grams only to the extent that they generalise.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, pmod, xxhash64

from nextpick.functions.matrices import to_list_array, to_matrix
from nextpick.llm.batches import rebatch_by_text_size
from nextpick.llm.documents import doc_id, text
from nextpick.llm.words import (
    GOLDEN_GAMMA,
    WORD_PATTERN,
    Words,
    binary_column,
    raw_bytes,
)
from nextpick.operators.reduction import FAN_IN, sum_over_partitions
from nextpick.runtime import checkpoint, checkpoint_and_measure

NGRAM_TYPES = ("trigrams", "words", "word pairs")
HASH_BITS = 17
HASH_BUCKETS = 1 << HASH_BITS
NUM_FOLDS = 2

# ASCII character classes. All other bytes, mostly lowercase letters, fall into an implicit default class.
CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"!?",
    b"#$%&*+<=>@\\^_`|~",
)
NUM_FEATURES = len(NGRAM_TYPES) + 1 + len(CHARACTER_CLASSES) + 2

# Added to the byte and word counts in the denominators to damp the ratios of very short texts.
SMOOTHING_BYTES = 40
SMOOTHING_WORDS = 8

# One in DECOY_ODDS positive examples also yields a synthetic negative, Caesar-shifted by DECOY_SHIFT letters.
DECOY_ODDS = 8
DECOY_SHIFT = 11

MAX_LABELS = 100_000
RIDGE_PENALTY = 0.01
NEWTON_TOLERANCE = 1e-9


class TextClassifier(NamedTuple):
    """A fitted text quality model.

    ``tables`` (2 MB) holds the per-bucket log-count ratios for each n-gram type, followed by the trigram novelty
    scores. The last element of ``weights`` is the bias.
    """

    tables: np.ndarray
    weights: np.ndarray

    def logits(self, texts: pa.Array) -> pa.Array:
        """Return the log-odds that each text is high quality, or null for texts with no words."""
        words = Words.of(texts)
        logits = (text_features(texts, words, self.tables) * self.weights[:-1]).sum(
            axis=1
        ) + self.weights[-1]
        return pa.array(logits, mask=words.counts == 0)


def text_features(texts: pa.Array, words: Words, tables: np.ndarray) -> np.ndarray:
    """Return a row of ``NUM_FEATURES`` length-normalised features per text.

    The features are the mean n-gram score from each of the ``tables``, and the proportions of each character class,
    of consecutive duplicate words, and of repeated word bigrams.
    """
    (data, byte_offsets), hashes = raw_bytes(texts), words.hashes()
    trigrams, unigrams, bigrams = _ngram_buckets(
        data, byte_offsets, hashes, words.bounds
    )
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, start=1):
        class_lookup[list(characters)] = class_id
    byte_classes = class_lookup.take(data)
    byte_totals = [
        np.diff(np.searchsorted(np.flatnonzero(byte_classes == class_id), byte_offsets))
        for class_id in np.unique(class_lookup)[1:]
    ]
    byte_totals += [
        _sums(table.take(trigrams), byte_offsets) for table in tables[[0, -1]]
    ]

    row_idx = np.repeat(np.arange(len(texts)), words.counts)
    bigram_starts = np.flatnonzero(row_idx[1:] == row_idx[:-1])
    first = hashes[bigram_starts]
    second = hashes[bigram_starts + 1]
    row_idx = row_idx[bigram_starts]
    bigram_keys = np.sort(
        row_idx << 40 | ((first * np.uint64(3) + second) >> 24).view(np.int64)
    )
    duplicate_rows = [
        row_idx[first == second],
        bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] >> 40,
    ]
    word_totals = [np.bincount(rows, minlength=len(texts)) for rows in duplicate_rows]
    word_totals += [
        _sums(table.take(buckets), words.bounds)
        for table, buckets in zip(tables[1:], (unigrams, bigrams))
    ]

    byte_features = [
        total / (np.diff(byte_offsets) + SMOOTHING_BYTES) for total in byte_totals
    ]
    return np.column_stack(
        byte_features
        + [total / (words.counts + SMOOTHING_WORDS) for total in word_totals]
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    reject_unfamiliar: bool = True,
) -> TextClassifier:
    """Fit the classifier on the full texts of at most ``max_labels`` labelled ids, sampled by hash.

    Null labels and texts with no words are ignored, and multiple labels for an id are averaged. With
    ``reject_unfamiliar``, corrupted copies of some positive examples are added as synthetic negatives. The classifier
    then also rejects types of junk absent from the labels, but needs positive examples of every language to be kept.
    """
    valid_labels = labels.select(doc_id(), col("quality").cast("double")).dropna()
    targets = valid_labels.groupBy("doc_id").agg(avg("quality").alias("target"))
    targets, metrics = checkpoint_and_measure(targets, ids=count("*"))
    sample_key = pmod(xxhash64("doc_id"), lit(max(metrics["ids"], 1)))
    sampled_targets = (
        targets.filter(sample_key < max_labels)
        .orderBy(sample_key, "doc_id")
        .limit(max_labels)
    )

    needs_negative = (
        lit(reject_unfamiliar)
        & (col("target") > 0.5)
        & (F.hash("doc_id", lit(1)) % DECOY_ODDS == 0)
    )
    sampled_targets = sampled_targets.withColumns(
        {"fold": pmod(F.hash("doc_id"), NUM_FOLDS), "decoy": needs_negative}
    )
    sample = (
        docs.select(doc_id(), text())
        .join(broadcast(sampled_targets), "doc_id")
        .filter(col("text").rlike(WORD_PATTERN))
    )
    sample = checkpoint(sample).coalesce(FAN_IN)
    tables = _fit_evidence_tables(sample)

    examples = (
        _held_out_features(sample, tables)
        .groupBy("doc_id", "target")
        .agg(F.min("features").alias("features"))
    )
    examples = examples.toArrow().sort_by(
        [("doc_id", "ascending"), ("target", "ascending")]
    )
    features = (
        to_matrix(examples["features"])
        if examples.num_rows
        else np.empty((0, NUM_FEATURES))
    )
    # Add one positive example with all-zero features so a classifier trained without labels accepts everything.
    inputs = np.column_stack(
        [np.vstack([features, np.zeros(NUM_FEATURES)]), np.ones(len(features) + 1)]
    )
    weights = _fit_logistic_regression(
        inputs, np.append(np.asarray(examples["target"]), 1.0)
    )
    return TextClassifier(tables.mean(axis=0), weights)


def _ngram_buckets(
    data: np.ndarray,
    byte_offsets: np.ndarray,
    hashes: np.ndarray,
    word_offsets: np.ndarray,
) -> list:
    """Return the hash bucket of the n-gram ending at each byte or word, per n-gram type. N-grams never span texts."""

    def lag(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        shifted = np.pad(values, (1, 0))
        shifted[offsets] = 0
        return shifted[:-1]

    prev_bytes = lag(data, byte_offsets)
    trigrams = (
        lag(prev_bytes, byte_offsets).astype(np.uint32) << 8 | prev_bytes
    ) << 8 | data
    trigrams = trigrams * np.uint32(GOLDEN_GAMMA >> 32) >> 32 - HASH_BITS
    bigrams = lag(hashes, word_offsets) * np.uint64(GOLDEN_GAMMA) + hashes
    return [
        trigrams.astype(np.int64),
        *((ngrams >> 64 - HASH_BITS).view(np.int64) for ngrams in (hashes, bigrams)),
    ]


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def _fit_evidence_tables(sample: DataFrame) -> np.ndarray:
    """Compute the n-gram score tables for each fold. Texts are weighted equally, regardless of length."""
    shape = NUM_FOLDS, 2, len(NGRAM_TYPES), HASH_BUCKETS

    def count_ngrams(batches: Iterator[pa.RecordBatch], _: None) -> np.ndarray:
        counts = np.zeros(shape)
        for fold, batch in _split_by_fold(batches):
            (data, byte_offsets), words, targets = (
                raw_bytes(batch["text"]),
                Words.of(batch["text"]),
                batch["target"],
            )
            for ngram_type, buckets in enumerate(
                _ngram_buckets(data, byte_offsets, words.hashes(), words.bounds)
            ):
                sizes = words.counts if ngram_type else np.diff(byte_offsets)
                for label, weights in enumerate(
                    [1 - np.asarray(targets), np.asarray(targets)]
                ):
                    counts[fold, label, ngram_type] += np.bincount(
                        buckets, np.repeat(weights / sizes, sizes), HASH_BUCKETS
                    )
        return counts.ravel()

    counts = sum_over_partitions(
        sample, count_ngrams, None, int(np.prod(shape)), np.float32
    ).reshape(shape)
    # Scale frequencies relative to a uniform distribution over the buckets, then apply add-one smoothing.
    neg_freq, pos_freq = (
        1 + HASH_BUCKETS * counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    ).swapaxes(0, 1)
    return np.hstack(
        [np.log(pos_freq / neg_freq), 1 / pos_freq[:, :1]], dtype=np.float32
    )


def _held_out_features(sample: DataFrame, tables: np.ndarray) -> DataFrame:
    """Return ``(doc_id, target, features)`` for each text and synthetic negative, using out-of-fold tables."""
    tables_bc = sample.sparkSession.sparkContext.broadcast(tables)
    shift_table = np.arange(256, dtype=np.uint8)
    for letters in (slice(ord("a"), ord("z") + 1), slice(ord("A"), ord("Z") + 1)):
        shift_table[letters] = np.roll(shift_table[letters], -DECOY_SHIFT)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, batch in _split_by_fold(batches):
            originals = batch.filter(batch["decoy"])
            data, offsets = raw_bytes(originals["text"])
            negatives = binary_column(shift_table[data], offsets).cast(
                batch["text"].type
            )
            is_changed = pc.not_equal(negatives, originals["text"])
            texts = pa.concat_arrays([batch["text"], negatives.filter(is_changed)])
            features = text_features(
                texts, Words.of(texts), tables_bc.value[(fold + 1) % NUM_FOLDS]
            )
            ids = pa.concat_arrays(
                [batch["doc_id"], originals["doc_id"].filter(is_changed)]
            )
            targets = np.pad(batch["target"], (0, len(ids) - batch.num_rows))
            yield pa.record_batch(
                {"doc_id": ids, "target": targets, "features": to_list_array(features)}
            )

    return sample.mapInArrow(
        extract_features, "doc_id long, target double, features array<double>"
    )


def _split_by_fold(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in rebatch_by_text_size(batches):
        folds = np.asarray(batch["fold"])
        yield from ((fold, batch.filter(folds == fold)) for fold in np.unique(folds))


def _fit_logistic_regression(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits).sum()
            - targets @ logits
            + RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(inputs.shape[1])
    while True:
        probs = np.exp(-np.logaddexp(0, -inputs @ weights))
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (probs - targets) + RIDGE_PENALTY * weights
        )
        prev_loss = loss(weights)
        while loss(weights - step) > prev_loss:
            step /= 2
        weights -= step
        if not prev_loss - loss(weights) > NEWTON_TOLERANCE * prev_loss:
            return weights
