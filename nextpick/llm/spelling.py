"""Group the spelling variants in a corpus: words at edit distance 1 from a much more frequent word.

The vocabulary stays distributed. Words are indexed into the posting lists of :mod:`~nextpick.llm.pivotal_grams`, a
single shuffle co-locates each list, and tasks emit only verified matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    translate,
    when,
    xxhash64,
)

from nextpick.llm.batches import group_start_mask, rebatch_by_group
from nextpick.llm.documents import doc_id, text
from nextpick.llm.pivotal_grams import (
    GRAM_CELLS,
    MIN_WORD_LENGTH,
    Postings,
    WordCodePoints,
    generate_candidates,
    one_edit_apart,
    build_postings,
)
from nextpick.operators.joins import lookup
from nextpick.operators.reduction import sum_over_partitions
from nextpick.runtime import checkpoint, checkpoint_and_measure

LETTER_RUN_PATTERN = r"[A-Za-zÀ-ÿ]+"
ALPHABET = "abcdefghijklmnopqrstuvwxyz"

MIN_LENGTH = 5
MIN_OCCURRENCES = 3
FORM_RATIO = 2

# Longer posting lists are split into pivot and non-pivot blocks, and each pair of blocks is compared in one task.
BLOCK_ROWS = 1 << 16
WORDS_PER_TASK = 1 << 17

_POSTING_SIZE_FIELDS = Postings._fields[1:]


def extract_letter_runs(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, word)`` for every run of Latin-1 letters in the full texts, lowercasing only A to Z."""
    lowercased = translate(text(), ALPHABET.upper(), ALPHABET)
    return docs.select(
        doc_id(),
        explode(regexp_extract_all(lowercased, lit(LETTER_RUN_PATTERN), 0)).alias(
            "word"
        ),
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_uses: int = MIN_OCCURRENCES,
    form_ratio: float = FORM_RATIO,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each ``word`` meeting ``min_length`` and ``min_uses``.

    ``n`` is the word's row count, including duplicates, and ``n_near`` is the number of words at Levenshtein distance
    1. The most frequent of these is its canonical ``form``, with count ``form_n``, provided it is at least
    ``form_ratio`` times as frequent as the word. Ties go to the first in code point order. ``root`` is the word
    reached by following ``form`` transitively.

    Words may be of any script and length; lengths and edits are measured in code points. Null and empty words are
    dropped, so null and empty texts add nothing. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if min_length < MIN_WORD_LENGTH or form_ratio <= 1:
        raise ValueError(
            f"min_length must be at least {MIN_WORD_LENGTH}, and form_ratio above 1."
        )
    eligible_words = occurrences.select(col("word").cast("string")).filter(
        length("word") >= min_length
    )
    word_counts = (
        eligible_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_uses)
    )
    word_counts, metrics = checkpoint_and_measure(word_counts, words=count("*"))

    # Assign node ids by descending frequency, then word, so a word's preferred neighbour has the smallest id.
    num_partitions = max(
        occurrences.sparkSession.sparkContext.defaultParallelism,
        metrics["words"] // WORDS_PER_TASK,
    )
    sorted_words = word_counts.repartitionByRange(
        num_partitions, desc("n"), "word"
    ).sortWithinPartitions(desc("n"), "word")
    vocab = checkpoint(sorted_words.withColumn("node", monotonically_increasing_id()))
    matches_by_node = _search_posting_lists(
        _build_inverted_index(vocab), block_rows
    ).groupBy("node")
    neighbour_stats = matches_by_node.agg(
        F.sum("links").alias("n_near"), F.min("best").alias("best")
    )

    candidates = lookup(
        vocab.join(neighbour_stats, "node", "left"),
        vocab.toDF("form", "form_n", "best"),
        "best",
    )
    form_cols = {
        name: when(col("form_n") >= form_ratio * col("n"), col(name))
        for name in ("form", "form_n")
    }
    word_forms = checkpoint(
        candidates.withColumns(form_cols).fillna(0, "n_near").drop("node", "best")
    )
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _build_inverted_index(vocab: DataFrame) -> DataFrame:
    """Return the postings of a checkpointed vocabulary, with their ``list`` key and the word prefix's ``last_rank``."""

    def count_grams(batches: Iterator[pa.RecordBatch], _: None) -> np.ndarray:
        batch_buckets = (
            WordCodePoints.of(batch["word"]).grams()[2] for batch in batches
        )
        return sum(
            (np.bincount(buckets, minlength=GRAM_CELLS) for buckets in batch_buckets),
            np.zeros(GRAM_CELLS),
        )

    gram_counts = sum_over_partitions(
        vocab.select("word"), count_grams, None, GRAM_CELLS
    )
    gram_stats_bc = vocab.sparkSession.sparkContext.broadcast(
        (gram_counts, np.argsort(np.argsort(gram_counts, kind="stable")))
    )

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code_points = WordCodePoints.of(batch["word"])
            postings, last_rank = build_postings(code_points, *gram_stats_bc.value)
            columns = {
                name: batch[name].take(postings.word) for name in ("word", "node")
            }
            columns["last_rank"] = last_rank[postings.word].astype(np.int32)
            columns["list"] = postings.lists(code_points.bounds, code_points.hasher())
            yield pa.record_batch(
                columns | dict(zip(_POSTING_SIZE_FIELDS, postings[1:]))
            )

    schema = "word string, node long, last_rank int, list long, " + ", ".join(
        f"`{name}` int" for name in _POSTING_SIZE_FIELDS
    )
    return vocab.select("word", "node").mapInArrow(generate_postings, schema)


def _search_posting_lists(postings: DataFrame, block_rows: int) -> DataFrame:
    """Return partial aggregates ``(node, links, best)`` for matched words: neighbour count and smallest neighbour id."""
    is_pivot = col("limit") > 0
    block_counts = (ceil(count_if(side) / block_rows) for side in (is_pivot, ~is_pivot))
    grid_sizes = (
        postings.groupBy("list")
        .agg(*block_counts)
        .toDF("list", "rows", "columns")
        .filter("rows * columns > 1")
    )
    num_rows = coalesce("rows", lit(1))
    num_cols = coalesce("columns", lit(1))
    salt = xxhash64("node")
    row_tiles = sequence(
        pmod(salt, num_rows) * num_cols, (pmod(salt, num_rows) + 1) * num_cols - 1
    )
    col_tiles = sequence(pmod(salt, num_cols), num_rows * num_cols - 1, num_cols)
    tiled = lookup(postings, grid_sizes, "list").withColumn(
        "tile", explode(when(is_pivot, row_tiles).otherwise(col_tiles))
    )
    tiled = tiled.withColumn("list", xxhash64("list", "tile")).select(postings.columns)

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["list"]):
            words = WordCodePoints.of(batch["word"])
            node = np.asarray(batch["node"])
            rank = np.asarray(batch["last_rank"])
            batch_postings = Postings(
                np.arange(batch.num_rows),
                *(np.asarray(batch[name]) for name in _POSTING_SIZE_FIELDS),
            )
            match_counts = np.zeros_like(node)
            best_neighbour = np.full_like(node, np.iinfo(node.dtype).max)
            for pivots, non_pivots in generate_candidates(
                words, batch_postings, np.cumsum(group_start_mask(batch, ["list"]))
            ):
                left, right = pivots.word, non_pivots.word
                is_ordered = np.where(
                    rank[left] == rank[right],
                    node[left] < node[right],
                    rank[left] < rank[right],
                )
                is_match = one_edit_apart(
                    words, pivots.take(is_ordered), non_pivots.take(is_ordered)
                )
                edges = np.stack(
                    [left[is_ordered][is_match], right[is_ordered][is_match]]
                )
                np.add.at(match_counts, edges.ravel(), 1)
                np.minimum.at(best_neighbour, edges.ravel(), node[edges[::-1].ravel()])
            yield pa.record_batch(
                {"node": node, "links": match_counts, "best": best_neighbour}
            ).filter(match_counts > 0)

    return (
        tiled.repartition("list")
        .sortWithinPartitions("list")
        .mapInArrow(find_neighbours, "node long, links long, best long")
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for words that have a form. Pointer jumping doubles the resolved depth on each pass."""
    roots = word_forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        joined = lookup(roots, roots.toDF("root", "further"), "root")
        joined, metrics = checkpoint_and_measure(joined, moved=count("further"))
        roots = joined.select("word", coalesce("further", "root").alias("root"))
        if not metrics["moved"]:
            return roots
