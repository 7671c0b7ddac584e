"""Deduplicate long passages with a sparse suffix array (Grabowski and Raniszewski, 2015).

A *window* is a sequence of ``min_words`` words. Its *anchor* is the position of its minimiser, or *seed*: the n-gram
of ``seed_words`` words with the smallest hash. Identical windows have their anchors at the same offset, so only the
suffixes at anchors, about one in sixteen, are kept. Suffixes with a repeated seed are sorted and compared with their
neighbours, and matches are extended to the left and right of the seed until they cover a window.

Text with a short period has an anchor in every period. Each such *run* of anchors with the same seed is counted and
joined as a single row, and its identical suffixes are collapsed into the first one before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_set,
    floor,
    inline,
    log2,
    pmod,
    posexplode,
    xxhash64,
)

from nextpick.functions.matrices import (
    counts_to_offsets,
    expand_run_lengths,
    explode_lists,
)
from nextpick.llm.batches import (
    group_start_mask,
    rebatch_by_text_size,
    rebatch_by_group,
)
from nextpick.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, key_columns, text
from nextpick.llm.spans import find_duplicate_spans, remove_spans
from nextpick.llm.words import (
    Words,
    binary_column,
    pack_rows,
    raw_bytes,
    run_hashes,
    mix64,
    unpack_rows,
)
from nextpick.operators.joins import lookup
from nextpick.runtime import checkpoint

MIN_WORDS = 50
SEED_WORDS = 20
SLICE_ROWS = 1024
SUFFIXES_PER_BATCH = 1 << 14

# ``left`` and ``right`` hold 32-bit hashes of the words on either side of the seed, nearest first. An anchor's windows
# start ``least_left`` to ``most_left`` words before it. ``echoes`` counts the following windows that duplicate them.
_SUFFIX_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, position int, seed long, slices int, least_left int, most_left int, echoes int, "
    "left binary, right binary"
)
_SLICE_KEY = ("seed", "slice")
_SPANS_SCHEMA = "array<struct<start: int, end: int, digest: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that has an earlier occurrence, ordered by id and position.

    Words are compared by hash, case-sensitively and ignoring whitespace. ``seed_words`` and ``slice_rows`` only affect
    performance. The suffixes of a frequent seed are sorted in slices of about ``slice_rows`` rows, and the first
    occurrences within each slice are then compared across slices.

    Returns every row with its updated ``text``, ``removed_words`` and ``removed_spans``, as described in
    :func:`~nextpick.llm.spans.remove_spans`; other columns pass through. Null, empty and short texts are unchanged.
    Texts are not truncated, and a fully duplicated text becomes empty. Null ids sort last. Rows with the same id and
    text are treated as one document and get the same result; other ties on id are broken by a hash of the text.
    Empty input returns an empty DataFrame.
    """
    if not 1 <= seed_words < min_words:
        raise ValueError("seed_words must be at least 1 and below min_words.")
    texts = docs.select(*key_columns(), text())
    marked_texts = lookup(
        texts,
        _mark_recurring_anchors(texts, min_words, seed_words, slice_rows),
        DOC_KEY,
        "inner",
    )

    def generate_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield from _extract_suffixes(batch, min_words, seed_words)

    def match_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _SLICE_KEY):
            yield from _find_matching_spans(batch, min_words)

    suffixes = marked_texts.mapInArrow(generate_suffixes, _SUFFIX_SCHEMA)
    # Salt by position range so nearby anchors with the same seed share a slice, where their spans are merged.
    salt = xxhash64(*DOC_KEY, floor(col("position") / slice_rows))
    partitioned = suffixes.withColumn("slice", pmod(salt, "slices")).repartition(
        *_SLICE_KEY
    )
    suffix_array = partitioned.distinct().sortWithinPartitions(*_SLICE_KEY, "right")
    matches = checkpoint(
        suffix_array.mapInArrow(
            match_suffixes, f"{DOC_KEY_SCHEMA}, core long, spans {_SPANS_SCHEMA}"
        )
    )

    within_slice_spans = (
        matches.filter(col("core").isNull())
        .select(*DOC_KEY, inline("spans"))
        .drop("digest")
    )
    candidates = matches.filter(col("core").isNotNull())
    repeated_cores = checkpoint(
        candidates.groupBy("core").count().filter(col("count") > 1)
    )
    cross_slice_spans = find_duplicate_spans(
        checkpoint(
            candidates.join(repeated_cores, "core").select(*DOC_KEY, inline("spans"))
        )
    )
    return remove_spans(docs, within_slice_spans.unionByName(cross_slice_spans))


class _Anchors(NamedTuple):
    """The anchors of a batch of texts, in position order, with each anchor's first and last window.

    ``runs`` holds offsets into the anchors where the seed or text changes; ``bounds`` holds per-text offsets into runs.
    """

    positions: np.ndarray
    seeds: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray
    runs: np.ndarray
    bounds: np.ndarray


def _find_anchors(
    words: Words, hashes: np.ndarray, min_words: int, seed_words: int
) -> _Anchors:
    seed_starts = np.arange(max(len(hashes) - seed_words + 1, 0))
    seeds = run_hashes(hashes, seed_starts, seed_starts + seed_words)

    # Pack the position into the low 32 bits so the sliding minimum also gives the argmin, leftmost on ties.
    minima = (seeds >> 32 << 32) | seed_starts.view(np.uint64)
    width = 1
    seeds_per_window = min_words - seed_words + 1
    while width < seeds_per_window:
        step = min(width, seeds_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    row, offset = expand_run_lengths(np.maximum(words.counts - min_words + 1, 0))
    windows = words.bounds[row] + offset
    window_anchors = (minima[windows] & np.uint64(0xFFFFFFFF)).view(np.int64)
    first = np.flatnonzero(np.diff(window_anchors, prepend=-1))
    last = np.flatnonzero(np.diff(window_anchors, append=-1))
    positions = window_anchors[first]
    seeds = seeds[positions].view(np.int64)
    doc_offsets = np.searchsorted(positions, words.bounds)
    run_offsets = np.union1d(np.flatnonzero(seeds[1:] != seeds[:-1]) + 1, doc_offsets)
    return _Anchors(
        positions,
        seeds,
        windows[first],
        windows[last],
        run_offsets,
        np.searchsorted(run_offsets, doc_offsets),
    )


def _mark_recurring_anchors(
    texts: DataFrame, min_words: int, seed_words: int, slice_rows: int
) -> DataFrame:
    """Return ``marks`` for each document with a repeated seed: one byte per anchor run, up to the last marked run.

    The byte is 0 if the seed occurs once, or ``n`` if its suffixes are split across ``2 ** (n - 1)`` slices.
    """

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.of(batch["text"])
            anchors = _find_anchors(words, words.hashes(), min_words, seed_words)
            runs = {
                "seed": anchors.seeds[anchors.runs[:-1]],
                "anchors": np.diff(anchors.runs).astype(np.int32),
            }
            columns = {
                name: pa.ListArray.from_arrays(anchors.bounds, values)
                for name, values in runs.items()
            }
            yield pa.record_batch({name: batch[name] for name in DOC_KEY} | columns)

    seeds_by_doc = checkpoint(
        texts.mapInArrow(
            extract_seeds, f"{DOC_KEY_SCHEMA}, seed array<long>, anchors array<int>"
        )
    )
    exploded = seeds_by_doc.select(
        *DOC_KEY, posexplode(arrays_zip("seed", "anchors")).alias("run", "entry")
    )
    seeds = exploded.select(*DOC_KEY, "run", "entry.*")
    seed_counts = (
        seeds.groupBy("seed")
        .agg(F.sum("anchors").alias("count"))
        .filter(col("count") > 1)
    )
    # Both sides are checkpointed so AQE can split the join when a frequent seed causes skew.
    mark = ceil(log2(ceil(col("count") / slice_rows))) + 1
    repeated_seeds = seeds.join(
        checkpoint(seed_counts.select("seed", mark.alias("mark"))), "seed"
    )
    packed = repeated_seeds.groupBy(*DOC_KEY).agg(
        collect_set(col("run").cast("long") * 256 + col("mark")).alias("all")
    )
    return packed.mapInArrow(_pack_marks, f"{DOC_KEY_SCHEMA}, marks binary")


def _pack_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, packed = explode_lists(batch["all"])
        run_idx, mark = np.divmod(np.asarray(packed), 256)
        lengths = np.zeros(batch.num_rows, np.int64)
        np.maximum.at(lengths, rows, run_idx + 1)
        offsets = counts_to_offsets(lengths)
        marks = np.zeros(lengths.sum(), np.uint8)
        marks[offsets[rows] + run_idx] = mark
        yield batch.select(DOC_KEY).append_column(
            "marks", binary_column(marks, offsets)
        )


def _collapse_repeated_anchors(
    anchors: _Anchors, run_ids: np.ndarray, hashes: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate consecutive anchors with identical windows within each of the given runs.

    For each remaining anchor, returns its index into ``run_ids``, its anchor index, and the number of windows dropped
    after it. Dropped windows are always duplicates, never first occurrences, regardless of the rest of the corpus.
    """
    run_idx, offset_in_run = expand_run_lengths(np.diff(anchors.runs)[run_ids])
    anchor_idx = anchors.runs[run_ids[run_idx]] + offset_in_run
    first = anchors.first_windows[anchor_idx]
    last = anchors.last_windows[anchor_idx]
    span_hashes = run_hashes(hashes, first, last + min_words)
    is_new = (offset_in_run == 0) | (span_hashes != np.roll(span_hashes, 1))
    return run_idx[is_new], anchor_idx[is_new], last[np.roll(is_new, -1)] - last[is_new]


def _extract_suffixes(
    batch: pa.RecordBatch, min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes at the batch's marked anchors, with the left and right context that their windows cover."""
    words = Words.of(batch["text"])
    hashes = words.hashes()
    anchors = _find_anchors(words, hashes, min_words, seed_words)
    codes = hashes.astype(np.uint32)
    marks, mark_offsets = raw_bytes(batch["marks"])
    rows, run_numbers = expand_run_lengths(np.diff(mark_offsets))
    marked = np.flatnonzero(marks)
    steps = np.arange(min_words - seed_words)
    run_idx, anchor_ids, duplicate_counts = _collapse_repeated_anchors(
        anchors, anchors.bounds[rows[marked]] + run_numbers[marked], hashes, min_words
    )

    for start in range(0, len(anchor_ids), SUFFIXES_PER_BATCH):
        chunk = slice(start, start + SUFFIXES_PER_BATCH)
        anchor_idx = anchor_ids[chunk]
        mark_idx = marked[run_idx[chunk]]
        row_idx, num_slices = rows[mark_idx], 1 << (
            marks[mark_idx].astype(np.int32) - 1
        )
        position = anchors.positions[anchor_idx]
        min_left = position - anchors.last_windows[anchor_idx]
        max_left = position - anchors.first_windows[anchor_idx]
        left = codes.take(position[:, None] - 1 - steps, mode="clip") * (
            steps < max_left[:, None]
        )
        right = codes.take(position[:, None] + seed_words + steps, mode="clip") * (
            steps[::-1] >= min_left[:, None]
        )
        columns = {
            "position": (position - words.bounds[row_idx]).astype(np.int32),
            "seed": anchors.seeds[anchor_idx],
            "slices": num_slices,
            "least_left": min_left.astype(np.int32),
            "most_left": max_left.astype(np.int32),
            "echoes": duplicate_counts[chunk].astype(np.int32),
            "left": pack_rows(left),
            "right": pack_rows(right),
        }
        yield pa.record_batch(
            {name: batch[name].take(row_idx) for name in DOC_KEY} | columns
        )


def _common_prefix_lengths(codes: np.ndarray, is_slice_start: np.ndarray) -> np.ndarray:
    """Return each sorted row's longest common prefix (LCP) with the previous row, in words; -1 at a slice start."""
    lcp = np.zeros(len(codes), np.int64)
    lcp[1:] = np.logical_and.accumulate(codes[1:] == codes[:-1], axis=1).sum(axis=1)
    return np.where(is_slice_start, -1, lcp)


def _corpus_order(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(
        pc.sort_indices(
            batch, [(name, "ascending") for name in (*DOC_KEY, "position")]
        ),
        np.int64,
    )


def _find_matching_spans(
    batch: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate and candidate spans from a batch of complete suffix array slices.

    Spans with a null ``core`` are confirmed duplicates. The rest are candidates: windows that occur first in their
    slice but may have an earlier match in another slice of the same seed. Each row groups a few adjacent candidates,
    and ``core`` is a digest of the words they all share. If the core is unique, none of them is a duplicate.
    """
    position, seed, num_slices, min_left, max_left, duplicate_counts = (
        np.asarray(batch[name])
        for name in ("position", "seed", "slices", "least_left", "most_left", "echoes")
    )
    left = unpack_rows(batch["left"], np.uint32)
    right = unpack_rows(batch["right"], np.uint32)
    context_len = right.shape[1]
    is_slice_start = group_start_mask(batch, _SLICE_KEY)

    left_keys = pa.table({"slice": np.cumsum(is_slice_start), "left": batch["left"]})
    left_order = np.asarray(
        pc.sort_indices(left_keys, [("slice", "ascending"), ("left", "ascending")]),
        np.int64,
    )
    left_lcp = _common_prefix_lengths(left[left_order], is_slice_start)
    right_lcp = _common_prefix_lengths(right, is_slice_start)
    left_rank = np.argsort(left_order)
    corpus_order = _corpus_order(batch)
    weights = mix64(np.arange(1, context_len + 1, dtype=np.uint64)) | np.uint64(1)

    def compute_digests(rows: np.ndarray, left_len: int, right_len: int) -> np.ndarray:
        context_hash = (
            np.hstack([left[rows, :left_len], right[rows, :right_len]])
            @ weights[: left_len + right_len]
        )
        return mix64(
            context_hash + mix64((seed[rows] + left_len).view(np.uint64))
        ).view(np.int64)

    def build_span_batch(
        rows: np.ndarray, spans: list[np.ndarray], band: tuple[int, ...] = ()
    ) -> pa.RecordBatch:
        order, (unique_rows, counts) = np.argsort(rows), np.unique(
            rows, return_counts=True
        )
        entries = pa.StructArray.from_arrays(
            [field[order] for field in spans], ["start", "end", "digest"]
        )
        cores = (
            compute_digests(unique_rows, band[0], context_len - band[-1])
            if band
            else pa.nulls(len(unique_rows), pa.int64())
        )
        columns = {
            "core": cores,
            "spans": pa.ListArray.from_arrays(counts_to_offsets(counts), entries),
        }
        return pa.record_batch(
            {name: batch[name].take(unique_rows) for name in DOC_KEY} | columns
        )

    start, end = position.copy(), position.copy()
    for band in batched(range(context_len + 1), math.isqrt(context_len) + 1):
        candidates = []
        for left_len in band:
            # Windows match if their suffixes fall in the same LCP interval in both the left and right sort orders.
            rows = corpus_order[
                ((min_left <= left_len) & (left_len <= max_left))[corpus_order]
            ]
            left_group = np.cumsum(left_lcp < left_len)[left_rank[rows]]
            right_group = np.cumsum(right_lcp < context_len - left_len)[rows]
            first_idx = np.unique(left_group << 32 | right_group, return_index=True)[1]

            duplicate_rows = np.delete(rows, first_idx)
            candidate_rows = rows[first_idx][num_slices[rows[first_idx]] > 1]
            start[duplicate_rows] = position[duplicate_rows] - left_len
            end[duplicate_rows] = np.maximum(
                end[duplicate_rows], start[duplicate_rows] + min_words
            )
            candidates.append(
                (
                    candidate_rows,
                    position[candidate_rows] - left_len,
                    compute_digests(candidate_rows, left_len, context_len - left_len),
                )
            )
        rows, window_starts, window_digests = map(np.concatenate, zip(*candidates))
        if len(rows):
            yield build_span_batch(
                rows, [window_starts, window_starts + min_words, window_digests], band
            )

    last_window = position - min_left
    start = np.where((duplicate_counts > 0) & (start == end), last_window + 1, start)
    end = np.where(
        duplicate_counts > 0, last_window + duplicate_counts + min_words, end
    )

    duplicate_rows = corpus_order[(end > start)[corpus_order]]
    is_span_start = group_start_mask(
        batch.select(DOC_KEY).take(duplicate_rows), DOC_KEY
    )
    is_span_start[1:] |= start[duplicate_rows[1:]] > end[duplicate_rows[:-1]]
    first = duplicate_rows[is_span_start]
    last = duplicate_rows[np.roll(is_span_start, -1)]
    yield build_span_batch(
        first, [start[first], end[last], np.zeros(len(first), np.int64)]
    )
