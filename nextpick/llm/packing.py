"""Pack tokenised documents into training sequences using multiway differencing (Karmarkar and Karp, 1982).

Each task tokenises its own documents and packs them in size-bounded pools, so neither texts nor token ids are shuffled.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    shiftleft,
    spark_partition_id,
    struct,
    when,
)

from nextpick.functions.matrices import counts_to_offsets, expand_run_lengths
from nextpick.llm.batches import rebatch_by_text_size
from nextpick.llm.documents import doc_id, text
from nextpick.llm.words import TOKEN_ID, binary_column

SEQUENCE_CAPACITY = 1024
POOL_BYTES = 4 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
    max_piece: int | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and pack the resulting pieces into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, ``start`` and ``length`` within the document,
    ``sequence_id``, ``offset`` within the sequence, and the token ``ids`` as little-endian uint32. Sequence ids are
    unique but not consecutive. Each pool holds about ``pool_bytes`` of text. Tokens that do not fill a whole sequence
    are split into pieces of at most ``max_piece`` tokens. The default, half the capacity, gives about 0.6% padding on
    web-like text. Using the full capacity never splits a document that fits in a sequence and gives about 3% padding.

    Null or empty text is encoded as just ``eos_id``, and long text spans as many sequences as needed. Every row is
    packed regardless of its id; ``row_id`` distinguishes duplicate rows. Rows are sorted within each partition and
    ties are broken by position, so task retries produce the same pieces. Other columns are ignored, and empty input
    produces empty output.
    """
    # Import lazily so that the other jobs can be imported without the tokenizers package.
    from nextpick.llm.tokens import Encoder

    max_piece = -(-capacity // 2) if max_piece is None else max_piece
    if not 1 <= max_piece <= capacity:
        raise ValueError("max_piece must be from 1 to the capacity.")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        next_row_id = 0
        next_sequence_id = 0
        for pool in rebatch_by_text_size(batches, pool_bytes):
            encoder = encoder or Encoder(tokenizer_bc.value)
            token_ids, bounds = encoder.encode(pool["text"])
            token_ids = np.insert(token_ids, bounds[1:], eos_id)
            bounds = bounds + np.arange(len(bounds))
            piece_bounds, sequence_ids = plan_sequences(bounds, capacity, max_piece)
            row_idx = np.searchsorted(bounds, piece_bounds[:-1], side="right") - 1
            columns = {
                "doc_id": pool["doc_id"].take(row_idx),
                "row_id": next_row_id + row_idx,
                "doc_tokens": np.diff(bounds)[row_idx],
                "start": piece_bounds[:-1] - bounds[row_idx],
                "length": np.diff(piece_bounds),
                "sequence_id": next_sequence_id + sequence_ids,
                "offset": _piece_offsets(sequence_ids, np.diff(piece_bounds)),
                "ids": binary_column(token_ids, piece_bounds),
            }
            yield pa.record_batch(columns)
            next_row_id = next_row_id + pool.num_rows
            next_sequence_id = next_sequence_id + sequence_ids.max() + 1

    long_columns = (
        "doc_id",
        "row_id",
        "doc_tokens",
        "start",
        "length",
        "sequence_id",
        "offset",
    )
    schema = ", ".join(f"{name} long" for name in long_columns) + ", ids binary"
    pieces = (
        docs.select(doc_id(), text())
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, schema)
    )
    partition_offset = shiftleft(spark_partition_id().cast("long"), 32)
    return pieces.withColumns(
        {name: partition_offset + col(name) for name in ("row_id", "sequence_id")}
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into one row per sequence.

    Returns ``sequence_id``, ``tokens``, ``offsets`` and the padded ``ids``. Sequences are padded to ``capacity``
    unless their length is a power of two, since those can be batched without padding.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity).cast("int")
    )
    padded_ids = rpad(
        token_ids,
        padded_length * TOKEN_ID.itemsize,
        lit(np.array(pad_id, TOKEN_ID).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "tokens",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def plan_sequences(
    bounds: np.ndarray, capacity: int, max_piece: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a pool's piece boundaries and each piece's sequence id, given the document ``bounds``.

    Long documents fill whole sequences first. The remaining pieces are balanced across the minimum number of bins
    that could hold them. While any bin exceeds the capacity, enough bins are added to hold the total overflow and
    the pieces are rebalanced.
    """
    full_counts, remainders = np.divmod(np.diff(bounds), capacity)
    doc_idx, piece_idx = expand_run_lengths(full_counts - (-remainders // max_piece))
    prior_full = np.minimum(piece_idx, full_counts[doc_idx])
    piece_bounds = np.append(
        bounds[doc_idx] + prior_full * capacity + (piece_idx - prior_full) * max_piece,
        bounds[-1],
    )

    is_full = np.diff(piece_bounds) == capacity
    labels = -np.cumsum(is_full)
    lengths = np.diff(piece_bounds)[~is_full]
    num_bins, overflow = 0, int(lengths.sum())
    while overflow:
        num_bins += -(-overflow // capacity)
        labels[~is_full] = difference(lengths.tolist(), num_bins)
        overflow = int(
            np.maximum(np.bincount(labels[~is_full], lengths) - capacity, 0).sum()
        )
    return piece_bounds, np.unique(labels, return_inverse=True)[1]


def difference(lengths: list[int], num_bins: int) -> np.ndarray:
    """Partition items into ``num_bins`` bins with near-equal sums and return each item's bin label.

    Uses the largest differencing method. Each item starts as its own partial partition. The two partitions with the
    largest spread in bin sums are merged, pairing the largest bins of one with the smallest of the other, until one
    partition remains. A partition stores only its non-empty bins, as (sum, label) pairs in ascending order.
    """
    parents = list(range(len(lengths)))
    heap = [(-length, item, [(length, item)]) for item, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, target_bins), (_, _, source_bins) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        if len(target_bins) < len(source_bins):
            target_bins, source_bins = source_bins, target_bins
        overlap = max(len(target_bins) + len(source_bins) - num_bins, 0)
        pending_bins = source_bins[overlap:]
        for (target_sum, target_label), (source_sum, source_label) in zip(
            target_bins, reversed(source_bins[:overlap])
        ):
            parents[source_label] = target_label
            pending_bins.append((target_sum + source_sum, target_label))
        del target_bins[:overlap]
        for pending_bin in pending_bins:
            insort(target_bins, pending_bin)
        min_sum = target_bins[0][0] if len(target_bins) == num_bins else 0
        heapq.heappush(heap, (min_sum - target_bins[-1][0], tiebreaker, target_bins))

    labels = np.array(parents, np.int64)
    while not np.array_equal(parent_labels := labels[labels], labels):
        labels = parent_labels
    return labels


def _piece_offsets(sequence_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each piece's offset within its sequence, preserving the input order."""
    order = np.argsort(sequence_ids, kind="stable")
    prefix_sums = counts_to_offsets(lengths[order])
    offsets = np.empty_like(lengths)
    offsets[order] = (
        prefix_sums[:-1]
        - prefix_sums[counts_to_offsets(np.bincount(sequence_ids))][sequence_ids[order]]
    )
    return offsets
