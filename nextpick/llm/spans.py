"""Find duplicate word spans and remove them from documents.

A span is a row with the document key, ``start`` and ``end``. Positions are zero-based word offsets, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    shiftleft,
    sort_array,
    struct,
    when,
)

from nextpick.functions.matrices import counts_to_offsets, explode_lists
from nextpick.llm.batches import rebatch_by_text_size
from nextpick.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, join_decisions
from nextpick.llm.words import Words
from nextpick.runtime import checkpoint

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return the spans whose ``digest`` already occurs in a document with a smaller id or earlier in the same text.

    ``spans`` is read twice, so it should be materialised. First occurrences are found by partial aggregation and
    checkpointed too, which lets AQE split the skewed join when many documents share a passage.
    """
    location = struct(*DOC_KEY, "start")
    digest_stats = spans.groupBy("digest").agg(
        F.min(location).alias("first"), count("*").alias("occurrences")
    )
    duplicate_digests = checkpoint(
        digest_stats.filter(col("occurrences") > 1).drop("occurrences")
    )
    return (
        spans.join(duplicate_digests, "digest")
        .filter(location > col("first"))
        .select(*DOC_KEY, "start", "end")
    )


def remove_spans(
    docs: DataFrame, spans: DataFrame, tokenizer: Callable[[pa.Array], Words] = Words.of
) -> DataFrame:
    """Remove the words in ``spans``, which may overlap, from each document. ``tokenizer`` splits texts into words.

    Adds or overwrites ``removed_spans`` (merged and sorted) and ``removed_words``. Texts without spans are unchanged
    and never leave the JVM. In other texts, the remaining segments keep their internal whitespace. They are joined
    by a newline if the gap between them contained one, or else by a space if it began or ended with whitespace.
    """

    def strip_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        input_batch = pa.record_batch({"text": texts, "spans": span_lists})
        chunks = (
            _iter_remaining_texts(tokenizer(batch["text"]), batch["spans"])
            for batch in rebatch_by_text_size([input_batch])
        )
        return pa.array([text for chunk in chunks for text in chunk], pa.string())

    packed_span = shiftleft(col("start").cast("long"), 32) + col("end")
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(packed_span)).alias("spans")
    )
    joined = join_decisions(
        docs,
        spans_by_doc.mapInArrow(
            _merge_overlaps, f"{DOC_KEY_SCHEMA}, spans {_SPANS_SCHEMA}"
        ),
        "left",
    )

    text = col("row.text").cast("string")
    has_spans = col("spans").isNotNull()
    # Mark the UDF nondeterministic so a downstream filter on the text does not re-evaluate it in a second worker.
    cleaned = joined.withColumn(
        "cut",
        arrow_udf(strip_spans, "string").asNondeterministic()(
            when(has_spans, text), "spans"
        ),
    )
    removed_spans = coalesce("spans", array().cast(_SPANS_SCHEMA))
    removed_words = aggregate(
        removed_spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    row = col("row").withField("text", when(has_spans, col("cut")).otherwise(text))
    row = row.withField("removed_words", removed_words).withField(
        "removed_spans", removed_spans
    )
    return cleaned.select(row.alias("row")).select("row.*")


def _merge_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping and adjacent intervals in each document's sorted, packed ``spans``."""
    for batch in batches:
        rows, packed_spans = explode_lists(batch["spans"])
        # Offset each document's positions past the previous document's so one pass merges the whole batch.
        doc_offsets = rows.astype(np.int64) << 32
        starts, ends = np.divmod(np.asarray(packed_spans), 1 << 32) + doc_offsets
        max_ends = np.maximum.accumulate(ends)
        is_span_start = starts > np.append(-1, max_ends[:-1])
        merged = [
            (starts - doc_offsets)[is_span_start],
            (max_ends - doc_offsets)[np.roll(is_span_start, -1)],
        ]
        list_offsets = counts_to_offsets(
            np.bincount(rows[is_span_start], minlength=batch.num_rows)
        )
        spans = pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(merged, ["start", "end"])
        )
        yield batch.select(DOC_KEY).append_column("spans", spans)


def _iter_remaining_texts(words: Words, span_lists: pa.Array) -> Iterator[bytes]:
    data = words.data.tobytes()
    for (doc_start, doc_end), spans in zip(
        pairwise(words.bounds.tolist()), span_lists.to_pylist()
    ):
        boundaries = [
            doc_start,
            *(
                doc_start + span[field]
                for span in spans or ()
                for field in ("start", "end")
            ),
            doc_end,
        ]
        parts, prev_end = [], 0
        for start, end in batched(boundaries, 2):
            if start < end:
                gap = data[prev_end : words.starts[start]] if parts else b""
                separator = (
                    b"\n" if b"\n" in gap else b" " if gap != gap.strip() else b""
                )
                prev_end = words.ends[end - 1]
                parts += [separator, data[words.starts[start] : prev_end]]
        yield b"".join(parts[1:])
