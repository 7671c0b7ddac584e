"""Deduplicate sentence spans across a corpus, following Raffel et al. (2020)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from nextpick.llm.batches import rebatch_by_text_size
from nextpick.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, key_columns, text
from nextpick.llm.sentences import character_kinds, split_sentences
from nextpick.llm.spans import find_duplicate_spans, remove_spans
from nextpick.llm.words import Words, run_hashes
from nextpick.runtime import checkpoint


@dataclass(frozen=True)
class SpanRule:
    """Length limits for the span starting at each sentence.

    A span normally covers ``sentences`` sentences. It is extended until it has ``min_words``, because greetings and
    other short sentences recur in unrelated texts. It ends early once it has ``enough_words``, because a duplicated
    passage may consist of just two long sentences.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "A span needs a sentence, and 1 <= min_words <= enough_words."
            )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove every sentence in a span that duplicates an earlier one in the corpus, ordered by id and position.

    Texts in any script are split into words and sentences by :mod:`~nextpick.llm.sentences`. Spans are compared by
    a 64-bit hash of their words, which is case-sensitive and ignores whitespace.

    Returns every row with its updated ``text``, ``removed_words`` and ``removed_spans``, as described in
    :func:`~nextpick.llm.spans.remove_spans`; other columns pass through. Texts that are null, empty or too short
    for a span are unchanged. Texts are processed in full, and a fully duplicated text becomes empty.
    Null ids sort last. Rows with the same id and text count as one document and get the same result; other id ties
    are broken by a hash of the text. Empty input produces empty output.
    """
    kinds = character_kinds()

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield batch.select(DOC_KEY).append_column(
                "spans", _build_spans(*split_sentences(batch["text"], kinds), rule)
            )

    schema = (
        f"{DOC_KEY_SCHEMA}, spans array<struct<digest: long, start: int, end: int>>"
    )
    hashed = checkpoint(
        docs.select(*key_columns(), text()).mapInArrow(hash_spans, schema)
    )
    duplicates = find_duplicate_spans(hashed.select(*DOC_KEY, inline("spans")))
    return remove_spans(
        docs, duplicates, lambda texts: split_sentences(texts, kinds)[0]
    )


def _build_spans(words: Words, offsets: np.ndarray, rule: SpanRule) -> pa.ListArray:
    """Build the hashed spans that fit within each text, given the word ``offsets`` of the sentences."""
    starts = offsets[:-1]
    end_idx = np.maximum(
        np.arange(len(starts)) + rule.sentences,
        np.searchsorted(offsets, starts + rule.min_words),
    )
    end_idx = np.minimum(end_idx, np.searchsorted(offsets, starts + rule.enough_words))
    ends = np.append(offsets, offsets[-1] + 1)[end_idx]

    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    in_bounds = ends <= words.bounds[rows + 1]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    text_starts = words.bounds[rows[in_bounds]]
    digests = run_hashes(words.hashes(), starts, ends).view(np.int64)
    fields = [
        digests,
        (starts - text_starts).astype(np.int32),
        (ends - text_starts).astype(np.int32),
    ]
    spans = pa.StructArray.from_arrays(fields, ["digest", "start", "end"])
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), spans)
