"""SentencePiece encoding and decoding with NumPy alone, giving exactly what the sentencepiece library gives.

A task cuts its texts into *words* wherever no piece can reach across, and lays the distinct ones out in one flat
array of symbols. Each pass finds every word's pair of the lowest rank, merges from the left in all words at once,
and compacts the array, until no word has a pair left. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from nextpick.functions.matrices import counts_to_offsets, expand_run_lengths
from nextpick.llm.batches import rebatch_by_text_size
from nextpick.llm.documents import text
from nextpick.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE_MARK, PieceModel
from nextpick.llm.piece_normalization import normalize
from nextpick.llm.words import TOKEN_ID, binary_column, raw_bytes

# Equal words within this much text are merged once.
POOL_BYTES = 4 << 20

_NO_PAIR = np.iinfo(np.int32).max
_CODE_POINTS = 0x110000


def encode_texts(
    docs: DataFrame, model: PieceModel, add_begin: bool = True, add_end: bool = True
) -> DataFrame:
    """Add the ``ids`` of each ``text``, as little-endian unsigned 32-bit numbers, and their number ``n_tokens``.

    Texts are encoded whole, however long they or their words are, and of pairs that tie the leftmost merges first.
    A null or empty text has only the begin and end ids. Every row is encoded on its own, so repeated rows get equal
    results and no rows give no rows. Other columns pass through, null or not, unless they have one of the new names.
    """
    edges = [model.begin_id] * add_begin, [model.end_id] * add_end
    if None in edges[0] + edges[1]:
        raise ValueError("The model has no such begin or end piece.")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in columns:
            encoder = encoder or PieceEncoder(PieceModel(*shared.value))
            yield pa.concat_arrays(
                [encoder.encode(pool, *edges) for pool in _iter_text_pools(texts)]
            )

    # Unless the function is marked like this, each later use of the ids may run it again.
    encoded = docs.withColumn(
        "ids", arrow_udf(encode, "binary").asNondeterministic()(text())
    )
    return encoded.withColumn(
        "n_tokens", (octet_length("ids") / TOKEN_ID.itemsize).cast("long")
    )


def decode_ids(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Add the ``decoded`` text of ``ids`` as :func:`encode_texts` writes them, in place of any column of that name.

    Null or empty ids give the empty text. An id that the model lacks counts as its unknown piece, and each byte
    piece that is no part of a character gives U+FFFD. Rows and other columns pass through.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tuple(model))

    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                decode_column(PieceModel(*shared.value), pool)
                for pool in _iter_text_pools(ids)
            ]
        )

    return rows.withColumn(
        "decoded",
        arrow_udf(decode, "string").asNondeterministic()(col("ids").cast("binary")),
    )


def _iter_text_pools(column: pa.Array) -> Iterator[pa.Array]:
    return (
        pool["text"]
        for pool in rebatch_by_text_size(
            [pa.record_batch({"text": column})], POOL_BYTES
        )
    )


class PieceEncoder:
    """Encodes columns of text inside a task."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._pieces = len(model.types)
        self._pairs = pd.Index(model.pairs)
        self._ranks = np.append(model.ranks, np.int32(_NO_PAIR))
        self._merged = model.merged
        self._symbols = np.arange(
            self._pieces, self._pieces + _CODE_POINTS, dtype=np.int32
        )
        self._symbols[list(model.characters)] = list(model.characters.values())

        # What follows a run of spaces sways at most one more token of it for each piece that consists of spaces.
        indents = {
            len(surface) - len(surface.lstrip(b" ")) for surface in model.surfaces
        }
        self._swayed_spaces = (len(indents) + 1) * max(indents)
        spaces = np.full(2 * self._swayed_spaces, self._symbols[ord(" ")])
        first, second, *_ = self._merge(spaces, np.array([len(spaces)]))[0].tolist()
        self._space_period = (
            len(model.surfaces[first]) if first == second < self._pieces else None
        )

    def encode(self, texts: pa.Array, before: list[int], after: list[int]) -> pa.Array:
        """The packed ids of each text, between the ids ``before`` and ``after``."""
        data, text_bounds = raw_bytes(normalize(texts, self._model))
        cuts = self._word_bounds(data, text_bounds)
        words = binary_column(data, cuts).dictionary_encode()
        ids, word_bounds = raw_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        edges = [np.array(own, TOKEN_ID).tobytes() for own in (before, after)]
        body = binary_column(ids, word_bounds[np.searchsorted(cuts, text_bounds)])
        if not len(self._model.byte_ids):
            body = self._fold_unknowns(body)
        return pc.binary_join_element_wise(edges[0], body, edges[1], b"")

    def _fold_unknowns(self, packed: pa.Array) -> pa.Array:
        """Keep one id of each run of unknown ones within a text."""
        data, bounds = raw_bytes(packed)
        ids = data.view(TOKEN_ID)
        bounds = bounds // TOKEN_ID.itemsize
        unknown = ids == self._model.unknown_id
        stays = ~(np.append(False, unknown) & np.append(unknown, False))
        stays[bounds] = True
        return binary_column(ids[stays[:-1]], counts_to_offsets(stays)[bounds])

    def _word_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """The places in some joined texts that no token can reach across."""
        opens = np.ones(len(data) + 1, bool)
        opens[1:-1] = ~self._model.joinable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ] & (data[1:] & 0xC0 != 0x80)
        opens[text_bounds] = True
        bounds = np.flatnonzero(opens)
        # A long indentation is one token over and over. Cutting it there spares a pass for each of its spaces.
        for word in (
            np.flatnonzero(np.diff(bounds) > self._swayed_spaces)
            if self._space_period
            else ()
        ):
            start, end = bounds[word : word + 2]
            indent = end - start - len(data[start:end].tobytes().lstrip(b" "))
            opens[
                start : start
                + max(indent - self._swayed_spaces, 0) : self._space_period
            ] = True
        return np.flatnonzero(opens)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        points = np.frombuffer(
            str(raw_bytes(words)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        lengths = np.asarray(pc.utf8_length(words.cast(pa.string())), np.int64)
        symbols, origins = self._merge(self._symbols[points], lengths)

        # A character that has become part of no piece is written as its bytes, if the model has those.
        if not len(self._model.byte_ids):
            symbols[symbols >= self._pieces] = self._model.unknown_id
        strange = symbols >= self._pieces
        widths = np.ones(len(symbols), np.int64)
        points = points[origins[strange]]
        points[points == ord(" ")] = ord(SPACE_MARK)
        widths[strange] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], points, side="right"
        )
        ids = np.repeat(symbols, widths).astype(TOKEN_ID)
        spelt = str(points, "utf-32-le").encode()
        ids[np.repeat(strange, widths)] = self._model.byte_ids[
            np.frombuffer(spelt, np.uint8)
        ]
        return binary_column(
            ids,
            counts_to_offsets(widths)[
                np.searchsorted(origins, counts_to_offsets(lengths))
            ],
        )

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The symbols that are left of adjacent words when no pair remains, and the place where each one began."""
        final = np.full(len(symbols), -1, np.int32)
        origins = np.arange(len(symbols), dtype=np.int32)
        pairs = self._pair_numbers(symbols, np.roll(symbols, -1))
        pairs[np.cumsum(lengths) - 1] = -1
        while len(symbols):
            ranks = self._ranks[pairs]
            bounds = counts_to_offsets(lengths)
            lowest = np.minimum.reduceat(ranks, bounds[:-1])
            wanted = np.repeat(lowest, lengths)
            stays = wanted != _NO_PAIR
            final[origins[~stays]] = symbols[~stays]

            places = np.flatnonzero((ranks == wanted) & stays)
            word = np.searchsorted(bounds, places, side="right") - 1
            crowded = np.flatnonzero(np.bincount(word)[word] > 1)
            waiting = crowded[
                ~self._at_once(symbols, pairs, places[crowded], word[crowded], bounds)
            ]
            places = np.delete(places, waiting)
            word = np.delete(word, waiting)
            symbols[places], stays[places + 1] = self._merged[pairs[places]], False

            # Only the pairs on both sides of a merge change.
            changed = np.zeros(len(symbols), bool)
            pairs[places], changed[places] = -1, places + 2 < bounds[word + 1]
            left = places[places > bounds[word]] - 1
            changed[left - ~stays[left]] = True
            symbols = symbols[stays]
            pairs = pairs[stays]
            origins = origins[stays]
            changed = np.flatnonzero(changed[stays])
            pairs[changed] = self._pair_numbers(symbols[changed], symbols[changed + 1])
            lengths = (lengths - np.bincount(word, minlength=len(lengths)))[
                lowest != _NO_PAIR
            ]
        return final[final >= 0], np.flatnonzero(final >= 0)

    def _at_once(
        self,
        symbols: np.ndarray,
        pairs: np.ndarray,
        places: np.ndarray,
        word: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Which of several ``places`` with their ``word``'s lowest rank can merge in the same pass.

        One after another from the left, every second of adjacent places would merge. That goes on up to and
        including the first merge which makes a pair of no higher rank, as that pair would come before the rest.
        """
        numbers = np.arange(len(places))
        in_run = numbers - np.maximum.accumulate(
            np.where(np.diff(places, prepend=-2) > 1, numbers, 0)
        )
        chosen = in_run % 2 == 0
        places, word = places[chosen], word[chosen]
        made = self._merged[pairs[places]]
        rank = self._ranks[pairs[places]]
        left = np.where(
            np.diff(places, prepend=-3) == 2, np.roll(made, 1), symbols[places - 1]
        )
        right = symbols.take(places + 2, mode="clip")
        urgent = (self._ranks[self._pair_numbers(left, made)] <= rank) & (
            places > bounds[word]
        )
        urgent |= (self._ranks[self._pair_numbers(made, right)] <= rank) & (
            places + 2 < bounds[word + 1]
        )
        urgent_before = np.cumsum(urgent) - urgent
        chosen[chosen] = urgent_before == urgent_before[np.searchsorted(word, word)]
        return chosen

    def _pair_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair of symbols among the model's, or -1."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )


def decode_column(model: PieceModel, packed: pa.Array) -> pa.Array:
    """The text of each value of packed ids."""
    data, bounds = raw_bytes(packed)
    if (bounds % TOKEN_ID.itemsize).any():
        raise ValueError("Every id must have four bytes.")
    ids, bounds, pieces = (
        data.view(TOKEN_ID),
        bounds // TOKEN_ID.itemsize,
        len(model.types),
    )
    ids = np.where(ids < pieces, ids, model.unknown_id).astype(np.int32)
    types = model.types[ids]

    # A character's bytes must follow each other within one text. Zeros are put between the runs that do.
    places = np.flatnonzero(types == BYTE)
    spread = np.arange(len(places)) + np.cumsum(
        (np.diff(places, prepend=-1) > 1) | np.isin(places, bounds)
    )
    values = np.zeros(pieces, np.uint8)
    runs = np.zeros(2 * len(places), np.uint8)
    values[model.byte_ids] = np.arange(len(model.byte_ids))
    runs[spread] = values[ids[places]]
    checked = np.frombuffer(
        str(runs, "utf-8", "surrogateescape").encode(errors="replace"), np.uint8
    )
    ids[places[(checked != runs)[spread]]] = pieces

    # The first piece of a text loses the space that encoding put before it. If extra spaces are removed, so does
    # each piece that follows nothing but single spaces.
    silent = (types == CONTROL) | (
        model.remove_spaces & (ids == model.characters.get(ord(" "), -1))
    )
    spoken = np.append(np.flatnonzero(~silent), len(ids))
    reach = (
        np.minimum(spoken[np.searchsorted(spoken, bounds[:-1])] + 1, bounds[1:])
        - bounds[:-1]
    )
    rows, offsets = expand_run_lengths(
        reach * (model.leading_space or model.remove_spaces)
    )
    firsts = bounds[rows] + offsets
    firsts = firsts[types[firsts] == NORMAL]
    opening = [model.surfaces[own].removeprefix(b" ") for own in ids[firsts].tolist()]
    ids[firsts] = pieces + 1 + np.arange(len(firsts))

    text_bytes, piece_bounds = raw_bytes(
        pa.array([*model.surfaces, "�".encode(), *opening]).take(ids)
    )
    return binary_column(text_bytes, piece_bounds[bounds]).cast(pa.string())
