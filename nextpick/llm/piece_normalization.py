"""SentencePiece text normalisation: apply the model's character map, then its whitespace rules, before tokenising.

A character map, such as NFKC, is a double-array trie of byte strings followed by their replacements. Trie traversal is
vectorised over all characters in a column, so it takes one pass per byte of the longest rule, not one per character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextpick.llm.piece_model import SPACE_MARK, PieceModel
from nextpick.llm.words import binary_column, raw_bytes

# Bit flags of a 32-bit trie unit. The lowest byte holds the label, and the offset starts at bit 10 (zero-based).
HAS_VALUE = 1 << 8
WIDE_OFFSET = 1 << 9
IS_VALUE = 1 << 31


def normalize(texts: pa.Array, model: PieceModel) -> pa.Array:
    """Apply the model's normalisation rules to ``texts``, using plain spaces in place of space markers."""
    source_texts = texts = texts.cast(pa.string())
    if len(model.trie):
        texts = _replace_characters(texts, model)
    if model.remove_spaces:
        texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
        source_texts = texts = pc.utf8_rtrim(texts, " " + SPACE_MARK)
    texts = pc.replace_substring(texts, SPACE_MARK, " ")
    if not model.leading_space:
        return texts
    return pc.if_else(
        pc.equal(source_texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
    )


def _replace_characters(texts: pa.Array, model: PieceModel) -> pa.Array:
    data, bounds = raw_bytes(texts)
    matches = _longest_matches(model.trie, data, bounds)
    starts, ends, values = matches[:, _select_non_overlapping_matches(*matches[:2])]
    offsets, replacement_idx = np.unique(values, return_inverse=True)
    replacements = pa.array(
        [
            model.replacements[i : model.replacements.index(0, i)]
            for i in offsets.tolist()
        ],
        pa.binary(),
    )

    split_points = np.unique(np.concatenate([bounds, starts, ends]))
    span_idx = np.arange(len(split_points) - 1)
    span_idx[np.searchsorted(split_points, starts)] = len(span_idx) + replacement_idx
    output, span_bounds = raw_bytes(
        pa.concat_arrays([binary_column(data, split_points), replacements]).take(
            span_idx
        )
    )
    return binary_column(
        output, span_bounds[np.searchsorted(split_points, bounds)]
    ).cast(pa.string())


def _longest_matches(
    trie: np.ndarray, data: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the start, end and replacement offset of the longest rule matching at each character.

    Characters without a match are omitted, and matches never cross text boundaries.
    """
    offsets = np.where(trie & WIDE_OFFSET, trie >> 10 << 8, trie >> 10)
    starts = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
    ends = starts.copy()
    values = np.zeros_like(starts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[bounds] = True

    active = np.arange(len(starts), dtype=np.int32)
    positions = starts
    nodes = np.full(len(starts), offsets[0])
    while len(active):
        children = nodes ^ data[positions]
        is_match = trie[children] & (IS_VALUE | 0xFF) == data[positions]
        active = active[is_match]
        positions = positions[is_match] + 1
        children = children[is_match]
        nodes = children ^ offsets[children]
        terminal = trie[children] & HAS_VALUE > 0
        ends[active[terminal]], values[active[terminal]] = positions[terminal], trie[
            nodes[terminal]
        ] & (IS_VALUE - 1)
        in_bounds = ~is_boundary[positions]
        active = active[in_bounds]
        positions = positions[in_bounds]
        nodes = nodes[in_bounds]
    return np.stack([starts, ends, values])[:, ends > starts]


def _select_non_overlapping_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the matches selected by a greedy left-to-right scan that resumes after each match.

    Starts from the matches that no earlier match overlaps, then uses pointer doubling to follow the scan from them.
    """
    selected = np.append(starts, np.iinfo(starts.dtype).max) >= np.append(
        0, np.maximum.accumulate(ends)
    )
    next_match = np.append(np.searchsorted(starts, ends), len(starts))
    while not selected[next_match[selected]].all():
        selected[next_match[selected]] = True
        next_match = next_match[next_match]
    return selected[:-1]
