"""Splitting many texts into words and sentences in any script, for use inside tasks.

A sentence ends at a line break, or with a run of stops, closing brackets and quotes that has a stop in it. Inside a
word, such a run ends both sentence and word if it has a stop outside ASCII, or if a capital follows: so '3.5' and
'example.org' stay whole. Chinese and Japanese put no spaces between words, so each of their characters begins one.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from nextpick.llm.words import Words

STOP, WIDE_STOP, CLOSER, CAPITAL, UNSPACED = (1 << bit for bit in range(5))

# Parts of the Unicode names of the marks that end sentences, and of the letters that are written without spaces.
TERMINATOR_NAMES = (
    "FULL STOP",
    "QUESTION MARK",
    "EXCLAMATION MARK",
    "DANDA",
    "MYANMAR SIGN SECTION",
    "KHMER SIGN KHAN",
)
UNSPACED_NAMES = ("CJK UNIFIED", "CJK COMPATIBILITY", "HIRAGANA", "KATAKANA")
# The categories of closing brackets and of quotes, which close in one language and open in another.
CLOSING_PUNCTUATION_CATEGORIES = ("Pe", "Pf", "Pi")
STRAIGHT_QUOTES = "\"'"
# Later planes hold no letters or marks.
CODE_POINTS = 0x40000


@cache
def character_kinds() -> np.ndarray:
    """The flags of each code point."""

    def kind(character: str) -> int:
        category = unicodedata.category(character)
        name = unicodedata.name(character, "") if category in ("Po", "Lo") else ""
        if (
            category == "Po"
            and "INVERTED" not in name
            and any(part in name for part in TERMINATOR_NAMES)
        ):
            return STOP if character.isascii() else STOP | WIDE_STOP
        if category in CLOSING_PUNCTUATION_CATEGORIES or character in STRAIGHT_QUOTES:
            return CLOSER
        return (
            CAPITAL
            if category == "Lu"
            else UNSPACED * (category == "Lo" and name.startswith(UNSPACED_NAMES))
        )

    return np.fromiter(map(kind, map(chr, range(CODE_POINTS))), np.uint8)


def split_sentences(texts: pa.Array, kinds: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of some texts, and the first word of every sentence, followed by the number of words."""
    words = Words.of(texts)
    flags, leads = _character_flags(words.data, kinds)
    marks = np.flatnonzero(flags & STOP + CLOSER)
    firsts = np.flatnonzero(np.diff(marks, prepend=-2) > 1)
    runs = np.bitwise_or.reduceat(flags[marks], firsts)
    after = np.maximum.reduceat(marks, firsts) + 1
    runs, after = runs[runs & STOP > 0], after[runs & STOP > 0]

    cuts = np.union1d(
        after[(runs & WIDE_STOP | flags[after] & CAPITAL) > 0],
        leads[flags[leads] & UNSPACED > 0],
    )
    word = np.searchsorted(words.starts, cuts, side="right") - 1
    inside = (words.starts[word] < cuts) & (cuts < words.ends[word])
    cuts, word = cuts[inside], word[inside]
    starts = np.insert(words.starts, word + 1, cuts)
    ends = np.insert(words.ends, word, cuts)
    words = Words(
        words.data, starts, ends, words.bounds + np.searchsorted(word, words.bounds)
    )

    opens = np.arange(len(starts) + 1) == 0
    stopped = np.searchsorted(ends, after)
    opens[stopped[ends[stopped] == after] + 1] = True
    opens[np.searchsorted(starts, np.flatnonzero(words.data == ord("\n")))] = True
    return words, np.flatnonzero(opens)


def _character_flags(
    data: np.ndarray, kinds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The flags of each UTF-8 byte's character, and where the characters of several bytes begin."""
    flags = np.pad(kinds[:0x80], (0, 0x80)).take(data)
    leads = np.flatnonzero(data >= 0xC0)
    wide = np.flatnonzero(data >= 0x80)
    points = np.frombuffer(str(data[wide], "utf-8").encode("utf-32-le"), "<u4")
    flags[wide] = kinds.take(points, mode="clip")[np.cumsum(data[wide] >= 0xC0) - 1]
    return flags, leads
