"""Vectorized word splitting and hashing for batches of text, for use on executors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextpick.functions.matrices import counts_to_offsets, expand_run_lengths

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TOKEN_ID = np.dtype("<u4")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Appended to every text to terminate its last word and line, and to keep 8-byte reads from any word in bounds.
_TERMINATOR = "\n" + " " * 7
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(MIX_MULTIPLIERS[0])
    mixed ^= mixed >> 27
    mixed *= np.uint64(MIX_MULTIPLIERS[1])
    mixed ^= mixed >> 31
    return mixed


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the slices of ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    return binary_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize a non-empty column produced by :func:`pack_rows` into a matrix."""
    return raw_bytes(values)[0].view(dtype).reshape(len(values), -1)


class Words(NamedTuple):
    """Word spans for a batch of texts, indexed consecutively. Text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split a text column on ASCII whitespace. A null text has no words."""
        data, text_offsets = raw_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", _TERMINATOR)
        )
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, read in 8-byte blocks."""
        blocks = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.view(np.uint64) * np.uint64(GOLDEN_GAMMA)

        long_words = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_words] - 1) >> 3
        run_idx, block_idx = expand_run_lengths(tail_block_counts)
        word_idx = long_words[run_idx]
        offsets = (block_idx + 1) * 8
        tail = (
            blocks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        tail = mix64(tail + offsets.view(np.uint64) * np.uint64(GOLDEN_GAMMA))
        hashes[long_words] += np.add.reduceat(
            tail, counts_to_offsets(tail_block_counts)[:-1]
        )
        return mix64(hashes)


class RunHasher:
    """Order-sensitive polynomial rolling hash that hashes any slice ``hashes[start:end]`` in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._inverse_powers = np.cumprod(
            np.full(len(hashes) + 1, pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA, np.uint64)),
            out=self._sums[1:],
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the given slices of ``hashes`` with a :class:`RunHasher`."""
    return RunHasher(hashes)(starts, ends)
