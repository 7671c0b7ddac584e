"""Arrow rebatching helpers that keep task memory bounded regardless of partition size."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that the arrays derived from one batch of text fit in a CPU core's cache.
TEXT_BATCH_BYTES = 1 << 20
# Added to each row's text size, which also caps the number of rows per batch.
ROW_OVERHEAD_BYTES = 256


def _release_freed_memory() -> None:
    """Return freed memory to the OS. Workers are reused, so Arrow and NumPy would each retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in non-empty batches, closing each batch once its ``text`` size reaches ``limit`` bytes."""
    _release_freed_memory()
    buffer, remaining_bytes = [], limit
    for batch in batches:
        cum_bytes = np.cumsum(
            np.asarray(pc.binary_length(batch["text"]).fill_null(0), np.int64)
            + ROW_OVERHEAD_BYTES
        )
        start, consumed_bytes = 0, 0
        while (
            last := int(np.searchsorted(cum_bytes, consumed_bytes + remaining_bytes))
        ) < batch.num_rows:
            yield pa.concat_batches([*buffer, batch[start : last + 1]])
            buffer = []
            remaining_bytes = limit
            start = last + 1
            consumed_bytes = cum_bytes[last]
        if start < batch.num_rows:
            buffer.append(batch[start:])
            remaining_bytes -= cum_bytes[-1] - consumed_bytes
    if buffer:
        yield pa.concat_batches(buffer)
    _release_freed_memory()


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of rows whose ``keys`` differ from the previous row's. Keys must be numeric and non-null."""
    is_start = np.arange(batch.num_rows) == 0
    for key in keys:
        values = np.asarray(batch[key])
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches that never split a group. The caller must sort by ``keys`` and bound the group size."""
    buffer = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffer, batch])
        last_group_start = int(np.flatnonzero(group_start_mask(combined, keys))[-1])
        if last_group_start:
            yield combined[:last_group_start]
        buffer = [combined[last_group_start:]]
    yield from buffer
    _release_freed_memory()
