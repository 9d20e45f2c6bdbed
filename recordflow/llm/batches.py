"""Helpers for processing Arrow record batches within tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recordflow.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate amount of text that a task tokenizes or featurizes at a time.
MAX_SLICE_BYTES = 8 << 20


def iter_slice_bounds(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield row ranges of about ``max_bytes`` of text each. An oversized text is never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1))
    return pairwise([*starts.tolist(), len(texts)])


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice each batch by applying :func:`iter_slice_bounds` to its non-null ``text`` column.

    Unused memory is released after each slice, since Arrow's pool would otherwise retain it.
    """
    for batch in batches:
        for start, stop in iter_slice_bounds(batch["text"], max_bytes):
            yield batch[start:stop]
            pa.default_memory_pool().release_unused()


def rows_of(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Iterate over the rows as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from row tuples. The inverse of :func:`rows_of`."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch(list(map(pa.array, columns, schema.types)), schema)
