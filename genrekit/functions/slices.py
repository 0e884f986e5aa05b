"""Works through Arrow batches in slices, so that only a few rows at a time become Python objects."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def in_slices(rows: pa.Array | pa.RecordBatch, size: int) -> Iterator[pa.Array | pa.RecordBatch]:
    """``rows`` in order, ``size`` at a time; an empty batch stays one empty slice."""
    for start in range(0, max(len(rows), 1), size):
        yield rows.slice(start, size)
