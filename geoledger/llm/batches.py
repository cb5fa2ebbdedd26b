"""Helpers for functions that Spark calls with Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def bounded(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Slice batches so that ``column`` holds about ``most_bytes`` in each, or one row if that is longer.

    Memory then depends on the longest text, not on how many rows Spark puts
    in a batch.
    """
    import pyarrow.compute as pc

    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
