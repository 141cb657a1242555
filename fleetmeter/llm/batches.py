"""Arrow batches in, Arrow batches out: the frame in which per-task text work runs.

Spark hands each task its rows as Arrow record batches; the functions here give
numpy views of their text without copying, cut into slices that fit a CPU cache.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20


def without_collector(fn: Callable) -> Callable:
    """Pause Python's search for reference cycles while ``fn`` makes many small lists and none of them."""

    @wraps(fn)
    def run(*args):
        on = gc.isenabled()
        gc.disable()
        try:
            return fn(*args)
        finally:
            if on:
                gc.enable()

    return run


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema,
                rows: int | None = None) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``; ``schema`` is what it returns.

    With ``rows``, batches are cut into pieces of so many rows, so less is in memory at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows or batch.num_rows or 1):
                yield fn(batch.slice(at, rows))

    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: str = "text") -> pa.LargeStringArray:
    """The text column with nulls as empty texts."""
    return pc.fill_null(batch.column(column).cast(pa.large_string()), "")


def text_slices(column: pa.LargeStringArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes (a longer text stays whole).

    Yields (first row, row after the last, UTF-8 bytes, offsets of the rows in them).
    """
    _, offsets, data = column.buffers()
    n = len(column)
    if n == 0:
        return
    off = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = max(start + 1, int(np.searchsorted(off, off[start] + limit, "right")) - 1)
        end = min(end, n)
        yield start, end, raw[off[start]:off[end]], off[start:end + 1] - off[start]
        start = end
