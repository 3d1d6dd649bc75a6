"""Helpers shared by the text jobs: bounded Arrow slices and stored tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from fundlens.functions.values import once
from fundlens.session import stored

__all__ = ["free_name", "once", "slices", "stored"]

SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of about ``max_bytes`` at most, one row at least.

    Long texts arrive many to a batch; work on a slice keeps a Python worker's
    memory bounded by the slice, not by the batch.
    """
    for batch in batches:
        waiting = [batch]
        while waiting:
            part = waiting.pop()
            if part.num_rows > 1 and part.nbytes > max_bytes:
                half = part.num_rows // 2
                waiting += [part.slice(half), part.slice(0, half)]
            elif part.num_rows:
                yield part


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with more underscores before it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
