"""Moving many small numbers through a shuffle as few rows of packed arrays."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def split_by_part(part: np.ndarray, *columns: np.ndarray) -> list[tuple[int, list[np.ndarray]]]:
    """The columns cut into one piece for each distinct value of ``part``; the order within a piece is kept."""
    if not len(part):
        return []
    order = np.argsort(part.astype(np.uint16) if part.max() < 1 << 16 else part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
    pieces = [np.split(column[order], cuts) for column in columns]
    return [(int(p), list(row)) for p, *row in zip(part[np.r_[0, cuts]], *pieces)]


def unpack(blobs, dtype) -> np.ndarray:
    """The arrays of a column of bytes, one after another."""
    return np.frombuffer(b"".join(blobs), dtype=dtype)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of whole rows with about ``limit`` bytes of text each, so that work arrays stay small."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def to_six_bytes(values: np.ndarray) -> bytes:
    """Unsigned numbers below 2**48 in six bytes each."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def from_six_bytes(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Arrow batches of at most ``rows`` rows for the jobs run meanwhile, where each row is large."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)
