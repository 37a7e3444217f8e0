"""Whole texts of an Arrow batch as one byte array, with hashes of any span in it.

The operators of this package read documents in batches and work on all texts of a batch
at once.  A span's hash is a difference of two prefix sums, so hashing every word, or every
window of a fixed length, takes a few array operations however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20260105).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def text_chunks(batch: pa.RecordBatch, column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows of about `limit` bytes each.

    A null text reads as an empty one.  A text over the limit is a run of its own.
    """
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, whole[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, CHUNK_BYTES + 1)
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    return _powers, _inverses


class SpanHashes:
    """64-bit hashes of spans of one byte array: equal bytes, equal hash, wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.powers, self.inverses = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the spans [start, end)."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts]
                   + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all windows of one length, by start."""
        n = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverses[:n]) if n else np.empty(0, np.uint64)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of every run, one run after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def add_columns(docs, new_fields: str, compute, column: str = "text"):
    """`docs` with columns computed from its whole texts, in one pass and without a shuffle.

    `compute(data, offsets)` gets some rows' texts as bytes and returns one Arrow array per
    field of `new_fields` (DDL).  It is made afresh in each task by calling `compute` as a
    factory first, so models and caches load once per task.  An input column named like a
    new one is replaced; all other columns pass unchanged.
    """
    from pyspark.sql.types import StructType

    fields = StructType.fromDDL(new_fields)
    names = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema if f.name.lower() not in names or f.name == column]
    texts = docs.select(*(docs[f"`{f.name}`"] for f in kept))
    out = [f for f in kept if f.name.lower() not in names]
    schema = StructType([*out, *fields])

    def run(batches):
        work = compute()
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch, column):
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(f.name) for f in out), *work(data, offsets)], schema.names)

    return texts.mapInArrow(run, schema)
