"""Texts of an Arrow batch as flat NumPy arrays, and 64-bit hashes of their parts.

The operators that look at every word of a corpus do so without a Python object
per word: a batch of texts is one byte array plus offsets, a word is a span of it,
and a span's hash comes from running sums, so each step is one vectorised pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from patchframe.session import ship_package

#: Bytes of text handled at once; bounds the memory of a task whatever the batch size.
CHUNK_BYTES = 1 << 19

#: The six ASCII white-space bytes that separate words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` for runs of texts of about ``limit`` bytes.

    A null counts as an empty text.  A longer text forms a run of its own.  Binary
    columns are read the same way.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    rows = len(column)
    if not rows:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset: column.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), rows)
        yield first, end, data[offsets[first]: offsets[end]], offsets[first: end + 1] - offsets[first]
        first = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the SplitMix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, modulo 2**64."""
    steps = np.full(count, base & 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = CHUNK_BYTES
_LOW, _LOW_INVERSE = _powers(_BASE, _STEP), _powers(_INVERSE, _STEP)


@lru_cache(maxsize=2)
def _symbol_values(symbols: int) -> np.ndarray:
    return mix(np.arange(1, symbols + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``symbols[start:end]``; equal spans hash alike in any array."""
    values = _symbol_values(256 if symbols.dtype == np.uint8 else 0x110000)
    # A symbol's factor is a power of the base: one from a fixed table, and one more per _STEP symbols.
    rows = len(symbols) // _STEP + 1
    high, high_inverse = (_powers(pow(base, _STEP, 1 << 64), rows) for base in (_BASE, _INVERSE))
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.take(values, symbols, out=sums[1:], mode="clip")
    for row in range(rows):
        part = sums[1 + row * _STEP: 1 + (row + 1) * _STEP]
        part *= _LOW[: len(part)]
        if row:
            part *= high[row]
    np.cumsum(sums, out=sums)
    back = _LOW_INVERSE[starts % _STEP]
    if rows > 1:
        back *= high_inverse[starts // _STEP]
    return mix((sums[ends] - sums[starts]) * back)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of every span, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()), dtype=np.int64)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Offsets (one more than lengths) of consecutive parts."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray,
               word_bytes: np.ndarray = ~SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each text's first word index.

    A word is a run of bytes that the table ``word_bytes`` marks, by default without white space.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[1:-1][cuts]
    closes[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words of each text.

    Returns the window hashes, the index of each window's first word, and each
    text's first window index.  A text with fewer words has no window.
    """
    counts = np.maximum(np.diff(first) - size + 1, 0)
    at = ranges(first[:-1], counts)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_BASE) + hashes[at + k])
    return out, at, offsets_of(counts)


class SpanCache:
    """Remembers a row of values for each distinct span, by hash, in a fixed number of slots.

    Two spans that share a slot replace each other, so memory stays the same however
    many distinct words a corpus has, and a forgotten span is only computed again.
    """

    def __init__(self, slots: int, width: int, dtype):
        self.slots = slots
        self.width, self.dtype = width, dtype
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(self.slots, np.uint64)
        self.values = np.zeros((self.slots, self.width), self.dtype)

    def look_up(self, hashes: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Values of every hash; ``compute`` gets the positions of distinct unknown ones."""
        slot = (hashes & np.uint64(self.slots - 1)).astype(np.int64)
        values = self.values[slot]
        new = np.flatnonzero(self.hashes[slot] != hashes)
        if len(new):
            _, where, inverse = np.unique(hashes[new], return_index=True, return_inverse=True)
            one = new[where]
            found = compute(one)
            values[new] = found[inverse]
            kept, last = np.unique(slot[one], return_index=True)
            self.hashes[kept], self.values[kept] = hashes[one[last]], found[last]
        return values


def packed(kind: pa.DataType, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Consecutive parts of ``data`` as an Arrow string or binary column; offsets count items."""
    offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(kind, len(offsets) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def map_texts(docs: DataFrame, text: str, keep: list[str], fields: list[T.StructField],
              kernel: Callable[[], Callable[[np.ndarray, np.ndarray], list]]) -> DataFrame:
    """Add columns computed from every text, without a shuffle.

    ``kernel()`` is called once per task; what it returns gets the bytes and offsets of
    a run of texts and gives one value per text for each of ``fields``.  Returns the
    ``keep`` columns and the new ones.
    """
    ship_package(docs.sparkSession)
    source = docs.select(*keep, docs[text].cast("string").alias("text to map"))
    schema = T.StructType([source.schema[c] for c in keep] + fields)
    names, count = schema.names, len(keep)

    def run(batches):
        apply = kernel()
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(count)):
                kept = [batch.column(i).slice(first, end - first) for i in range(count)]
                new = [v if isinstance(v, pa.Array) else pa.array(v) for v in apply(data, offsets)]
                yield pa.RecordBatch.from_arrays(kept + new, names=names)

    return source.mapInArrow(run, schema)
