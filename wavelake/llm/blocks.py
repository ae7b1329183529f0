"""Word splitting and hashing over Arrow text columns, a few megabytes at a time.

Texts stay UTF-8 bytes.  A block is a slice of a record batch whose texts are held as one
byte array; all words of a block are split and hashed with a handful of array operations.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from wavelake.session import work_dir

BLOCK_BYTES = 2 << 20
#: Ranges that are hashed at once.
RANGES = 1 << 18
_BASE = 0x9E3779B97F4A7C15

#: Bytes that separate words in the white-space sense: space, tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII byte that is neither a digit nor a letter.
SYMBOLS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
#: ASCII upper case to lower case, other bytes unchanged.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, ending its lineage."""
    path = f"{work_dir(df.sparkSession, job)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Block:
    """Some rows of a batch with their texts as one byte array (null texts are empty)."""

    def __init__(self, batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        self.batch, self.data, self.offsets = batch, data, offsets

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def words(self, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the first word of each row (plus the total)."""
        gap = gaps[self.data]
        edge = np.zeros(len(gap) + 1, bool)
        edge[self.offsets] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= gap[:-1]
        after[:-1] |= gap[1:]
        start = np.flatnonzero(~gap & before)
        return start, np.flatnonzero(~gap & after) + 1, np.searchsorted(start, self.offsets)


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut record batches so that each part holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary()).fill_null(b"")
        _, ends, data = column.buffers()
        ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield Block(batch.slice(at, to - at), data[ends[at]:ends[to]], ends[at:to + 1] - ends[at])
            at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = _BASE) -> np.ndarray:
    """64-bit hash of each range ``values[start:end]``; equal ranges hash alike wherever they stand.

    Ranges are hashed some at a time and nothing is kept, so memory follows the longest range.
    Different ranges of about a thousand values or more can be built to hash alike.
    """
    out = np.zeros(len(start), np.uint64)
    inverse = np.uint64(pow(base, -1, 1 << 64))
    for at in range(0, len(start), RANGES):
        a, b = start[at:at + RANGES], end[at:at + RANGES]
        low, high = int(a.min()), int(b.max())
        power = np.full((2, high - low + 1), base, np.uint64)
        power[1] = inverse
        power[:, 0] = 1
        np.cumprod(power, axis=1, out=power)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum((values[low:high].astype(np.uint64) + np.uint64(1)) * power[0, :-1], out=total[1:])
        out[at:at + RANGES] = mix((total[b - low] - total[a - low]) * power[1][a - low])
    return out


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """XXH64 of each word ``data[start:end]`` of a text, the words being in order and apart."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[start] += 1
    inside[end] -= 1
    ends = np.r_[0, np.cumsum(end - start)]
    plain = data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(plain)]).dictionary_encode()
    names = np.fromiter(map(xxhash.xxh64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    return names[np.asarray(words.indices)]
