"""Benchmark items that stand in training documents, in near-verbatim form.

Documents are read in windows as long as each item; a shorter document is one window.  A window is compared by its SimHash
fingerprint over weighted word shingles: fingerprints are cut into blocks, and two that
differ in at most ``RADIUS`` bits differ in at most ``RADIUS // BLOCKS`` bits in some
block, so looking up every block value that near finds them all.  The shingles of those
windows are then compared exactly, as multisets.

Only windows that hold enough of an item's shingles can reach the similarity asked for;
fingerprints are made for these alone.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelake.llm.blocks import LOWER, SYMBOLS, Block, blocks, range_hashes

RADIUS, BLOCKS = 23, 8
ITEM_BYTES = 32 << 20
_TABLE_BITS = 24
_NEAR = [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(8), n)]


def _fingerprints(shingles: np.ndarray, start: np.ndarray, count: int) -> np.ndarray:
    """SimHash of each run of ``count`` shingles from ``start``."""
    low = start.min()
    bits = np.unpackbits(shingles[low:start.max() + count].view(np.uint8).reshape(-1, 8), axis=1)
    total = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=total[1:])
    return np.packbits(2 * (total[start - low + count] - total[start - low]) > count, axis=1)


class ItemIndex:
    """Fingerprint blocks and shingles of some benchmark items."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, similarity: float):
        self.shingle, self.similarity = shingle, similarity
        self.counts, self.marks, self.buckets = {}, {}, defaultdict(list)
        known = defaultdict(list)
        texts = pa.RecordBatch.from_arrays([pa.array([t for _, t in items], pa.string())], ["text"])
        at = 0
        for block in blocks(iter([texts]), "text"):
            names, first = item_words(block)
            for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                if b > a:
                    item, n, k = items[at + i][0], int(b - a), min(shingle, int(b - a))
                    starts = np.arange(a, b - k + 1)
                    hashes = range_hashes(names, starts, starts + k)
                    known[k].append(np.stack([hashes, np.full(len(hashes), n, np.uint64)], axis=1))
                    mark = _fingerprints(hashes, np.zeros(1, np.int64), len(hashes))[0]
                    where = at + i
                    self.counts[where], self.marks[where] = (item, Counter(hashes.tolist())), mark
                    for j, value in enumerate(mark):
                        self.buckets[n, j, int(value)].append(where)
            at += block.batch.num_rows
        # by shingle length: the items' shingles in order, and the length in words of an item with each
        self.known = {k: tuple(np.unique(np.concatenate(v), axis=0).T.copy()) for k, v in known.items()}

    def matches(self, shingles: np.ndarray, start: np.ndarray, count: int, n: int):
        """``(window start, item, similarity)`` of the windows of ``count`` shingles that come near an item of ``n`` words."""
        for at, mark in zip(start.tolist(), _fingerprints(shingles, start, count)):
            near = {i for j, value in enumerate(mark.tolist()) for flip in _NEAR for i in self.buckets.get((n, j, value ^ flip), ())}
            if not near:
                continue
            window = Counter(shingles[at:at + count].tolist())
            for i in near:
                if int(np.bitwise_count(mark ^ self.marks[i]).sum()) <= RADIUS:
                    item, own = self.counts[i]
                    both = (window & own).total()
                    either = count + own.total() - both
                    if both >= self.similarity * either:
                        yield at, item, both / either


def item_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words (letters, digits and all beyond ASCII, in lower case), and each row's first."""
    start, end, first = block.words(SYMBOLS)
    return range_hashes(LOWER[block.data], start, end), first


def _found(block: Block, index: ItemIndex, tables: dict[int, np.ndarray]):
    """``(row, item, similarity, first word, words)`` of each item's best window in each row."""
    names, first = item_words(block)
    for k, (known, sizes) in index.known.items():
        starts = np.arange(max(len(names) - k + 1, 0))
        shingles = range_hashes(names, starts, starts + k)
        spots = np.flatnonzero(tables[k][shingles >> np.uint64(64 - _TABLE_BITS)])
        low, high = (np.searchsorted(known, shingles[spots], side) for side in ("left", "right"))
        times = high - low
        size = sizes[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
        spots = np.repeat(spots, times)
        row = np.searchsorted(first, spots, "right") - 1
        order = np.lexsort((spots, size, row))
        row, size, spots = row[order], size[order], spots[order]
        ends = np.flatnonzero(np.r_[(np.diff(row) != 0) | (np.diff(size) != 0), len(row) > 0])
        best = {}
        for a, b in zip(np.r_[0, ends[:-1] + 1], ends + 1):
            at, n = row[a], int(size[a])
            count = n - k + 1
            need = math.ceil(index.similarity * count - 1e-9)
            here, until = first[at], first[at + 1] - k + 1
            if b - a < need or until <= here:
                continue
            count = min(count, until - here)
            hit = np.zeros(until - here + 1, np.int32)
            inside = spots[a:b][spots[a:b] < until]
            hit[inside - here + 1] = 1
            hit = np.cumsum(hit)
            enough = np.flatnonzero(hit[count:] - hit[:-count] >= need)
            if len(enough):
                for start, item, score in index.matches(shingles[here:until], enough, count, n):
                    best[at, item] = max(best.get((at, item), (0,)), (score, -start, count + k - 1))
        for (at, item), (score, start, n) in best.items():
            yield at, item, score, -start, n


def find_leaks(docs: DataFrame, items: DataFrame, shingle: int = 5, similarity: float = 0.8, id_column: str = "doc_id",
               text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(id, item_id, similarity, first_word, n_words)`` of each item's best window in each document.

    Similarity is the multiset Jaccard similarity of word shingles; texts shorter than a
    shingle count as one.  A document shorter than the item is compared as a whole.  Null or
    empty texts match nothing.  The items are read in parts of at most ``ITEM_BYTES``, each
    sent to all tasks, so any number of them works.
    """
    items = items.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // ITEM_BYTES
    schema = "id long, item_id long, similarity double, first_word long, n_words long"
    out = None
    for part in range(parts):
        rows = items.where(F.expr(f"pmod(xxhash64(text), {parts}) = {part}")).distinct().orderBy("item", "text").collect()
        index = ItemIndex([(r["item"], r["text"]) for r in rows], shingle, similarity)

        def search(batches, index=index):
            tables = {}
            for k, (known, _) in index.known.items():
                tables[k] = np.zeros(1 << _TABLE_BITS, bool)
                tables[k][known >> np.uint64(64 - _TABLE_BITS)] = True
            for block in blocks(batches, text):
                found = list(_found(block, index, tables))
                if found:
                    row, *rest = zip(*found)
                    ids = block.batch.column(block.batch.schema.get_field_index(id_column)).cast(pa.int64())
                    kinds = (pa.int64(), pa.float64(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), *map(pa.array, rest, kinds)], ["id", "item_id", "similarity", "first_word", "n_words"])

        here = docs.select(id_column, text).mapInArrow(search, schema)
        out = here if out is None else out.union(here)
    return out.withColumnRenamed("id", id_column)
