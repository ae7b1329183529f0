"""Near duplicates by SimHash fingerprints, linked through covering bit masks.

A fingerprint has a bit for each bit of the shingles' hashes, set if more than half of
them have it.  Every bit position gets a non-zero vector of ``radius + 1`` bits, and each
non-zero vector ``v`` of that length gives a mask: the positions whose vector has an odd
overlap with ``v``.  For any ``radius`` positions some ``v`` overlaps evenly with all of
them, so two fingerprints that differ in at most ``radius`` bits agree under some mask.
No pair within the radius is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelake.llm.blocks import LOWER, blocks, mix, saved
from wavelake.llm.components import components

#: From this many fingerprints on, those that agree under a mask are split by further masks.
CROWD = 2048


def covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Bit masks of which at least one misses any ``radius`` of the 64 bits."""
    size = (2 << radius) - 1
    vectors = mix(np.arange(64, dtype=np.uint64) + np.uint64(1 + 64 * seed)) % np.uint64(size) + np.uint64(1)
    odd = [np.bitwise_count(vectors & np.uint64(v)) & 1 for v in range(1, size + 1)]
    return [int(np.packbits(bits.astype(np.uint8), bitorder="little").view(np.uint64)[0]) for bits in odd]


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of each row; hashes are XXH64 with seed 42 over shingles of words.

    Words are what ASCII white space separates, with A-Z lower-cased; a text of fewer words
    is one shingle, and one without words (or null) has fingerprint zero.
    """
    def sketch(batches):
        for block in blocks(batches, text, 1 << 20):
            start, end, first = block.words()
            data = LOWER[block.data]
            spaced = np.zeros(len(data) + 1, bool)
            spaced[start] = True
            # one space before each word, all other white space dropped
            length = end - start
            to = np.r_[0, np.cumsum(length + 1)]
            flat = np.full(to[-1] + 1, 0x20, np.uint8)
            source = np.repeat(start - to[:-1], length) + (goal := np.arange(length.sum()) + np.repeat(np.arange(len(length)), length))
            flat[goal] = data[source]
            plain = flat.tobytes()
            counts = np.diff(first)
            shingles = np.where(counts, np.maximum(counts - shingle + 1, 1), 0)
            row = np.repeat(np.arange(len(counts)), shingles)
            at = np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[:-1][row]
            last = np.minimum(at + shingle, first[1:][row]) - 1
            digest = xxhash.xxh64_intdigest
            spans = zip(to[at].tolist(), (to[last] + length[last]).tolist(), strict=True)
            hashes = np.fromiter((digest(plain[a:b], 42) for a, b in spans), np.uint64, len(row))
            out = np.zeros(len(counts), np.uint64)
            if len(row):
                full = np.flatnonzero(shingles)
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                ones = np.add.reduceat(bits, (np.cumsum(shingles) - shingles)[full], axis=0, dtype=np.int32)
                out[full] = np.packbits(2 * ones > shingles[full, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
            ids = block.batch.column(block.batch.schema.get_field_index(id_column)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array(out.view(np.int64))], ["id", "fingerprint"])

    return docs.select(id_column, text).mapInArrow(sketch, "id long, fingerprint long")


def _trees(marks: np.ndarray, radius: int, depth: int = 1) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all distinct fingerprints within ``radius`` of each other."""
    links = []
    if len(marks) > CROWD and depth < 8:
        for mask in covering_masks(radius, depth):
            part = marks & np.uint64(mask)
            order = np.argsort(part, kind="stable")
            for group in np.split(marks[order], np.flatnonzero(np.diff(part[order])) + 1):
                if len(group) > 1:
                    links += _trees(group, radius, depth + 1)
        return links
    rest = marks
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            here = queue.pop()
            near = np.bitwise_count(rest ^ here) <= radius
            if near.any():
                found = rest[near]
                links.append((np.full(len(found), here), found))
                queue += list(found)
                rest = rest[~near]
    return links


def linked(marks: DataFrame, radius: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct values of ``fingerprint`` within ``radius`` bits."""
    masks = covering_masks(radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)])
    tables = marks.select("fingerprint", F.inline(keys))
    n = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def link(batches):
        held = None
        for batch in batches:
            table = np.stack([np.asarray(c, np.int64) for c in batch.columns])
            if held is not None:
                table = np.concatenate([held, table], axis=1)
            new = np.flatnonzero((np.diff(table[1]) != 0) | (np.diff(table[2]) != 0)) + 1
            held = table[:, new[-1]:] if len(new) else table
            if len(new):
                yield from edges(table[:, :new[-1]], new)
        if held is not None:
            yield from edges(held, np.array([held.shape[1]]))

    def edges(table, ends):
        starts = np.r_[0, ends[:-1]]
        links = []
        for a, b in zip(starts, ends):
            if b - a > 1:
                links += _trees(table[0, a:b].view(np.uint64), radius)
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*links)], ["a", "b"])

    return tables.repartition(n, "mask", "part").sortWithinPartitions("mask", "part").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Rows whose fingerprints differ in at most ``radius`` bits are linked; ``component_id``
    is the smallest id reachable over links, the row's own included.  Equal fingerprints
    are handled once, however many rows have them.  A row without an id joins its
    component but never names it, unless the component has no other.
    """
    prints = saved(fingerprints(docs, shingle, id_column, text), "fingerprints")
    marks = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = components(linked(marks.select("fingerprint"), radius))
    named = marks.join(groups, marks["fingerprint"] == groups["node"], "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = saved(named, "fingerprints")
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    owners = named.join(least, "root").select("fingerprint", "component_id")
    return prints.join(owners, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
