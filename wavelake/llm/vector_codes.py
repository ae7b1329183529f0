"""Vector compression by product codebooks, fitted with Lloyd rounds that skip settled work.

Components become integers, so all sums and distances are exact and the result does not
depend on how Spark deals the rows.  Every vector is cut into parts; each part position has
a codebook, and a part's code is the index of its nearest entry.

Spark keeps each vector's codes and exact squared distances beside it from round to round.
A part whose entry did not move is compared only with the entries that did; the others are
compared with the whole codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Largest squared length of a scaled vector whose distances surely fit in 64 bits.
LIMIT = float(1 << 60)
#: Shares into which the rows of one label are split when its total is joined back.
SHARES = 64
_STATE = ("_vector", "_code", "_distance")


def reassign(vectors: np.ndarray, code: np.ndarray, distance: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> int:
    """Give the parts at one position their nearest entries, ties to the lower index, in place.

    ``code`` and ``distance`` hold the last round's answer, and ``moved`` tells which entries
    changed since.  Returns the number of comparisons made.
    """
    fresh = np.flatnonzero(moved[code])
    distance[fresh] = np.iinfo(np.int64).max
    code[fresh] = len(entries)
    settled = np.flatnonzero(~np.isin(np.arange(len(code)), fresh, assume_unique=True)) if len(fresh) else np.arange(len(code))
    done = 0
    for index, entry in enumerate(entries):
        for rows in (fresh, settled if moved[index] else settled[:0]):
            if len(rows):
                found = ((vectors[rows] - entry) ** 2).sum(1)
                better = (found < distance[rows]) | (found == distance[rows]) & (index < code[rows])
                distance[rows[better]], code[rows[better]] = found[better], index
                done += len(rows)
    return done


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    values = np.asarray(batch.column(batch.schema.get_field_index(name)).flatten())
    return values.reshape(batch.num_rows, -1)


def _assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The rows with their codes and distances brought up to date with ``books``."""
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch, "_vector").reshape(batch.num_rows, len(books), -1)
            code, distance = _matrix(batch, "_code").T.astype(np.int64), _matrix(batch, "_distance").T.copy()
            for part, entries in enumerate(books):
                reassign(vectors[:, part], code[part], distance[part], entries, moved[part])
            ends = pa.array(np.arange(batch.num_rows + 1) * len(books), pa.int32())
            lists = {"_code": pa.array(code.T.ravel(), pa.int16()), "_distance": pa.array(distance.T.ravel())}
            columns = [pa.ListArray.from_arrays(ends, lists[n]) if n in lists else c for n, c in zip(names, batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, rows.schema)


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the rounded-down mean of its parts; entries without parts stay."""
    parts, size, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * size, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch, "_vector").reshape(-1, width)
                entry = (_matrix(batch, "_code") + np.arange(parts) * size).ravel()
                order = np.argsort(entry, kind="stable")
                begin = np.flatnonzero(np.diff(entry[order], prepend=-1))
                found = entry[order[begin]]
                total[found, :width] += np.add.reduceat(vectors[order], begin, axis=0)
                total[found, width] += np.diff(np.r_[begin, len(entry)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["slot", "total"])

    # at most parts * size * (width + 1) rows, whatever the number of vectors
    sums = rows.select("_vector", "_code").mapInArrow(add, "slot long, total long").groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    total = np.zeros(parts * size * (width + 1), object)
    for row in sums:
        total[row["slot"]] = int(row["total"])
    total = total.reshape(parts, size, width + 1)
    out = books.copy()
    for part, entry in zip(*np.nonzero(total[:, :, width])):
        out[part, entry] = [x // total[part, entry, width] for x in total[part, entry, :width]]
    return out


def compress(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6, id_column: str = "vec_id",
             vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Add ``code`` (one entry index for each part) and ``error`` (squared distances summed), and give the codebooks.

    The codebooks begin as the parts of the ``size`` vectors with the smallest ids, of equal ids
    those with the smaller vectors; with fewer vectors they have fewer entries.  ``error`` is in
    squared units of ``1 / SCALE``.  Input columns of these names are replaced.

    Vectors that are null or hold null or non-finite components are left out; so are rows without
    an id, vectors of another length than the most common one, and vectors too long for exact 64-bit
    distances (scaled length of ``2 ** 30`` or more).  A length that ``parts`` does not divide
    raises ValueError.
    """
    values = F.col(vector).cast("array<double>")
    scaled = F.transform(values, lambda x: x * SCALE)
    good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x)) & (F.aggregate(scaled, F.lit(0.0), lambda a, x: a + x * x) < LIMIT)
    rows = vectors.drop("code", "error", *_STATE).where(F.col(id_column).isNotNull() & good & (F.size(vector) > 0))
    rows = rows.withColumn("_vector", F.transform(scaled, lambda x: F.floor(x).cast("long")))
    usual = rows.groupBy(F.size("_vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = usual["width"] if usual else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    rows = rows.where(F.size("_vector") == width)
    seeds = [r["_vector"] for r in rows.orderBy(id_column, "_vector").select("_vector").limit(size).collect()]
    books = np.array(seeds, np.int64).reshape(len(seeds), parts, width // parts).swapaxes(0, 1).copy()

    fill = lambda value: F.array_repeat(F.lit(value), parts)
    state = rows.withColumn("_code", fill(0).cast("array<smallint>")).withColumn("_distance", fill(0).cast("array<bigint>"))
    moved, held = np.ones(books.shape[:2], bool), None
    for _ in range(rounds if len(seeds) else 0):
        # kept with its lineage: a lost executor's part is computed again from the round before
        state = _assign(state, books, moved).persist(StorageLevel.MEMORY_AND_DISK)
        new = _means(state, books)
        if held is not None:
            held.unpersist()
        held, moved, books = state, (new != books).any(2), new
        if not moved.any():
            break
    if len(seeds):
        state = _assign(state, books, moved)
    total = F.aggregate("_distance", F.lit(0).cast("long"), lambda a, x: a + x)
    return state.withColumn("code", F.col("_code")).withColumn("error", total).drop(*_STATE), books


def with_label_error(coded: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all rows with the same label; nulls count as one label.

    The rows of a label are split into shares before its total is joined to them, so that a
    very common label is not gathered in one task.
    """
    shares = coded.withColumn("_share", F.expr(f"cast(pmod(xxhash64(code, error), {SHARES}) as int)"))
    name = F.to_json(F.struct(F.col(label).alias("v"))).alias("_name")  # a null label is a name of its own
    totals = coded.groupBy(name).agg(F.sum("error").alias("label_error")).withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return shares.drop("label_error").withColumn("_name", name).join(totals, ["_name", "_share"]).drop("_name", "_share")


def checksum(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
