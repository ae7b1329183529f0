"""Document quality by ordinal cumulative-link regression on graded ratings.

Grades are ordered, 0 the worst.  One weight for each hashed token gives a document's
score, and ordered thresholds turn it into the probability of each grade or better:
``P(grade >= k) = sigmoid(score - threshold[k - 1])``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelake.llm.blocks import LOWER, SPACES, SYMBOLS, Block, blocks, range_hashes

BITS = 22
STEM = 4
STEM_BASE = 0xC2B2AE3D27D4EB4F
#: Documents to fit on and their bytes in all, at most; texts beyond ``LONG`` bytes are taken only if room is left.
SAMPLE = 6_000
SAMPLE_CHARS, LONG = 20_000_000, 400_000


@dataclass
class GradeModel:
    """Weights of the hashed tokens seen in training, and the ordered thresholds."""

    token: np.ndarray
    weight: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """``P(grade >= k)`` for each score and each k from 1."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -60, 60)))


def grades(quality: str = "quality", toxic: str = "toxic") -> Column:
    """Grade of a rated row: 0 toxic, 1 poor, 2 good; null where a rating is missing."""
    return F.when(F.col(toxic) == 1, 0).when((F.col(toxic) == 0) & F.col(quality).isNotNull(), F.when(F.col(quality) >= 1, 2).otherwise(1))


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed token of each distinct token, in lower case.

    Tokens are words, the beginnings of longer words (``STEM`` bytes, so inflected forms
    count together), and runs of symbols.
    """
    data, keys = LOWER[block.data], []
    for gaps in (SYMBOLS, ~SYMBOLS | SPACES):
        start, end, first = block.words(gaps)
        row = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first)) << np.uint64(BITS)
        keys.append(row | range_hashes(data, start, end) >> np.uint64(64 - BITS))
        if gaps is SYMBOLS:
            long = end - start > STEM
            stem = range_hashes(data, start[long], start[long] + STEM, STEM_BASE) >> np.uint64(64 - BITS)
            keys.append(row[long] | stem)
    keys = np.unique(np.concatenate(keys))
    return (keys >> np.uint64(BITS)).astype(np.int64), (keys & np.uint64((1 << BITS) - 1)).astype(np.int64)


def fit(rows: list[np.ndarray], grade: np.ndarray, steps: int = 150, rate: float = 0.1, sparse: float = 3e-3, least: int = 5) -> GradeModel:
    """Fit by full-batch gradient steps (Adam) on the likelihood of the grades.

    A penalty on the sum of the weights' sizes (``sparse``) leaves only tokens that tell
    grades apart; those in fewer than ``least`` rows get none.  Grades count equally in total.
    """
    top = int(grade.max(initial=1))
    flat = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    token, place, seen = np.unique(flat, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    use = seen[place] >= least
    token, place = np.unique(flat[use], return_inverse=True)
    owner = owner[use]
    share = np.bincount(grade, minlength=top + 1)[grade] * (len(np.unique(grade)) or 1)
    x = np.zeros(len(token) + top)  # the weights, the first threshold, the logs of the gaps to the next ones
    slow, fast = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        limits = np.cumsum(np.r_[x[len(token)], np.exp(x[len(token) + 1:])])
        score = np.bincount(owner, x[:len(token)][place], len(rows))
        tail = np.c_[np.ones(len(rows)), 1 / (1 + np.exp(np.clip(limits - score[:, None], -60, 60))), np.zeros(len(rows))]
        a, b = (np.take_along_axis(tail, grade[:, None] + i, 1)[:, 0] for i in (0, 1))
        p = np.maximum(a - b, 1e-12)
        pull = (1 - a - b) / share
        slope = np.zeros((len(rows), top + 2))
        np.put_along_axis(slope, grade[:, None], (-a * (1 - a) / p / share)[:, None], 1)
        np.put_along_axis(slope, grade[:, None] + 1, (b * (1 - b) / p / share)[:, None], 1)
        by_limit = slope[:, 1:-1].sum(0)
        later = np.cumsum(by_limit[::-1])[::-1]
        up = np.r_[np.bincount(place, pull[owner], len(token)), later[:1], later[1:] * np.exp(x[len(token) + 1:])]
        slow, fast = 0.9 * slow + 0.1 * up, 0.999 * fast + 0.001 * up * up
        pace = rate / (np.sqrt(fast / (1 - 0.999 ** step)) + 1e-8)
        x = x + pace * slow / (1 - 0.9 ** step)
        x[:len(token)] = np.sign(x[:len(token)]) * np.maximum(np.abs(x[:len(token)]) - pace[:len(token)] * sparse, 0)
    kept = x[:len(token)] != 0
    return GradeModel(token[kept], x[:len(token)][kept].astype(np.float32), np.cumsum(np.r_[x[len(token)], np.exp(x[len(token) + 1:])]))


def train(docs: DataFrame, graded: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id", text: str = "text") -> GradeModel:
    """Fit on at most ``sample`` graded documents, those whose ids have the smallest hashes.

    ``graded`` has the id and ``grade``.  Whole texts are used, of rows that share an id one
    of the longest.  ``SAMPLE_CHARS`` bounds the bytes of all texts before any are gathered;
    it is filled in the order of the hashes, with texts beyond ``LONG`` bytes last.
    """
    key, size = F.col(id_column).cast("long").alias("id"), F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
    rated = graded.where("grade is not null").select(key, "grade").where("id is not null").groupBy("id").agg(F.min("grade").cast("long").alias("grade"))
    sizes = docs.select(key, size.alias("size")).where(F.col("size") <= SAMPLE_CHARS).groupBy("id").agg(F.max("size").alias("size"))
    found = sizes.join(rated, "id").orderBy(F.col("size") > LONG, F.xxhash64("id"), "id").limit(sample).collect()
    fits = np.cumsum([r["size"] for r in found]) <= SAMPLE_CHARS
    chosen = docs.sparkSession.createDataFrame([tuple(r) for r, ok in zip(found, fits) if ok], "id long, size long, grade long")
    texts = docs.select(key, F.col(text).alias("text"), size.alias("size")).join(F.broadcast(chosen), ["id", "size"]).groupBy("id", "grade").agg(F.min("text").alias("text"))

    def count(batches):
        for block in blocks(batches, "text"):
            row, token = tokens(block)
            ends = np.searchsorted(row, np.arange(len(block.offsets)))
            ids, grade = (block.batch.column(block.batch.schema.get_field_index(name)) for name in ("id", "grade"))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(token, pa.int32()))
            yield pa.RecordBatch.from_arrays([ids, grade, lists], ["id", "grade", "tokens"])

    got = texts.mapInArrow(count, "id long, grade long, tokens array<int>").toArrow().sort_by("id")
    return fit([np.asarray(x.values, np.int64) for x in got["tokens"]], np.asarray(got["grade"], np.int64))


def rate(docs: DataFrame, model: GradeModel, text: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``tail`` (an array: the probability of grade 1 or better, 2 or better, ...).

    Input columns of these names are replaced.  Null and empty texts have no tokens, so
    they get the grades' base rates.
    """
    docs = docs.drop("expected_grade", "tail")
    names = [*docs.columns, "expected_grade", "tail"]

    def score(batches):
        weights = np.zeros(1 << BITS, np.float32)
        weights[model.token] = model.weight
        for block in blocks(batches, text):
            row, token = tokens(block)
            tails = model.tails(np.bincount(row, weights[token], block.batch.num_rows))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(tails) + 1) * tails.shape[1], pa.int32()), pa.array(tails.ravel()))
            yield pa.RecordBatch.from_arrays([*block.batch.columns, pa.array(tails.sum(1)), lists], names)

    added = [T.StructField("expected_grade", T.DoubleType()), T.StructField("tail", T.ArrayType(T.DoubleType()))]
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, *added]))
