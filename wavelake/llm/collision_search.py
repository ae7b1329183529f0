"""Nearest neighbours by inner product, found by counting hash collisions.

Vectors of similar length form a group.  They get one more component that makes all lengths
of the group equal, so that the largest inner product with a query is also the smallest
distance.  A group keeps, for each of some random directions, its projections in sorted
order.  A query opens a window around its own projection in each of them, and a vector
collides in each window that reaches it.  The inner products of the vectors that collide most
are computed first.  The k-th best of them tells how far the windows must reach to hold any
better vector, and all that then collide in most windows are compared.  Groups too short to
hold a better vector are passed over.

Spark deals vectors and queries into blocks of bounded size, searches each pair of blocks
in a task and keeps the best of each query over all blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Directions to project on, at least; they come in full sets at right angles to each other.
PROJECTIONS = 64
#: Share of the windows that a vector must be in, and share of a group's vectors to compare first.
THRESHOLD, VERIFIED = 0.92, 0.04
#: First half-width of the windows, in mean sizes of a projection.
WIDTH = 1.9
#: Half-width, in mean sizes of a difference's projection, at which near vectors are in ``THRESHOLD`` of the windows almost surely.
REACH = 2.3
#: Least length in a group, as a share of the largest, and size up to which all vectors of a group are compared.
SIMILAR, SMALL = 0.8, 256
VECTORS, QUERIES = 16_384, 4_096


class CollisionIndex:
    """Sorted projections of a group of vectors."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, length: np.ndarray, projections: int = PROJECTIONS, seed: int = 7):
        self.vectors, self.ids, self.scale = vectors, ids, length.max()
        if len(ids) <= SMALL:
            return
        rest = np.sqrt(np.maximum(1 - (length / self.scale) ** 2, 0))
        size, rng = vectors.shape[1] + 1, np.random.default_rng(seed)
        bases = [np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-projections // size))]
        self.directions = np.concatenate(bases, axis=1)
        spots = np.c_[vectors / self.scale, rest] @ self.directions
        self.order = np.argsort(spots, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(spots.T, self.order, 1)

    def collisions(self, centres: np.ndarray, half: float) -> np.ndarray:
        """In how many of the windows around ``centres`` each vector is."""
        beyond = []
        for spots, order, centre in zip(self.sorted, self.order, centres):
            a, b = spots.searchsorted((centre - half, centre + half))
            beyond += order[:a], order[b:]
        return len(self.order) - np.bincount(np.concatenate(beyond), minlength=len(self.ids))

    def scores(self, query: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Inner products of the vectors at ``found``; many are faster computed in place than picked out."""
        return self.vectors[found] @ query if 8 * len(found) < len(self.ids) else (self.vectors @ query)[found]

    def candidates(self, query: np.ndarray, me: int, k: int, worst: float) -> tuple[np.ndarray, np.ndarray]:
        """The vectors that can be among the best ``k`` and better than ``worst``, and their inner products."""
        n = len(self.ids)
        found = np.arange(n)
        if n > max(SMALL, k + 1):
            length, size = np.sqrt((query ** 2).sum()), len(self.directions)
            centres = query / length @ self.directions[:-1]
            if worst == -np.inf:
                least = min(k + 1 + int(VERIFIED * n), n)
                first = np.argpartition(-self.collisions(centres, WIDTH / np.sqrt(size)), least - 1)[:least]
                score = self.scores(query, first[self.ids[first] != me])
                worst = np.partition(score, -k)[-k] if len(score) >= k else worst
            half = REACH * np.sqrt(max(2 - 2 * worst / length / self.scale, 0) / size) + 1e-7
            found = np.flatnonzero(self.collisions(centres, half) >= THRESHOLD * len(self.order))
        found = found[self.ids[found] != me]
        return found, self.scores(query, found)


def groups(vectors: np.ndarray, ids: np.ndarray) -> list[CollisionIndex]:
    """Vectors grouped by length, the longest first."""
    length = np.sqrt((vectors ** 2).sum(1))
    order = np.argsort(-length, kind="stable")
    falling, out, at = -length[order], [], 0
    while at < len(order):
        end = falling.searchsorted(falling[at] * SIMILAR, "right")
        own = order[at:end]
        out.append(CollisionIndex(vectors[own], ids[own], length[own]))
        at = end
    return out


def search(index: list[CollisionIndex], queries: np.ndarray, own: np.ndarray, k: int):
    """For each query the ids and inner products of its best ``k`` vectors, ties to the smaller id."""
    for query, me in zip(queries, own):
        length, worst = np.sqrt((query ** 2).sum()), -np.inf
        ids, best = np.zeros(0, np.int64), np.zeros(0)
        for group in index:
            slack = 1e-9 * length * group.scale
            if group.scale * length < worst - slack:
                break
            found, score = group.candidates(query, me, k, worst)
            if len(found) > k:  # near ties stay, then all are computed alike
                found = found[score >= np.partition(score, -k)[-k] - slack]
            ids, best = np.r_[ids, group.ids[found]], np.r_[best, (group.vectors[found] * query).sum(1)]
            first = np.lexsort((ids, -best))[:k]
            ids, best = ids[first], best[first]
            worst = best[-1] if len(best) == k else -np.inf
        yield ids, best


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` vectors with the largest inner product found for each query.

    A query never finds rows with its own id.  Rows without an id, and vectors that are
    null, zero, or hold null or non-finite components take no part.  All others must have
    one length; vectors of another length than the query's are not compared with it.
    """
    values = F.col(vector).cast("array<double>")
    good = F.col(id_column).isNotNull() & F.exists(values, lambda x: x != 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    clean = lambda df: df.where(good).select(F.col(id_column).cast("long").alias("id"), values.alias("v"), F.size(vector).alias("width"))
    base, asked = clean(vectors), clean(queries)
    n, q = base.count(), asked.count()
    base_parts, query_parts = 1 + n // VECTORS, 1 + q // QUERIES
    part = lambda parts: F.expr(f"cast(pmod(xxhash64(id), {parts}) as int)")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    base = base.withColumn("b", part(base_parts)).withColumn("q", every(query_parts))
    asked = asked.withColumn("q", part(query_parts)).withColumn("b", every(base_parts))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            ids, wanted = np.asarray(left["id"]), np.asarray(right["id"])
            matrix = lambda t: np.asarray(t["v"].combine_chunks().flatten()).reshape(len(t), -1)
            for own, (found, score) in zip(wanted, search(groups(matrix(left), ids), matrix(right), wanted, k)):
                out.append((np.full(len(found), own), found, score))
        return pa.table([np.concatenate(x) for x in zip(*out)], ["query_id", "id", "score"])

    keys = ("b", "q", "width")
    found = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
