"""Shard assignment by a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal slices of the hash range.  Each shard owns several points on
it; a row's home is the shard of the next point clockwise.  A shard takes rows up to its
capacity, and rows that find their home full go on clockwise to the next shard with room.
Which rows move on depends only on how many each slice holds, so the plan is made from the
slices' counts, a table of fixed size, and Spark ranks the rows within each slice.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavelake.session import work_dir

SLICES = 1 << 14
POINTS = 64


def ring(shards: int, points: int = POINTS, slices: int = SLICES) -> list[int]:
    """The shard that owns each slice: that of the next virtual node clockwise."""
    state, owner = 0x9E3779B97F4A7C15, [None] * slices
    for shard in range(shards):
        for _ in range(points):
            state = (state * 6364136223846793005 + 1442695040888963407) % (1 << 64)
            at = (state >> 33) % slices
            while owner[at] is not None:
                at = (at + 1) % slices
            owner[at] = shard
    last = next(x for x in owner if x is not None)
    for at in range(slices - 1, -1, -1):
        last = owner[at] = last if owner[at] is None else owner[at]
    return owner


def place(counts: list[int], owner: list[int], capacity: list[int]) -> list[tuple[int, int, int, int, int]]:
    """``(slice, first rank, end rank, shard, first slot)`` for all rows, given each slice's count.

    Rows stay at home while it has room; then the rest walk clockwise, slice by slice.
    """
    filled, plan, left = [0] * len(capacity), [], []

    def put(at: int, rank: int, shard: int, most: int) -> int:
        take = min(most, capacity[shard] - filled[shard])
        if take:
            plan.append((at, rank, rank + take, shard, filled[shard]))
            filled[shard] += take
        return rank + take

    for at, count in enumerate(counts):
        rank = put(at, 0, owner[at], count)
        if rank < count:
            left.append((at, rank, count))
    for at, rank, count in left:
        step = at
        while rank < count:
            step = (step + 1) % len(owner)
            rank = put(at, rank, owner[step], count - rank)
    return plan


def assign_shards(rows: DataFrame, shards: int = 16, slack: float = 0.0, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to the columns of ``rows``.

    With ``slack`` zero the shards' row counts differ by one at most; otherwise no shard
    holds more than ``1 + slack`` times the mean, and fewer rows leave their home.  Rows
    are placed by the hash of ``key``; rows with equal or null keys are told apart by the
    hash of all their columns, and fully equal rows are interchangeable.  Input columns
    named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    spot = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string")), 64 - (SLICES.bit_length() - 1)).cast("int")
    counts = [0] * SLICES
    for at, n in rows.groupBy(spot).count().collect():  # one row for each slice
        counts[at] = n
    total = sum(counts)
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    if slack:
        capacity = [math.ceil(total * (1 + slack) / shards)] * shards
    plan = place(counts, ring(shards), capacity)
    ranges = rows.sparkSession.createDataFrame(plan or [(-1, 0, 0, 0, 0)], "slice int, low long, high long, shard int, base long")
    pieces = ranges.groupBy("slice").agg(F.collect_list(F.struct("low", "high", "shard", "base")).alias("pieces"))
    within = Window.partitionBy("slice").orderBy(F.xxhash64(F.col(key).cast("string")), key, F.xxhash64(*rows.columns))
    ranked = rows.withColumn("slice", spot).withColumn("rank", F.row_number().over(within) - 1)
    piece = F.filter("pieces", lambda p: (p["low"] <= F.col("rank")) & (F.col("rank") < p["high"]))[0]
    return (ranked.join(F.broadcast(pieces), "slice").withColumn("piece", piece)
            .select(*rows.columns, F.col("piece.shard").alias("shard"), (F.col("piece.base") + F.col("rank") - F.col("piece.low")).alias("slot")))


def write_shards(rows: DataFrame, shards: int = 16, slack: float = 0.0, key: str = "doc_id", path: str | None = None) -> DataFrame:
    """Write the rows as Parquet, one folder for each shard, and return them as read back.

    ``path`` must not exist yet; by default it is a fresh folder below the shared
    checkpoint folder.
    """
    path = path or work_dir(rows.sparkSession, "shards")
    placed = assign_shards(rows, shards, slack, key)
    placed.write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path)
