"""The last earlier row of another table, for every row: an as-of join without a hot key.

Both sides are reduced to one row per key and millisecond before they are put in order, and
order is only needed inside blocks of 2^20 ms, so a key with a large share of all rows is
spread over many tasks.  The last match of each block is handed on to the blocks after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks span 2 to this power milliseconds, about 17 minutes.
BLOCK_BITS = 20


def last_before(rows: DataFrame, past: DataFrame, key: str, millis: str, time: str, columns: list[str]) -> DataFrame:
    """Add to ``rows`` the ``columns`` of the last row of ``past`` with the same ``key``.

    ``rows`` hold epoch milliseconds in ``millis`` and ``past`` timestamps in ``time``; a row at
    the very same instant counts as earlier.  Of rows at one time, the one with the greatest
    ``columns``, in their order, is taken.  Rows without a key, a time or a match keep NULLs.
    """
    # the first whole millisecond at which a past row is known: comparing these is exact
    known = F.ceil(F.unix_micros(time).cast("decimal(20,0)") / 1000).cast("long")
    found = past.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    found = found.groupBy(F.col(key).cast("long").alias("_key"), known.alias("_at")).agg(F.max(F.struct(time, *columns)).alias("_found"))
    asked = rows.where(F.col(key).isNotNull() & F.col(millis).isNotNull()).select(F.col(key).cast("long").alias("_key"), F.col(millis).alias("_at")).distinct()
    moments = asked.join(found, ["_key", "_at"], "full").withColumn("_block", F.shiftright("_at", BLOCK_BITS))
    inside = Window.partitionBy("_key", "_block").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.groupBy("_key", F.shiftright("_at", BLOCK_BITS).alias("_block")).agg(F.max_by("_found", "_at").alias("_last"))
    blocks = moments.select("_key", "_block").distinct().join(blocks, ["_key", "_block"], "left").withColumn("_before", F.last("_last", ignorenulls=True).over(earlier))
    known_then = F.coalesce(F.last("_found", ignorenulls=True).over(inside), "_before")
    answers = moments.join(blocks.drop("_last"), ["_key", "_block"]).select("_key", "_at", known_then.alias("_found"))
    match = (F.col(key).cast("long") == F.col("_key")) & (F.col(millis) == F.col("_at"))
    return rows.join(answers, match, "left").select(*rows.columns, *[F.col(f"_found.{c}").alias(c) for c in dict.fromkeys([time, *columns])])
