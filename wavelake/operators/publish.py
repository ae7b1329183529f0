"""Publishing text lines as messages on a partitioned topic with gap-free offsets.

Offsets must run 0, 1, 2, ... within each topic partition.  A global sort or a window per
topic partition would put a whole topic partition into one task, so offsets are
assigned the way ``zipWithIndex`` does it, with DataFrame operations:

1. each row's position inside its Spark partition comes from
   ``monotonically_increasing_id`` (partition id in the upper bits, row index below),
   which is deterministic for a given input, so a recomputed task assigns the same
   offsets;
2. rows of Spark partition ``s`` go round-robin to topic partition ``(index + s) % n``, so
   every topic partition receives a predictable count from every Spark partition;
3. a tiny table of per-(Spark partition, topic partition) counts gets running sums, and
   is broadcast back (its size is the number of Spark partitions times ``n``).

No row is shuffled; only the count table moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wavelake.operators.joins import broadcast_if_small

ROW_BITS = 33


def publish_lines(lines: DataFrame, partitions: int = 5, existing: DataFrame | None = None,
                  line_col: str = "line") -> DataFrame:
    """Messages (partition, offset, key, body) for each line, appended after ``existing``.

    ``existing`` holds messages already on the topic (columns partition and offset); new
    offsets start one past each partition's last offset.
    """
    n = partitions
    tagged = lines.select(F.col(line_col).alias("_line"), F.monotonically_increasing_id().alias("_mid"))
    tagged = tagged.select(
        "_line",
        F.shiftright(F.col("_mid"), ROW_BITS).alias("_sp"),
        (F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), ROW_BITS), ROW_BITS)).alias("_row"),
    ).withColumn("partition", ((F.col("_row") + F.col("_sp")) % n).cast("int"))
    per_sp = tagged.groupBy("_sp").agg((F.max("_row") + 1).alias("_rows"))
    counts = per_sp.withColumn("partition", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    shift = (F.col("partition") - F.col("_sp") % n + n) % n
    counts = counts.withColumn(
        "_count", F.when(F.col("_rows") > shift, F.floor((F.col("_rows") - shift - 1) / n) + 1).otherwise(0))
    running = Window.partitionBy("partition").orderBy("_sp").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_count").over(running), F.lit(0)))
    if existing is not None:
        start = existing.groupBy("partition").agg((F.max("offset") + 1).alias("_start"))
        counts = counts.join(start, on="partition", how="left")
    else:
        counts = counts.withColumn("_start", F.lit(None).cast("long"))
    counts = counts.select("_sp", "partition", (F.coalesce("_start", F.lit(0)) + F.col("_before")).alias("_base"))
    out = tagged.join(broadcast_if_small(counts), on=["_sp", "partition"], how="inner")
    return out.select(
        "partition",
        (F.col("_base") + F.floor(F.col("_row") / n)).cast("long").alias("offset"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("_line"), "UTF-8").alias("body"),
    )
