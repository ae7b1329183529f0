"""Operators over the message envelope (topic, partition, offset, ts, key, body, headers).

A topic position (topic, partition, offset) identifies a message; a redelivered message
repeats its position with identical content, so :func:`distinct_positions` may keep any
copy.  Header lists may repeat a name; the last value of a name wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelake.schemas import POSITION


def distinct_positions(msgs: DataFrame, position: list[str] = POSITION) -> DataFrame:
    """One message per topic position (redelivered copies are identical)."""
    return msgs.dropDuplicates(position)


def last_header(name: str, headers: Column | None = None) -> Column:
    """The value bytes of the last header named exactly ``name``, NULL when absent."""
    headers = F.col("headers") if headers is None else headers
    matching = F.filter(headers, lambda h: h["key"] == F.lit(name))
    return F.when(F.size(matching) > 0, F.element_at(matching, -1)["value"])


def has_header(name: str, headers: Column | None = None) -> Column:
    """True when a header named exactly ``name`` exists."""
    headers = F.col("headers") if headers is None else headers
    return F.coalesce(F.exists(headers, lambda h: h["key"] == F.lit(name)), F.lit(False))


def topic(msgs: DataFrame, name: str) -> DataFrame:
    """The messages of one topic."""
    return msgs.where(F.col("topic") == F.lit(name))


def offset_ranges(msgs: DataFrame) -> DataFrame:
    """Per (topic, partition): the first offset and one past the last offset."""
    return (msgs.groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")))


def delivery_report(msgs: DataFrame) -> DataFrame:
    """Per (topic, partition): rows delivered, distinct offsets and redelivered copies.

    The distinct count first aggregates by the full position, which spreads evenly over
    the cluster, then sums per partition; a topic partition is never one task's work.
    """
    per_offset = (msgs.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("_copies")))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.sum("_copies").cast("bigint").alias("delivered"),
                 F.count(F.lit(1)).alias("distinct_offsets"))
            .withColumn("redelivered", F.col("delivered") - F.col("distinct_offsets")))


def sink_batch_metrics(events: DataFrame, batch_size: int = 100) -> DataFrame:
    """Batches a sink takes when it drains ``events`` ``batch_size`` at a time.

    Each batch takes the next ``batch_size`` events or all that remain, and none is
    taken once the queue is empty, so the counts follow from the number of events.
    """
    n = F.count(F.lit(1))
    return events.agg(
        n.alias("events_drained"),
        F.floor(n / F.lit(batch_size)).cast("bigint").alias("full_batches"),
        F.when(n % F.lit(batch_size) > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("underfull_batches"),
        F.lit(0).cast("bigint").alias("empty_batches"),
    )


def batch_metrics_rollup(per_batch: DataFrame, batch_size: int = 100) -> DataFrame:
    """Sum per-micro-batch event counts (column ``events``) into sink batch metrics.

    A micro-batch of ``n`` events is drained as ``n // batch_size`` full batches and one
    underfull batch for the rest; an empty micro-batch counts as an empty batch.
    """
    n = F.col("events")
    return per_batch.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("events_drained"),
        F.coalesce(F.sum(F.floor(n / batch_size)), F.lit(0)).cast("bigint").alias("full_batches"),
        F.coalesce(F.sum(F.when(n % batch_size > 0, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("underfull_batches"),
        F.coalesce(F.sum(F.when(n == 0, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("empty_batches"),
    )
