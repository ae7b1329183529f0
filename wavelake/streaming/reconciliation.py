"""Accounting for every message of a topic that a keyed stream job has drained.

The table of a *tracked* job remembers for each row the message it came from.  Table,
quarantine and topic can then be compared position by position: a received message was
rejected, or its row is stored, or it was ignored because its key was stored already.  A
message that is none of these was lost, and shows as a difference between ``received`` and
the sum of the other three.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelake.schemas import POSITION, TableSpec
from wavelake.streaming.sinks import Decoder, KeyedStreamJob

ORIGIN = {"topic": "origin_topic", "partition": "origin_partition", "offset": "origin_offset"}


def tracked(spec: TableSpec) -> TableSpec:
    """The table with three more columns for the message that each row came from."""
    types = (T.StringType(), T.IntegerType(), T.LongType())
    return replace(spec, schema=T.StructType([*spec.schema.fields, *(T.StructField(n, t) for n, t in zip(ORIGIN.values(), types))]))


def tracking(decoder: Decoder) -> Decoder:
    """``decoder`` with each change's message position kept as columns of the table."""
    def run(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        changes, rejects = decoder(batch)
        return changes.withColumns({name: F.col(part) for part, name in ORIGIN.items()}), rejects
    return run


def reconcile(messages: DataFrame, job: KeyedStreamJob) -> DataFrame:
    """Per topic partition: messages received, missing, rejected, stored and ignored.

    ``messages`` is what the topic holds and ``job`` a tracked insert job that has drained it.
    Copies of a message count once.  ``missing`` counts the offsets between a partition's first
    and last that no message has.
    """
    keys = list(job.spec.keys)
    origin = [F.col(name).alias(part) for part, name in ORIGIN.items()]
    table = job.current()
    logged = job.logged_changes()
    marks = [messages.select(*POSITION, F.lit("received").alias("mark")),
             job.rejects().select(*POSITION, F.lit("rejected").alias("mark")),
             table.select(*origin, F.lit("stored").alias("mark"))]
    if logged is not None:
        holder = table.select(*keys, F.struct(*ORIGIN.values()).alias("_holder"))
        passed = logged.join(holder, keys).where(F.struct(*ORIGIN.values()) != F.col("_holder"))
        marks.append(passed.select(*origin, F.lit("ignored").alias("mark")))
    rows = marks[0]
    for more in marks[1:]:
        rows = rows.unionByName(more)
    names = ("received", "rejected", "stored", "ignored")
    seen = rows.groupBy(*POSITION).agg(*[F.max(F.when(F.col("mark") == n, 1).otherwise(0)).alias(n) for n in names])
    span = F.max("offset") - F.min("offset") + 1 - F.count("*")
    # only what the topic holds spans its offsets
    received = seen.where("received = 1").groupBy("topic", "partition").agg(span.cast("long").alias("missing"))
    sums = seen.groupBy("topic", "partition").agg(*[F.sum(n).cast("long").alias(n) for n in names])
    return sums.join(received, ["topic", "partition"], "left").select("topic", "partition", "received", "missing", "rejected", "stored", "ignored")
