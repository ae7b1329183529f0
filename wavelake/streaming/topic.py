"""Topic sources: a stream of message envelopes, from Kafka or from files of envelopes.

Both give the envelope (topic, partition, offset, ts, key, body, headers).  Kafka
headers already have that shape.  Files of envelopes (a topic dump, or an archive
written by :func:`wavelake.plans.streams.message_landing`) stream in arrival order of the
files; ``max_files_per_trigger`` (or ``max_offsets_per_trigger`` for Kafka) bounds a
micro-batch, and :func:`bounded_batches` cuts one by messages whatever its source.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.schemas import MESSAGES, POSITION

#: Parts of a micro-batch that one task writes, each into files of its own.
PARTS_A_TASK = 20


def kafka_stream(spark: SparkSession, servers: str, topics: str | list[str],
                 max_offsets_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Envelopes from Kafka topics (a list or comma-separated names), headers included.

    Needs the Kafka connector on the classpath.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", names).option("includeHeaders", "true")
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "key",
                      F.col("value").alias("body"), "headers")


def file_stream(spark: SparkSession, path: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelopes from Parquet files under the folder ``path`` (optionally matching ``glob``)."""
    reader = spark.readStream.schema(MESSAGES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def topic_stream(stream: DataFrame, topics: str | list[str] | None = None) -> DataFrame:
    """Restrict an envelope stream to one topic or a comma-separated set of topics."""
    if topics is None:
        return stream
    names = [t.strip() for t in (topics.split(",") if isinstance(topics, str) else topics)]
    return stream.where(F.col("topic").isin(*names))


def _in_parts(batch: DataFrame, limit: int) -> tuple[DataFrame, list[int]]:
    """The messages of a micro-batch, once each, with the part (``_part``) each belongs to, and those parts in order."""
    spans = batch.groupBy("topic", "partition").agg(F.min("offset").alias("_low")).orderBy("topic", "partition").collect()
    if not spans:
        return batch, []
    groups = -(-len(spans) // limit)
    width = limit // -(-len(spans) // groups)
    lows = batch.sparkSession.createDataFrame([(*row, i % groups) for i, row in enumerate(spans)],
                                              "topic string, partition int, _low long, _group int")
    part = F.floor((F.col("offset") - F.col("_low")) / F.lit(width)) * groups + F.col("_group")
    rows = batch.dropDuplicates(POSITION).join(F.broadcast(lows), ["topic", "partition"]).withColumn("_part", part).drop("_low", "_group").persist()
    return rows, [row["_part"] for row in rows.select("_part").distinct().orderBy("_part").collect()]


def bounded_batches(batch: DataFrame, limit: int) -> Iterator[tuple[int, DataFrame]]:
    """Cut a micro-batch into numbered parts of at most ``limit`` messages, in offset order.

    Each part takes the next few offsets of every topic partition, as a bound on a broker's
    offsets does, so no sort is needed and the same input always gives the same parts.
    Redelivered copies are dropped.  Only the partitions and the parts' numbers reach the
    driver.
    """
    rows, parts = _in_parts(batch, limit)
    try:
        for number, part in enumerate(parts):
            yield number, rows.where(F.col("_part") == part).select(*batch.columns).coalesce(1 + limit // 10_000)
    finally:
        rows.unpersist()


def numbered_batches(batch: DataFrame, limit: int, together: int, column: str, first: int = 0) -> Iterator[tuple[range, DataFrame]]:
    """The parts of :func:`bounded_batches`, up to ``together`` of them in one DataFrame.

    ``column`` holds each message's part, numbered from ``first``.  The messages of a part are
    in one task, and a task has about ``PARTS_A_TASK`` parts.
    """
    rows, parts = _in_parts(batch, limit)
    try:
        for start in range(0, len(parts), together):
            some = parts[start:start + together]
            numbers = range(first + start, first + start + len(some))
            names = batch.sparkSession.createDataFrame(list(zip(some, numbers)), f"_part long, {column} long")
            yield numbers, (rows.where(F.col("_part").between(some[0], some[-1])).join(F.broadcast(names), "_part")
                            .select(*batch.columns, column).repartition(-(-len(some) // PARTS_A_TASK), column))
    finally:
        rows.unpersist()


def run_available(writer, timeout_s: float | None = None):
    """Start ``writer`` with an available-now trigger and wait until it drained its input."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def run_every(writer, seconds: float):
    """Start ``writer`` as a long-running query with a micro-batch every ``seconds``."""
    return writer.trigger(processingTime=f"{seconds} seconds").start()


def publish_to_kafka(messages: DataFrame, servers: str, topic: str, options: dict | None = None) -> None:
    """Write envelopes (partition, key, body, optional headers) to a Kafka topic.

    Keeps each message's partition, so offsets assigned by a publisher stay per partition.
    Needs the Kafka connector on the classpath.
    """
    cols = [F.lit(topic).alias("topic"), F.col("partition"), F.col("key"), F.col("body").alias("value")]
    if "headers" in messages.columns:
        cols.append(F.col("headers"))
    writer = messages.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
