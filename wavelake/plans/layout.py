"""Jobs that publish lines to a topic, apply user decoders, and lay tables out by key."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.operators import custom, messages
from wavelake.operators.publish import publish_lines
from wavelake.plans import topics
from wavelake.plans.tables import load
from wavelake.session import work_dir
from wavelake.sources.landing import key_clustered_write as clustered_write
from wavelake.streaming.sinks import BatchLog
from wavelake.streaming.topic import run_available

TOPIC_PARTITIONS = 5


def publish_to_topic(lines: DataFrame, topic_path: str, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Append ``lines`` as messages to the file topic at ``topic_path``; returns them.

    New offsets continue after each partition's last offset already on the topic.
    """
    spark = lines.sparkSession
    try:
        existing = spark.read.parquet(topic_path).select("partition", "offset")
    except AnalysisException:
        existing = None
    published = publish_lines(lines, partitions, existing)
    published.write.mode("append").parquet(topic_path)
    return published


def line_feed_publish(spark: SparkSession, root: str, topic_path: str | None = None) -> DataFrame:
    """The landed text lines published as messages on a five-partition topic."""
    topic_path = topic_path or work_dir(spark, "line_feed_publish") + "/topic"
    publish_to_topic(load(spark, root, "landed_lines").select("line"), topic_path)
    return spark.read.parquet(topic_path)


def custom_decoder(spark: SparkSession, root: str, name: str = "regex", operation: str = "upsert",
                   options: dict | None = None) -> DataFrame:
    """Readings messages mapped to changes by the decoder chosen by ``name``."""
    options = options if options is not None else {"pattern": topics.READING_PATTERN,
                                                   "groups": topics.READING_GROUPS}
    msgs = messages.topic(load(spark, root, "messages"), topics.REGEX_TOPIC)
    return custom.custom_decoder(msgs, name, operation, **options)


def key_clustered_write(spark: SparkSession, root: str, path: str | None = None, files: int | None = None) -> DataFrame:
    """The readings table written in reading_id ranges, sorted, compressed, Bloom-filtered."""
    path = path or work_dir(spark, "key_clustered_write")
    clustered_write(load(spark, root, "readings"), ["reading_id"], path, by="range", n=files)
    return spark.read.parquet(path)


KEY_CLUSTERED_WRITE_SQL = "SELECT * FROM readings"


class LinePublisher:
    """Publish a stream of text lines to a file topic, micro-batch by micro-batch.

    Each batch's messages continue after the offsets that earlier batches wrote to each
    partition, and go into the batch's own ``batch=N`` folder, so a replayed batch gets the
    same offsets and replaces its own output.  How far each batch got is kept beside the
    topic, one row for each partition, so earlier messages are not read again.
    """

    def __init__(self, spark: SparkSession, topic_path: str, partitions: int = TOPIC_PARTITIONS,
                 line_col: str = "value"):
        self.spark = spark
        self.log = BatchLog(topic_path)
        self.partitions = partitions
        self.line_col = line_col
        self.ends = BatchLog(f"{topic_path}_ends")
        self.checkpoint = f"{topic_path}_checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ends = self.ends.read(self.spark)
        existing = None if ends is None else ends.where(F.col("batch") < batch_id).select("partition", "offset")
        self.log.write(publish_lines(batch, self.partitions, existing, self.line_col), batch_id)
        written = self.log.read(self.spark)
        if written is not None:
            last = written.where(F.col("batch") == batch_id).groupBy("partition").agg(F.max("offset").alias("offset"))
            self.ends.write(last.coalesce(1), batch_id)

    def run(self, lines_stream: DataFrame):
        writer = lines_stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        return run_available(writer)

    def messages(self) -> DataFrame:
        return self.spark.read.parquet(self.log.root).drop("batch")
