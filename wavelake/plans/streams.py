"""Streaming jobs: message topics into keyed tables, cell tables and append-only tables.

Each job reads the message envelopes as a Structured Streaming source, handles every
micro-batch in ``foreachBatch`` through a replay-safe sink, and, when called as a
function of (spark, root), drains the available input and returns the resulting table.
Static tables (dimensions, the schema registry, the current keyed table) are read once
and joined as broadcasts when their size is proven small.

``root`` holds the input tables; stream state and outputs go under ``work`` (by default a
fresh folder below the session's shared checkpoint folder).  Every job reads the envelope
files under ``root`` unless given ``source``, any stream of envelopes (for example
:func:`wavelake.streaming.topic.kafka_stream` with ``max_offsets_per_trigger=100``).
"""

from __future__ import annotations

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from wavelake.functions.coerce import charset_name, parse_text, utf8_text
from wavelake.functions.keys import instant_of_millis, utc_day, utc_hour_start_of_millis
from wavelake.functions.predicates import is_wave, wave_flag_expr, wave_predicate
from wavelake.operators import cells as cell_ops, decode, history, waves
from wavelake.operators.decode import ERROR
from wavelake.operators.keyed import SEQ, UNSET
from wavelake.plans import topics
from wavelake.plans.tables import load
from wavelake.schemas import (
    CELLS_SPEC, KEYED_PAYLOAD_SPEC, MASTER_COLUMNS, MESSAGES, PAYLOAD_SPEC, POSITION,
    READINGS_SPEC, STREAM_MEASUREMENT_COLUMNS, STREAM_MEASUREMENTS_SPEC, TableSpec,
)
from wavelake.session import table_path, work_dir
from wavelake.streaming import reconciliation
from wavelake.streaming.sinks import BATCH as BATCH_COLUMN
from wavelake.streaming.sinks import AppendOnceSink, BatchLog, KeyedStreamJob, split_errors
from wavelake.streaming.topic import file_stream, run_available, topic_stream

log = logging.getLogger(__name__)

SOH_QUALIFIERS = ("detector_id", "galaxy_id", "astrophysicist_id", "measurement_time",
                  "amplitude_1", "amplitude_2", "amplitude_3")


def message_source(spark: SparkSession, root: str, topic_names=None, max_files_per_trigger: int | None = None,
                   glob: str | None = None) -> DataFrame:
    """The message table under ``root`` as a stream, restricted to ``topic_names``.

    The table may be one file or a folder, plain or partitioned; a missing table is an
    error.  With ``glob`` the files under ``root`` that match it are read instead.
    """
    path = root
    if glob is None:
        path = table_path(root, "messages")
        files = spark.read.schema(MESSAGES).parquet(path).inputFiles()
        if len(files) == 1 and files[0].endswith("/messages.parquet"):
            path = f"{root.rstrip('/')}/{{messages}}.parquet"  # a stream reads folders or patterns, not a file
    return topic_stream(file_stream(spark, path, glob, max_files_per_trigger), topic_names)


# Decoders: a micro-batch of envelopes → (changes, rejected messages).

def csv_decoder(batch: DataFrame):
    """Comma measurement records as changes ordered by message position."""
    good, bad = split_errors(decode.csv_measurements(batch))
    return good.withColumn(SEQ, decode.message_seq()), bad


def measurement_decoder(batch: DataFrame):
    """Both measurement layouts decoded; bad records rejected with their reason."""
    return split_errors(topics.measurement_messages(batch))


def soh_decoder(batch: DataFrame):
    """U+0001 measurement records decoded; bad records rejected with their reason."""
    return split_errors(decode.soh_measurements(batch))


def regex_decoder(batch: DataFrame):
    """Readings changes, one per pattern match; messages without a match or with a bad key are rejected."""
    changes, bad = split_errors(topics.reading_changes(batch))
    unmatched = decode.unmatched_messages(batch, topics.READING_PATTERN)
    return changes, unmatched.select(*POSITION, F.col(ERROR).alias("reason"), "body").unionByName(bad.dropDuplicates(POSITION))


def avro_decoder(registry: DataFrame):
    """Readings changes from Avro datums, with schemas resolved through ``registry``."""
    def run(batch: DataFrame):
        return split_errors(topics.avro_reading_changes(batch, registry))
    return run


def keyed_payload_decoder(batch: DataFrame):
    """Payloads keyed by their last 'key' header; messages without one are rejected."""
    return split_errors(decode.header_keyed_rows(batch))


def payload_decoder(batch: DataFrame):
    """Raw bodies keyed by their own bytes; NULL bodies are rejected."""
    return split_errors(decode.payload_rows(batch))


def soh_cell_decoder(batch: DataFrame):
    """Seven cells per good U+0001 record, each field's text exactly as received."""
    dec = decode.soh_measurements(batch, keep_fields=True)
    good, bad = split_errors(dec)
    index = {name: i for i, name in enumerate(decode.SOH_LAYOUT)}
    pairs = [F.struct(F.lit(q).alias("q"), F.get(F.col("_fields"), index[q]).alias("v")) for q in SOH_QUALIFIERS]
    cells = good.select("partition", "offset", "ts", F.col("measurement_id").alias("row_key"),
                        F.explode(F.array(*pairs)).alias("_kv"))
    cells = cells.select(
        "row_key", F.lit(cell_ops.DEFAULT_FAMILY).alias("family"), F.col("_kv.q").alias("qualifier"),
        F.encode(F.col("_kv.v"), "UTF-8").alias("value"), F.col("ts").alias("cell_ts"), "partition", "offset")
    return cells, bad


def keyvalue_cell_decoder(batch: DataFrame):
    """Split at the first U+0001 into row key and value: one cell per message."""
    good, bad = split_errors(decode.split_key_value(batch))
    cells = good.select("row_key", F.lit(cell_ops.DEFAULT_FAMILY).alias("family"), F.lit("value").alias("qualifier"),
                        F.encode(F.col("value_text"), "UTF-8").alias("value"), F.col("ts").alias("cell_ts"),
                        "partition", "offset")
    return cells, bad


# The whole-body pattern of the line-to-cell serializer; '.' stops at line breaks.
WHOLE_BODY = r"\A(.*)\z"


def flume_regex_cell_decoder(batch: DataFrame, pattern: str = WHOLE_BODY, column: str = "payload"):
    """One cell per message whose whole text matches ``pattern``, keyed by its position."""
    text = utf8_text(F.col("body"))
    matched = batch.where(F.col("body").isNotNull() & text.rlike(pattern))
    cells = matched.select(
        F.concat_ws("-", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("row_key"),
        F.lit(cell_ops.DEFAULT_FAMILY).alias("family"), F.lit(column).alias("qualifier"),
        F.encode(F.regexp_extract(text, pattern, 1), "UTF-8").alias("value"), F.col("ts").alias("cell_ts"),
        "partition", "offset")
    rejects = batch.where(F.col("body").isNull() | ~text.rlike(pattern)).select(
        *POSITION, F.lit("no_match").alias("reason"), "body")
    return cells, rejects


def reverse_time_cell_decoder(batch: DataFrame):
    """Each raw message under a reverse-time row key (newest first, never colliding)."""
    rows = batch.where(F.col("body").isNotNull())
    cells = rows.select(cell_ops.reverse_time_key().alias("row_key"), F.lit(cell_ops.DEFAULT_FAMILY).alias("family"),
                        F.lit("colName").alias("qualifier"), F.col("body").alias("value"),
                        F.col("ts").alias("cell_ts"), "partition", "offset")
    _, bad = split_errors(decode.soh_measurements(batch))
    return cells, bad


def preview_hook(log_root: str, decoder, n: int = 10):
    """After each batch, keep (and log) its first ``n`` decoded records in position order."""
    previews = BatchLog(log_root)

    def hook(batch: DataFrame, batch_id: int):
        good, _ = decoder(batch)
        first = good.orderBy(*POSITION).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*POSITION)))
        rows = first.collect()
        previews.write(batch.sparkSession.createDataFrame(rows, first.schema), batch_id)
        for row in rows:
            log.info("batch %s preview: %s", batch_id, row.asDict())
    return hook, previews


def _work(spark, work, name):
    return work or work_dir(spark, name)


def _messages(spark: SparkSession, root: str, source: DataFrame | None, topic_names=None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """``source`` (any envelope stream, such as Kafka) restricted to ``topic_names``, else
    the envelope files under ``root``."""
    if source is not None:
        return topic_stream(source, topic_names)
    return message_source(spark, root, topic_names, max_files_per_trigger)


# Keyed-table jobs.

#: Messages in a batch of the row-by-row sinks; for fewer and larger files, pass more or None.
SINK_MESSAGES = 100

#: Batches of so many messages that one Spark job writes, each into a folder of its own.
SINK_BATCHES = 1000


def csv_measurement_job(spark: SparkSession, work: str, operation: str = "insert",
                        batch_messages: int | None = SINK_MESSAGES) -> KeyedStreamJob:
    """Comma measurement messages inserted into a table keyed by measurement id."""
    return KeyedStreamJob(spark, work, STREAM_MEASUREMENTS_SPEC, operation, csv_decoder, batch_messages=batch_messages,
                          together=SINK_BATCHES)


def csv_measurement_sink_stream(spark: SparkSession, root: str, work: str | None = None,
                                source: DataFrame | None = None, max_files_per_trigger: int | None = None,
                                batch_messages: int | None = SINK_MESSAGES) -> DataFrame:
    """The keyed measurement table after streaming the comma topic (repeated keys ignored)."""
    job = csv_measurement_job(spark, _work(spark, work, "csv_measurement_sink_stream"), batch_messages=batch_messages)
    job.run(_messages(spark, root, source, topics.CSV_TOPIC, max_files_per_trigger))
    return job.current()


class Stopped(RuntimeError):
    """Raised by :func:`stream_restart_resume` to end its first run."""


def stream_restart_resume(spark: SparkSession, root: str, work: str | None = None, after: int = 5) -> DataFrame:
    """The table of :func:`csv_measurement_sink_stream`, from a stream that dies and is started again.

    A rehearsal of a crash: the job fails after it has written ``after`` batches and before
    Spark commits them, and a new job goes on from the checkpoint.  It writes those batches
    once more in place of the first ones, so no message is lost or counted twice.  Only the
    first job, which must be able to stop after any batch, writes them one by one.
    """
    work = _work(spark, work, "stream_restart_resume")
    written = []

    def stop(_batch: DataFrame, batch_id: int) -> None:
        written.append(batch_id)
        if len(written) == after:
            raise Stopped(f"stopped after batch {batch_id}")

    job = csv_measurement_job(spark, work)
    job.after_batch.append(stop)
    try:
        job.run(_messages(spark, root, None, topics.CSV_TOPIC))
    except StreamingQueryException as failure:
        if Stopped.__name__ not in str(failure):
            raise
        log.info("the first run ended after %s batches", len(written))
    job = csv_measurement_job(spark, work)
    job.run(_messages(spark, root, None, topics.CSV_TOPIC))
    return job.current()


def sink_reconciliation(spark: SparkSession, root: str, work: str | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """What became of every comma measurement message, per partition, after streaming it into its table.

    Run after a stream to see that nothing was lost: ``received`` must equal the sum of
    ``rejected``, ``stored`` and ``ignored``.
    """
    job = KeyedStreamJob(spark, _work(spark, work, "sink_reconciliation"), reconciliation.tracked(STREAM_MEASUREMENTS_SPEC),
                         "insert", reconciliation.tracking(csv_decoder))
    job.run(_messages(spark, root, source, topics.CSV_TOPIC))
    received = load(spark, root, "messages").where(F.col("topic") == topics.CSV_TOPIC)
    return reconciliation.reconcile(received, job).drop("topic")


def readings_job(spark: SparkSession, root: str, work: str, operation: str, encoding: str) -> KeyedStreamJob:
    """Readings messages (regex or Avro) merged into the readings table under ``root``."""
    base = load(spark, root, "readings")
    if encoding == "regex":
        decoder = regex_decoder
    else:
        decoder = avro_decoder(load(spark, root, "schema_registry"))
    return KeyedStreamJob(spark, work, READINGS_SPEC, operation, decoder, base=base)


def regex_reading_sink_stream(spark: SparkSession, root: str, work: str | None = None,
                              source: DataFrame | None = None) -> DataFrame:
    """Readings after upserting every regex-matched record (set columns only)."""
    job = readings_job(spark, root, _work(spark, work, "regex_reading_sink_stream"), "upsert", "regex")
    job.run(_messages(spark, root, source, topics.REGEX_TOPIC))
    return job.current()


def regex_reading_insert_stream(spark: SparkSession, root: str, work: str | None = None,
                                source: DataFrame | None = None) -> DataFrame:
    """Readings after inserting regex-matched records of new reading ids only."""
    job = readings_job(spark, root, _work(spark, work, "regex_reading_insert_stream"), "INSERT", "regex")
    job.run(_messages(spark, root, source, topics.REGEX_TOPIC))
    return job.current()


def avro_reading_sink_stream(spark: SparkSession, root: str, work: str | None = None,
                             source: DataFrame | None = None) -> DataFrame:
    """Readings after partially upserting every decodable Avro record."""
    job = readings_job(spark, root, _work(spark, work, "avro_reading_sink_stream"), "upsert", "avro")
    job.run(_messages(spark, root, source, topics.AVRO_TOPIC))
    return job.current()


def avro_reading_insert_stream(spark: SparkSession, root: str, work: str | None = None,
                               source: DataFrame | None = None) -> DataFrame:
    """Readings after inserting decodable Avro records of new reading ids only."""
    job = readings_job(spark, root, _work(spark, work, "avro_reading_insert_stream"), "insert", "avro")
    job.run(_messages(spark, root, source, topics.AVRO_TOPIC))
    return job.current()


def readings_decoder(registry: DataFrame):
    """Changes of both readings topics, ordered by time, topic and position."""
    decoders = {topics.REGEX_TOPIC: regex_decoder, topics.AVRO_TOPIC: avro_decoder(registry)}

    def run(batch: DataFrame):
        found = [decoder(batch.where(F.col("topic") == name)) for name, decoder in decoders.items()]
        order = F.struct(F.col(SEQ)["ts"].alias("ts"), "topic", *[F.col(SEQ)[c].alias(c) for c in ("partition", "offset", "match")])
        columns = [*READINGS_SPEC.columns, "partition", "offset", UNSET, order.alias(SEQ)]
        changes = [good.select(*columns) for good, _ in found]
        return changes[0].unionByName(changes[1]), found[0][1].unionByName(found[1][1])
    return run


def readings_table_compaction(spark: SparkSession, root: str, work: str | None = None, source: DataFrame | None = None,
                              batches: int = 6) -> DataFrame:
    """The readings table after streaming both readings topics into it, compacted as the stream runs.

    The stream is written in about ``batches`` parts, and every second one is followed by a
    compaction.
    """
    names = [topics.REGEX_TOPIC, topics.AVRO_TOPIC]
    waiting = load(spark, root, "messages").where(F.col("topic").isin(*names)).count() if source is None else None
    job = KeyedStreamJob(spark, _work(spark, work, "readings_table_compaction"), READINGS_SPEC, "upsert",
                         readings_decoder(load(spark, root, "schema_registry")), base=load(spark, root, "readings"),
                         compact_every=2, batch_messages=None if waiting is None else max(1, waiting // batches))
    job.run(_messages(spark, root, source, names))
    return job.current()


def readings_history(spark: SparkSession, root: str) -> DataFrame:
    """Every past state of each reading with the time it was valid.

    Upserts overwrite the values that earlier results were based on; with this table a result
    can be traced to, or computed again from, what was known at its time.
    """
    changes, _ = readings_decoder(load(spark, root, "schema_registry"))(load(spark, root, "messages"))
    return history.versions(load(spark, root, "readings"), changes, READINGS_SPEC)


def new_readings_stream(spark: SparkSession, source: DataFrame, registry: DataFrame, work: str | None = None) -> DataFrame:
    """A readings table built from nothing but a stream of Avro messages.

    Writer schemas may have any further fields, nested ones too; columns are filled by name.
    """
    job = KeyedStreamJob(spark, _work(spark, work, "new_readings_stream"), READINGS_SPEC, "upsert", avro_decoder(registry))
    job.run(source)
    return job.current()


SITE_NAMES_SPEC = TableSpec(T.StructType([T.StructField("reading_id", T.LongType()), T.StructField("site", T.StringType()),
                                          T.StructField("site_bytes", T.BinaryType())]), ("reading_id",))


def site_name_decoder(charset: str):
    """Reading id and site name, separated by U+0001 and written in ``charset``."""
    charset = charset_name(charset)

    def run(batch: DataFrame):
        split = decode.split_key_value(batch, charset=charset)
        key = parse_text(F.col("row_key"), T.LongType())
        bad = F.coalesce(F.col(ERROR), F.when(key.isNull(), F.lit("bad_value")))
        good, rejects = split_errors(split.withColumn("reading_id", key).withColumn(ERROR, bad))
        site = F.col("value_text")
        return good.withColumns({"site": site, "site_bytes": F.encode(site, charset), SEQ: decode.message_seq()}), rejects
    return run


def site_name_stream(spark: SparkSession, source: DataFrame, charset: str = "ISO-8859-1", work: str | None = None) -> DataFrame:
    """Site names by reading, from stations that send text in an older character set.

    An unknown ``charset`` is refused before the stream starts.
    """
    job = KeyedStreamJob(spark, _work(spark, work, "site_name_stream"), SITE_NAMES_SPEC, "upsert", site_name_decoder(charset))
    job.run(source)
    return job.current()


def keyed_payload_sink_stream(spark: SparkSession, root: str, work: str | None = None,
                              source: DataFrame | None = None) -> DataFrame:
    """Payloads upserted under the string key of their 'key' header; the last write wins."""
    job = KeyedStreamJob(spark, _work(spark, work, "keyed_payload_sink_stream"), KEYED_PAYLOAD_SPEC,
                         "upsert", keyed_payload_decoder)
    job.run(_messages(spark, root, source, topics.KEYED_TOPIC))
    return job.current()


def keyed_payload_insert_stream(spark: SparkSession, root: str, work: str | None = None,
                                source: DataFrame | None = None) -> DataFrame:
    """Payloads inserted once per header key; the first write wins."""
    job = KeyedStreamJob(spark, _work(spark, work, "keyed_payload_insert_stream"), KEYED_PAYLOAD_SPEC,
                         "insert", keyed_payload_decoder)
    job.run(_messages(spark, root, source, topics.KEYED_TOPIC))
    return job.current()


def payload_sink_stream(spark: SparkSession, root: str, work: str | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """Distinct raw payload bodies, inserted once each into a payload-keyed table."""
    job = KeyedStreamJob(spark, _work(spark, work, "payload_sink_stream"), PAYLOAD_SPEC, "insert", payload_decoder,
                         batch_messages=SINK_MESSAGES, together=SINK_BATCHES)
    job.run(_messages(spark, root, source, topics.RAW_TOPIC))
    return job.current()


# Cell-table jobs.

def soh_measurement_cell_stream(spark: SparkSession, root: str, work: str | None = None,
                                source: DataFrame | None = None) -> DataFrame:
    """Each field of each U+0001 record as a cell under its measurement id, one version kept."""
    job = KeyedStreamJob(spark, _work(spark, work, "soh_measurement_cell_stream"), CELLS_SPEC, "put",
                         soh_cell_decoder)
    job.run(_messages(spark, root, source, topics.SOH_TOPIC))
    return job.current()


def keyvalue_cell_stream(spark: SparkSession, root: str, work: str | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """U+0001 messages split into row key and value, put into the existing cell table.

    The job records each micro-batch's offset ranges (``job.offset_ranges()``) and keeps
    messages without a separator in its rejects.
    """
    work = _work(spark, work, "keyvalue_cell_stream")
    job = KeyedStreamJob(spark, work, CELLS_SPEC, "put", keyvalue_cell_decoder, base=load(spark, root, "cells"),
                         base_unique=False)
    job.run(_messages(spark, root, source, topics.SOH_TOPIC))
    return job.current()


def flume_regex_cell_stream(spark: SparkSession, root: str, work: str | None = None,
                            source: DataFrame | None = None) -> DataFrame:
    """Comma measurement lines as whole-body cells under position-derived row keys."""
    job = KeyedStreamJob(spark, _work(spark, work, "flume_regex_cell_stream"), CELLS_SPEC, "put",
                         flume_regex_cell_decoder)
    job.run(_messages(spark, root, source, topics.CSV_TOPIC))
    return job.current()


def soh_reverse_time_stream(spark: SparkSession, root: str, work: str | None = None,
                            source: DataFrame | None = None) -> DataFrame:
    """Raw U+0001 messages stored under reverse-time row keys, with a decoded preview per batch."""
    work = _work(spark, work, "soh_reverse_time_stream")
    job = KeyedStreamJob(spark, work, CELLS_SPEC, "put", reverse_time_cell_decoder)
    hook, _ = preview_hook(f"{work}/preview", soh_decoder)
    job.after_batch.append(hook)
    job.run(_messages(spark, root, source, topics.SOH_TOPIC))
    return job.current()


def stream_preview(spark: SparkSession, root: str, work: str | None = None,
                   source: DataFrame | None = None, n: int = 10) -> DataFrame:
    """The first ``n`` decoded measurement records of every micro-batch, in position order."""
    work = _work(spark, work, "stream_preview")
    hook, previews = preview_hook(f"{work}/preview", measurement_decoder, n)
    stream = _messages(spark, root, source, [topics.CSV_TOPIC, topics.SOH_TOPIC])
    writer = stream.writeStream.foreachBatch(hook).option("checkpointLocation", f"{work}/checkpoint")
    run_available(writer)
    return previews.read(spark)


# Append-once jobs.

def message_landing(spark: SparkSession, root: str, work: str | None = None,
                    source: DataFrame | None = None) -> DataFrame:
    """The raw message stream landed once per topic position, laid out by topic and UTC day."""
    sink = AppendOnceSink(spark, _work(spark, work, "message_landing"), partition_by=("topic", "day"))
    sink.run(_messages(spark, root, source).withColumn("day", utc_day(F.col("ts"))))
    landed = T.StructType([*MESSAGES.fields, T.StructField("day", T.DateType())])
    return sink.read(landed).select(*MESSAGES.fieldNames(), "day")


def decoded_stream(spark: SparkSession, root: str, source: DataFrame | None = None) -> DataFrame:
    """Good decoded records of both measurement topics, as a stream, with the UTC ``day``.

    ``day`` comes from the message time, which redelivered copies share, so append-once
    sinks can compare a batch only with the earlier rows of the same topic and day.
    """
    stream = _messages(spark, root, source, [topics.CSV_TOPIC, topics.SOH_TOPIC])
    good = topics.measurement_messages(stream).where(F.col(ERROR).isNull())
    return good.select(*POSITION, *STREAM_MEASUREMENT_COLUMNS, "ts", utc_day(F.col("ts")).alias("day"))


def _position_sink(spark: SparkSession, work: str) -> AppendOnceSink:
    return AppendOnceSink(spark, work, partition_by=("topic", "day"))


def stream_wave_alerts(spark: SparkSession, root: str, work: str | None = None,
                       source: DataFrame | None = None) -> DataFrame:
    """Every decoded measurement that is a wave in double precision, alerted once."""
    sink = _position_sink(spark, _work(spark, work, "stream_wave_alerts"))
    sink.run(decoded_stream(spark, root, source).where(wave_predicate(as_double=True)))
    return sink.read().select(*POSITION, *STREAM_MEASUREMENT_COLUMNS, "ts")


def stream_master_append(spark: SparkSession, root: str, work: str | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """Decoded measurements joined with the static dimensions and flagged, appended per batch."""
    dims = {"detector_id": load(spark, root, "detectors"), "galaxy_id": load(spark, root, "galaxies"),
            "astrophysicist_id": load(spark, root, "astrophysicists")}
    enriched = (waves.star_join(decoded_stream(spark, root, source), dims)
                .withColumn("flag", wave_flag_expr(as_double=True)))
    sink = _position_sink(spark, _work(spark, work, "stream_master_append"))
    sink.run(enriched.select(*POSITION, "day", *MASTER_COLUMNS, "measurement_time"))
    return sink.read().select(*MASTER_COLUMNS, "measurement_time")


def hourly_wave_counts(spark: SparkSession, root: str, work: str | None = None,
                       source: DataFrame | None = None) -> DataFrame:
    """Decoded measurements and waves per detector and UTC hour of measurement time.

    Each decoded position is kept once (late rows included, whatever their lateness), and
    every batch records the count deltas of the rows it added; the current counts are the
    sums of those deltas, a table of detectors times hours, however many rows were seen.
    """
    slim = decoded_stream(spark, root, source).select(
        *POSITION, "day", "detector_id", utc_hour_start_of_millis(F.col("measurement_time")).alias("hour_start"),
        is_wave(as_double=True).alias("wave"))

    def deltas(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("detector_id", "hour_start")
                .agg(F.count(F.lit(1)).alias("messages"), F.sum("wave").cast("bigint").alias("waves")))

    sink = AppendOnceSink(spark, _work(spark, work, "hourly_wave_counts"), partition_by=("topic", "day"),
                          summaries={"hourly": deltas})
    sink.run(slim)
    per_batch = sink.summary("hourly")
    if per_batch is None:
        return spark.createDataFrame([], "detector_id int, hour_start timestamp, messages bigint, waves bigint")
    return (per_batch.groupBy("detector_id", "hour_start")
            .agg(F.sum("messages").cast("bigint").alias("messages"), F.sum("waves").cast("bigint").alias("waves")))


PAYLOAD_SINK_STREAM_SQL = """
SELECT DISTINCT body AS payload FROM messages WHERE topic = 'payloads.raw' AND body IS NOT NULL
"""


def stream_sink_metrics(spark: SparkSession, root: str, work: str | None = None,
                        source: DataFrame | None = None, batch_size: int = 100) -> DataFrame:
    """Sink batches observed while streaming raw payloads into their keyed table.

    Each micro-batch's events are drained ``batch_size`` at a time; the counts come from
    the per-batch offset ranges the job records.
    """
    job = KeyedStreamJob(spark, _work(spark, work, "stream_sink_metrics"), PAYLOAD_SPEC, "insert", payload_decoder)
    job.run(_messages(spark, root, source, topics.RAW_TOPIC))
    return job.sink_metrics(batch_size)


def hourly_wave_counts_live(spark: SparkSession, root: str, work: str | None = None,
                            source: DataFrame | None = None, lateness_hours: float = 6.0,
                            slack_hours: float = 1.0) -> DataFrame:
    """Per-detector hourly counts kept in Structured Streaming state, with bounded lateness.

    An event-time watermark on the measurement time (``lateness_hours`` plus
    ``slack_hours``) bounds the state: redelivered positions are dropped within the
    watermark, and hourly windows are updated in place (update mode) and written per
    micro-batch; the current value of a window is its latest update.  Rows later than the
    watermark are not counted, and a wildly wrong event time can advance the watermark, so
    :func:`hourly_wave_counts` remains the exact form; this one keeps state bounded for a
    long-running service.  Times beyond what a timestamp holds are in no window.
    """
    delay = f"{int((lateness_hours + slack_hours) * 3600)} seconds"
    events = decoded_stream(spark, root, source).withColumn(
        "event_time", instant_of_millis(F.col("measurement_time"))).where(F.col("event_time").isNotNull())
    counts = (events.withWatermark("event_time", delay)
              .dropDuplicatesWithinWatermark(POSITION)
              .groupBy("detector_id", F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("messages"), F.sum(is_wave(as_double=True)).cast("bigint").alias("waves"))
              .select("detector_id", F.col("w.start").alias("hour_start"), "messages", "waves"))
    updates = BatchLog(f"{_work(spark, work, 'hourly_wave_counts_live')}/updates")
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: updates.write(df, batch_id))
              .option("checkpointLocation", f"{updates.root}_checkpoint"))
    run_available(writer)
    rows = updates.read(spark)
    if rows is None:
        return spark.createDataFrame([], "detector_id int, hour_start timestamp, messages bigint, waves bigint")
    latest = F.max_by(F.struct("messages", "waves"), F.col(BATCH_COLUMN)).alias("_v")
    return (rows.groupBy("detector_id", "hour_start").agg(latest)
            .select("detector_id", "hour_start", "_v.messages", "_v.waves"))
