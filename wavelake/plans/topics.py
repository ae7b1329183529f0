"""Batch jobs over a dump of the message topics.

Decoding rules are shared with the streaming jobs (:mod:`wavelake.plans.streams`), so a
backfill from a dump and a live stream produce the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.functions.coerce import utf8_text
from wavelake.functions.predicates import wave_predicate
from wavelake.operators import avro, decode, messages
from wavelake.operators.decode import ERROR, RegexSpec
from wavelake.plans.tables import load
from wavelake.schemas import POSITION, READINGS_SPEC, STREAM_MEASUREMENT_COLUMNS
from wavelake.session import work_dir
from wavelake.streaming.sinks import DuplicateKeyError, insert_strict

CSV_TOPIC = "measures.csv"
SOH_TOPIC = "measures.soh"
REGEX_TOPIC = "readings.regex"
AVRO_TOPIC = "readings.avro"
KEYED_TOPIC = "payloads.keyed"
RAW_TOPIC = "payloads.raw"

# One pipe-delimited reading record; group names map to readings columns below.
READING_PATTERN = (r"\|(?<id>-?\d+),(?<det>-?\d+),(?<ch>-?\d+),(?<gal>-?\d+),(?<us>-?\d+),"
                   r"(?<raw>[^,|]*),(?<site>[^,|]*),(?<cal>[^,|]*),(?<gain>[^,|]*),(?<amp>[^,|]*)\|")
# Which named group fills which readings column.
READING_GROUPS = {"reading_id": "id", "detector_id": "det", "channel": "ch", "galaxy_id": "gal",
                  "sample_time": "us", "raw": "raw", "site": "site", "calibrated": "cal",
                  "gain": "gain", "amplitude": "amp"}
READING_REGEX = RegexSpec(READING_PATTERN, READINGS_SPEC, READING_GROUPS, skip_missing=True, skip_bad=True)
# The writer schema of Avro readings that name none.
DEFAULT_READING_SCHEMA = "registry:readings/v1"
# Avro types the readings key accepts.
READING_KEY_TYPES = {"reading_id": {"long"}}


# Separator and field order of each measurement topic.
MEASUREMENT_LAYOUTS = {CSV_TOPIC: (",", decode.COMMA_LAYOUT), SOH_TOPIC: (decode.SOH, decode.SOH_LAYOUT)}


def measurement_messages(msgs: DataFrame, keep_fields: bool = False) -> DataFrame:
    """Both measurement topics decoded in one pass, with ``_error`` per message."""
    both = msgs.where(F.col("topic").isin(*MEASUREMENT_LAYOUTS))
    return decode.measurements_by_topic(both, MEASUREMENT_LAYOUTS, keep_fields)


def decoded_measurements(msgs: DataFrame) -> DataFrame:
    """Good measurement messages with position, decoded fields and ``ts``, once per position."""
    good = measurement_messages(msgs).where(F.col(ERROR).isNull())
    return good.select(*POSITION, *STREAM_MEASUREMENT_COLUMNS, "ts").dropDuplicates(POSITION)


def topic_backfill_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Decode both measurement topics of a dump into one typed table."""
    msgs = load(spark, root, "messages").where(F.col("topic").isin(CSV_TOPIC, SOH_TOPIC))
    return decoded_measurements(msgs).drop("ts")


def reading_changes(msgs: DataFrame) -> DataFrame:
    """Readings changes from the regex topic: one per matched record."""
    return decode.regex_rows(messages.topic(msgs, REGEX_TOPIC), READING_REGEX)


def avro_reading_changes(msgs: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings changes from the Avro topic, with ``_error`` for bad messages."""
    return avro.avro_rows(messages.topic(msgs, AVRO_TOPIC), registry, READINGS_SPEC,
                          DEFAULT_READING_SCHEMA, READING_KEY_TYPES)


def quarantine(msgs: DataFrame, registry: DataFrame) -> DataFrame:
    """Every message that fails decoding in its topic's job, with its reason.

    The text topics are judged in one pass (one projection over one scan); the Avro topic,
    whose decoding runs in Python, is read on its own so the UDF sees only its messages.
    """
    text_topics = [CSV_TOPIC, SOH_TOPIC, REGEX_TOPIC, KEYED_TOPIC]
    rows = msgs.where(F.col("topic").isin(*text_topics))
    measured = decode.measurements_by_topic(rows, MEASUREMENT_LAYOUTS).withColumnRenamed(ERROR, "_measure_error")
    text = utf8_text(F.col("body"))
    reason = (F.when(F.col("topic").isin(CSV_TOPIC, SOH_TOPIC), F.col("_measure_error"))
              .when(F.col("topic") == F.lit(REGEX_TOPIC),
                    F.when(F.col("body").isNull() | ~text.rlike(READING_PATTERN), F.lit("no_match")))
              .when(F.col("topic") == F.lit(KEYED_TOPIC),
                    F.when(~messages.has_header("key"), F.lit("missing_key"))
                    .when(F.col("body").isNull(), F.lit("null_body"))))
    cols = [*POSITION, "reason", "body"]
    text_bad = measured.select(*POSITION, reason.alias("reason"), "body").where(F.col("reason").isNotNull())
    avro_bad = (avro_reading_changes(msgs, registry).where(F.col(ERROR).isNotNull())
                .select(*POSITION, F.col(ERROR).alias("reason"), "body"))
    return text_bad.select(*cols).unionByName(avro_bad.select(*cols)).dropDuplicates(POSITION)


def decode_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """One quarantine table of all undecodable messages across the topic jobs."""
    msgs = load(spark, root, "messages")
    return quarantine(msgs, load(spark, root, "schema_registry"))


DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT topic, "partition", count(*) AS delivered, count(DISTINCT "offset") AS distinct_offsets,
       count(*) - count(DISTINCT "offset") AS redelivered
FROM messages GROUP BY topic, "partition"
"""


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered, distinct offsets and redelivered copies per topic partition."""
    return messages.delivery_report(load(spark, root, "messages"))


OFFSET_RANGE_REPORT_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM messages GROUP BY topic, "partition"
"""


def offset_range_report(spark: SparkSession, root: str) -> DataFrame:
    """First offset and one past the last offset per topic partition."""
    return messages.offset_ranges(load(spark, root, "messages"))


SINK_BATCH_METRICS_SQL = """
SELECT count(*) AS events_drained, count(*) // 100 AS full_batches,
       CASE WHEN count(*) % 100 > 0 THEN 1 ELSE 0 END AS underfull_batches, 0 AS empty_batches
FROM messages WHERE topic = 'payloads.raw'
"""


def sink_batch_metrics(spark: SparkSession, root: str, batch_size: int = 100) -> DataFrame:
    """Full, underfull and empty sink batches draining the raw payload topic."""
    events = messages.topic(load(spark, root, "messages"), RAW_TOPIC)
    return messages.sink_batch_metrics(events, batch_size)


STRICT_PAYLOAD_INSERT_SQL = """
SELECT body AS payload, count(*) AS occurrences FROM messages
WHERE topic = 'payloads.raw' AND body IS NOT NULL GROUP BY body HAVING count(*) > 1
"""


def insert_payloads(spark: SparkSession, root: str, target: str) -> None:
    """Insert the raw payloads into the new payload-keyed table ``target``; a repeated key fails the whole batch."""
    rows = decode.payload_rows(messages.topic(load(spark, root, "messages"), RAW_TOPIC))
    insert_strict(rows.where(F.col(ERROR).isNull()).select("payload"), ["payload"], target)


def strict_payload_insert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Try the strict insert of the raw payloads and report the keys that made it fail.

    Without a conflict the payloads are written and the report is empty.
    """
    target = target or f"{work_dir(spark, 'strict_payload_insert')}/payloads"
    try:
        insert_payloads(spark, root, target)
    except DuplicateKeyError as failure:
        return failure.conflicts
    return spark.createDataFrame([], "payload binary, occurrences long")


AVRO_SCHEMA_USAGE_SQL = """
WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") * FROM messages WHERE topic = 'readings.avro'),
c AS (
  SELECT CASE WHEN len(list_filter(headers, lambda h: h.key = 'flume.avro.schema.url')) > 0 THEN 'url'
              WHEN len(list_filter(headers, lambda h: h.key = 'flume.avro.schema.literal')) > 0 THEN 'literal'
              ELSE 'default' END AS schema_source,
         CASE WHEN len(list_filter(headers, lambda h: h.key = 'flume.avro.schema.url')) > 0
              THEN decode(list_filter(headers, lambda h: h.key = 'flume.avro.schema.url')[-1].value)
              WHEN len(list_filter(headers, lambda h: h.key = 'flume.avro.schema.literal')) > 0 THEN NULL
              ELSE 'registry:readings/v1' END AS schema_url
  FROM m)
SELECT schema_source, schema_url, count(*) AS messages,
       bool_and(schema_url IS NULL OR schema_url IN (SELECT schema_url FROM schema_registry)) AS known
FROM c GROUP BY schema_source, schema_url
"""


def avro_schema_usage(spark: SparkSession, root: str) -> DataFrame:
    """How Avro reading messages choose their writer schema, and whether it resolves."""
    msgs = messages.distinct_positions(messages.topic(load(spark, root, "messages"), AVRO_TOPIC))
    chosen = avro.schema_choice(msgs, load(spark, root, "schema_registry"), DEFAULT_READING_SCHEMA)
    return (chosen.groupBy("schema_source", "schema_url")
            .agg(F.count(F.lit(1)).alias("messages"), F.bool_and("known").alias("known")))


def wave_precision_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Decoded stream measurements whose wave flag depends on the comparison type.

    Streams compare amplitudes as doubles; the batch tables store them as DECIMAL(7,4),
    rounded half up.  A reading such as 0.99504 is a wave as a double and not after
    rounding.  Lists each such message with both flags, to size how many alerts the
    two paths disagree on.
    """
    rows = decoded_measurements(load(spark, root, "messages").where(F.col("topic").isin(CSV_TOPIC, SOH_TOPIC)))
    as_decimal = rows.select(*rows.columns, *[F.col(c).try_cast("decimal(7,4)").alias(f"_dec_{c}")
                                              for c in ("amplitude_1", "amplitude_2", "amplitude_3")])
    double_wave = wave_predicate(as_double=True)
    decimal_wave = wave_predicate(prefix="_dec_")
    out = as_decimal.select(
        *POSITION, "measurement_id", "amplitude_1", "amplitude_2", "amplitude_3",
        F.coalesce(double_wave, F.lit(False)).alias("wave_as_double"),
        F.coalesce(decimal_wave, F.lit(False)).alias("wave_as_decimal"))
    return out.where(F.col("wave_as_double") != F.col("wave_as_decimal"))
