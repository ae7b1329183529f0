"""Bounded batches, the crash rehearsal and the reconciliation of keyed stream sinks."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests import brute as ref
from tests.oracle import rows_of_spark
from tests.test_streams import READING_COLS, _avro_changes as avro_changes, as_rows, spark_rows
from wavelake.operators.decode import message_seq
from wavelake.plans import streams, topics
from wavelake.plans.tables import load
from wavelake.schemas import MESSAGES, PAYLOAD_SPEC, POSITION, STREAM_MEASUREMENTS_SPEC, TableSpec
from wavelake.session import work_dir
from wavelake.streaming import reconciliation
from wavelake.streaming.sinks import BatchLog, KeyedStreamJob
from wavelake.streaming.topic import bounded_batches


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_every_message_is_accounted_for(spark, request, which):
    root = request.getfixturevalue(which)
    want, stored = {}, set()
    for m in sorted(ref.topic_messages(root, "measures.csv"), key=ref.order_key):
        row = want.setdefault(m["partition"], [0, 0, 0, 0, 0, []])
        reason, decoded = ref.decode_measurement(m)
        row[0] += 1
        row[2 if reason else 4 if decoded["measurement_id"] in stored else 3] += 1
        row[5].append(m["offset"])
        if not reason:
            stored.add(decoded["measurement_id"])
    for row in want.values():
        row[1] = max(row[5]) - min(row[5]) + 1 - len(row[5])
    got = streams.sink_reconciliation(spark, root)
    assert {r["partition"]: list(r[1:]) for r in got.collect()} == {p: row[:5] for p, row in want.items()}
    assert all(r["received"] == r["rejected"] + r["stored"] + r["ignored"] for r in got.collect())


def test_a_lost_message_shows_as_a_difference(spark, sf01):
    job = KeyedStreamJob(spark, work_dir(spark, "t"), reconciliation.tracked(STREAM_MEASUREMENTS_SPEC), "insert", reconciliation.tracking(streams.csv_decoder))
    messages = load(spark, sf01, "messages").where(F.col("topic") == topics.CSV_TOPIC)
    lost = messages.where("partition = 2").agg(F.max("offset")).first()[0]
    job.process(messages.where(f"not (partition = 2 and offset = {lost})"), 0)
    job.process(messages.where("partition = 1"), 1)
    off = {r["partition"]: r["received"] - r["rejected"] - r["stored"] - r["ignored"] for r in reconciliation.reconcile(messages, job).collect()}
    assert off == {0: 0, 1: 0, 2: 1, 3: 0, 4: 0}


def test_a_stopped_stream_loses_and_repeats_nothing(spark, sf01):
    resumed = rows_of_spark(streams.stream_restart_resume(spark, sf01))
    assert resumed == rows_of_spark(streams.csv_measurement_sink_stream(spark, sf01, batch_messages=None))


@pytest.mark.parametrize("limit", [100, 7, 2])
def test_parts_hold_every_message_once(spark, odd, limit):
    rows = load(spark, odd, "messages").where("offset < 12 or offset > 1000000 or partition = 1 and offset < 40")
    rows = rows.unionByName(rows.withColumn("offset", F.col("offset") + 10**12).where("partition = 3")).cache()
    parts = [(number, part.select(*POSITION).collect()) for number, part in bounded_batches(rows, limit)]
    assert [n for n, _ in parts] == list(range(len(parts))) and all(0 < len(p) <= limit for _, p in parts)
    assert sorted(r for _, p in parts for r in p) == sorted(rows.select(*POSITION).distinct().collect())


def test_registered_sinks_write_at_most_100_messages_at_once(spark, sf01):
    work = work_dir(spark, "t")
    streams.payload_sink_stream(spark, sf01, work)
    events = [r["n"] for r in spark.read.parquet(os.path.join(work, "offset_ranges")).groupBy("batch").agg(F.sum("events").alias("n")).collect()]
    assert len(events) > 1 and max(events) <= 100


LOGS = ["changes", "offset_ranges", "rejects"]


@pytest.fixture
def writes(monkeypatch):
    """The name of a job's log for each time that something is written to it."""
    done, write = [], BatchLog.write
    monkeypatch.setattr(BatchLog, "write", lambda self, *args: (done.append(os.path.basename(self.root)), write(self, *args)))
    return done


def made_messages(spark, topic, bodies):
    """Messages made up for a test, dealt over three partitions."""
    start = dt.datetime(2026, 5, 1)
    return spark.createDataFrame([(topic, i % 3, i // 3, start + dt.timedelta(seconds=i), None, body, None) for i, body in enumerate(bodies)], MESSAGES)


def made_topic(spark, topic, bodies):
    root = work_dir(spark, "t")
    made_messages(spark, topic, bodies).write.parquet(f"{root}/messages.parquet")
    return root


def batch_sizes(spark, work):
    return [r["n"] for r in spark.read.parquet(f"{work}/offset_ranges").groupBy("batch").agg(F.sum("events").alias("n")).collect()]


def test_batches_written_together_equal_those_written_alone(spark):
    bodies = [None if i % 20 == 7 else b"%d" % (i % 30) for i in range(70)]
    logs = []
    for together in (1, 3):
        job = KeyedStreamJob(spark, work_dir(spark, "t"), PAYLOAD_SPEC, "insert", streams.payload_decoder, batch_messages=20, together=together)
        for number in (0, 1, 0):
            job.process(made_messages(spark, "t", bodies[35 * number:]), number)
        logs.append([rows_of_spark(spark.read.parquet(f"{job.root}/{name}")) for name in LOGS])
    assert logs[0] == logs[1] and all(logs[0])


def test_payload_batches_share_a_job(spark, writes):
    bodies, work = [None if i % 50 == 7 else b"%d" % (i % 300) for i in range(700)], work_dir(spark, "t")
    table = streams.payload_sink_stream(spark, made_topic(spark, topics.RAW_TOPIC, bodies), work)
    assert sorted(bytes(r["payload"]) for r in table.collect()) == sorted({b for b in bodies if b is not None})
    sizes = batch_sizes(spark, work)
    assert sum(sizes) == 700 and max(sizes) <= 100 and sorted(writes) == LOGS


def made_measurements(n):
    """Comma records made up for a test, with repeated ids and some records too short."""
    return [b"short,1" if i % 50 == 7 else b"m%d,1,2,3,1700000000000,0.25,0.5,%d" % (i % 300, i) for i in range(n)]


def test_measurement_batches_share_a_job(spark, writes):
    bodies, work = made_measurements(700), work_dir(spark, "t")
    table = streams.csv_measurement_sink_stream(spark, made_topic(spark, topics.CSV_TOPIC, bodies), work)
    want = {}
    for i, body in enumerate(bodies):
        if body != b"short,1":
            want.setdefault(f"m{i % 300}", i)
    assert sorted((r["measurement_id"], r["amplitude_3"]) for r in table.collect()) == sorted(want.items())
    sizes = batch_sizes(spark, work)
    assert sum(sizes) == 700 and max(sizes) <= 100 and sorted(writes) == LOGS


def test_a_restarted_stream_shares_jobs_again(spark, writes):
    root, work = made_topic(spark, topics.CSV_TOPIC, made_measurements(700)), work_dir(spark, "t")
    resumed = rows_of_spark(streams.stream_restart_resume(spark, root, work, after=2))
    assert sorted(writes) == sorted(3 * LOGS)  # two batches one by one, then all of them together
    assert sum(batch_sizes(spark, work)) == 700 and resumed == rows_of_spark(streams.csv_measurement_sink_stream(spark, root))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_compacted_readings_equal_all_changes_in_order(spark, request, which):
    root = request.getfixturevalue(which)
    changes = [((ts, topic, *rest), values, unset) for topic, found in (("readings.regex", ref.reading_changes(root)), ("readings.avro", avro_changes(root)))
               for (ts, *rest), values, unset in found if values["reading_id"] is not None]
    want = ref.merge(ref.table(root, "readings"), changes, "reading_id", READING_COLS, "upsert")
    work = work_dir(spark, "t")
    got = streams.readings_table_compaction(spark, root, work)
    assert spark_rows(got, READING_COLS) == as_rows(want, READING_COLS)
    kept = {r["upto"]: r["count"] for r in spark.read.parquet(f"{work}/snapshots").groupBy("upto").count().collect()}
    logged = {r["batch"]: r["count"] for r in spark.read.parquet(f"{work}/changes").groupBy("batch").count().collect()}
    assert len(kept) >= 2 and kept[max(kept)] < sum(n for b, n in logged.items() if b <= max(kept))


@pytest.mark.parametrize("operation", ["upsert", "insert"])
def test_late_and_replayed_batches_after_a_compaction(spark, operation):
    """Made-up changes: any cut, order of arrival and moment of compaction gives one table."""
    rng = random.Random(4)
    spec = TableSpec(T.StructType([T.StructField("k", T.LongType()), T.StructField("a", T.LongType()), T.StructField("b", T.StringType())]), ("k",))
    rows = [("t", 0, i, dt.datetime(2026, 5, 1) + dt.timedelta(seconds=rng.randrange(15)), None,
             f"{rng.randrange(4)},{rng.choice(['', i])},{rng.choice(['', 'null', f'b{i}'])}".encode(), None) for i in range(40)]

    def decoder(batch):
        part = F.split(F.col("body").cast("string"), ",")
        unset = F.array_compact(F.array(*[F.when(part[i] == "", F.lit(c)) for i, c in ((1, "a"), (2, "b"))]))
        changes = batch.select("partition", "offset", part[0].cast("long").alias("k"), part[1].try_cast("long").alias("a"), F.nullif(part[2], F.lit("null")).alias("b"),
                               unset.alias("_unset"), message_seq().alias("_seq"))
        return changes, batch.where("false").select(*POSITION, F.lit("x").alias("reason"), "body")

    def table(batches, every):
        job = KeyedStreamJob(spark, work_dir(spark, "t"), spec, operation, decoder, compact_every=every)
        for number, batch in batches:
            job.process(spark.createDataFrame(batch, MESSAGES), number)
        return rows_of_spark(job.current())

    whole = table([(0, rows)], None)
    mixed = rng.sample(rows, len(rows))
    cuts = [(i, mixed[10 * i:10 * i + 10]) for i in range(4)]
    assert table(cuts, 1) == table(cuts[:2] + [cuts[1]] + cuts[2:] + [cuts[3]], 2) == whole and len(whole) == 4
