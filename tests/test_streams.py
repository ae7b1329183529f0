"""Streaming jobs checked against brute-force Python restatements of their rules."""

from __future__ import annotations

import datetime as dt
import glob
import os
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import brute as ref
from tests.oracle import norm
from wavelake.operators import avro
from wavelake.plans import layout, streams

MEASURE_COLS = ref.CSV_ORDER
READING_COLS = ["reading_id", "detector_id", "channel", "galaxy_id", "sample_time", "raw", "site",
                "calibrated", "gain", "amplitude", "note"]


def as_rows(dicts, cols):
    return sorted((tuple(norm(d[c]) for c in cols) for d in dicts), key=repr)


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def work(scratch, name):
    return os.path.join(scratch, "streams", name)


@pytest.fixture(params=["sf01", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_csv_measurement_sink(spark, root, scratch):
    got = streams.csv_measurement_sink_stream(spark, root, work(scratch, f"csv-{os.path.basename(root)}"))
    first = {}
    for m in sorted(ref.topic_messages(root, "measures.csv"), key=ref.order_key):
        reason, row = ref.decode_measurement(m)
        if reason is None and row["measurement_id"] not in first:
            first[row["measurement_id"]] = row
    assert spark_rows(got, MEASURE_COLS) == as_rows(first.values(), MEASURE_COLS)


def _keyed_payloads(root, keep_last):
    out = {}
    for m in sorted(ref.topic_messages(root, "payloads.keyed"), key=ref.order_key):
        if not ref.has_header(m, "key") or m["body"] is None:
            continue
        key = ref.last_header(m, "key").decode("utf-8", "replace")
        if keep_last or key not in out:
            out[key] = {"key": key, "payload": m["body"]}
    return out.values()


def test_keyed_payload_upsert_and_insert(spark, root, scratch):
    tag = os.path.basename(root)
    up = streams.keyed_payload_sink_stream(spark, root, work(scratch, f"kp-up-{tag}"))
    ins = streams.keyed_payload_insert_stream(spark, root, work(scratch, f"kp-in-{tag}"))
    assert spark_rows(up, ["key", "payload"]) == as_rows(_keyed_payloads(root, True), ["key", "payload"])
    assert spark_rows(ins, ["key", "payload"]) == as_rows(_keyed_payloads(root, False), ["key", "payload"])


def test_soh_measurement_cells(spark, root, scratch):
    got = streams.soh_measurement_cell_stream(spark, root, work(scratch, f"sohcells-{os.path.basename(root)}"))
    best = {}
    for m in ref.topic_messages(root, "measures.soh"):
        reason, _ = ref.decode_measurement(m)
        if reason is not None:
            continue
        fields = m["body"].decode("utf-8", "replace").split("\x01")
        for name, text in zip(ref.SOH_ORDER[1:], fields[1:8]):
            k = (fields[0], "cf", name)
            cand = ((m["ts"], m["partition"], m["offset"]), text.encode("utf-8"), m["ts"])
            if k not in best or cand[0] > best[k][0]:
                best[k] = cand
    want = [{"row_key": k[0], "family": k[1], "qualifier": k[2], "value": v[1], "cell_ts": v[2]} for k, v in best.items()]
    assert spark_rows(got) == as_rows(want, got.columns)


def test_keyvalue_cells_put_into_existing_table(spark, root, scratch):
    got = streams.keyvalue_cell_stream(spark, root, work(scratch, f"kv-{os.path.basename(root)}"))
    best = {}
    for c in ref.table(root, "cells"):
        k = (c["row_key"], c["family"], c["qualifier"])
        cand = ((c["cell_ts"], 0, -1, -1, c["value"]), c)
        if k not in best or cand[0] > best[k][0]:
            best[k] = cand
    for m in ref.topic_messages(root, "measures.soh"):
        if m["body"] is None:
            continue
        text = m["body"].decode("utf-8", "replace")
        if "\x01" not in text:
            continue
        key, rest = text.split("\x01", 1)
        cell = {"row_key": key, "family": "cf", "qualifier": "value", "value": rest.encode("utf-8"), "cell_ts": m["ts"]}
        cand = ((m["ts"], 1, m["partition"], m["offset"], b""), cell)
        k = (key, "cf", "value")
        if k not in best or cand[0] > best[k][0]:
            best[k] = cand
    assert spark_rows(got) == as_rows([v[1] for v in best.values()], got.columns)


def test_flume_regex_cells(spark, root, scratch):
    got = streams.flume_regex_cell_stream(spark, root, work(scratch, f"flume-{os.path.basename(root)}"))
    want = []
    for m in ref.topic_messages(root, "measures.csv"):
        if m["body"] is None:
            continue
        text = m["body"].decode("utf-8", "replace")
        if any(ch in text for ch in ref.JAVA_LINE_BREAKS):
            continue
        want.append({"row_key": f"{m['topic']}-{m['partition']}-{m['offset']}", "family": "cf",
                     "qualifier": "payload", "value": text.encode("utf-8"), "cell_ts": m["ts"]})
    assert spark_rows(got) == as_rows(want, got.columns)


def test_reverse_time_cells(spark, root, scratch):
    got = streams.soh_reverse_time_stream(spark, root, work(scratch, f"rt-{os.path.basename(root)}"))
    want = [{"row_key": f"C.{ref.LONG_MAX - ref.epoch_ms(m['ts'])}.{m['partition']}.{m['offset']}",
             "family": "cf", "qualifier": "colName", "value": m["body"], "cell_ts": m["ts"]}
            for m in ref.topic_messages(root, "measures.soh") if m["body"] is not None]
    assert spark_rows(got) == as_rows(want, got.columns)
    keys = sorted(r.row_key for r in got.collect())
    newest = max(ref.topic_messages(root, "measures.soh"), key=lambda m: m["ts"] if m["body"] is not None else ref.EPOCH)
    assert keys[0].startswith(f"C.{ref.LONG_MAX - ref.epoch_ms(newest['ts'])}.")


def test_wave_alerts_master_append_and_hourly_counts(spark, root, scratch):
    tag = os.path.basename(root)
    rows = ref.decoded(root)
    alerts = streams.stream_wave_alerts(spark, root, work(scratch, f"alerts-{tag}"))
    want = [{"topic": m["topic"], "partition": m["partition"], "offset": m["offset"], "ts": m["ts"], **r}
            for m, r in rows if ref.is_wave(r)]
    assert spark_rows(alerts) == as_rows(want, alerts.columns)

    dets = {d["detector_id"]: d for d in ref.table(root, "detectors")}
    gals = {g["galaxy_id"]: g for g in ref.table(root, "galaxies")}
    asts = {a["astrophysicist_id"]: a for a in ref.table(root, "astrophysicists")}
    master = streams.stream_master_append(spark, root, work(scratch, f"master-{tag}"))
    want = []
    for _, r in rows:
        if r["detector_id"] in dets and r["galaxy_id"] in gals and r["astrophysicist_id"] in asts:
            d, g, a = dets[r["detector_id"]], gals[r["galaxy_id"]], asts[r["astrophysicist_id"]]
            want.append({**r, **{k: d[k] for k in ("detector_name", "country")},
                         **{k: g[k] for k in ("galaxy_name", "galaxy_type")},
                         "astrophysicist_name": a["astrophysicist_name"], "flag": "Y" if ref.is_wave(r) else "N"})
    assert spark_rows(master) == as_rows(want, master.columns)

    counts = streams.hourly_wave_counts(spark, root, work(scratch, f"hourly-{tag}"))
    agg = Counter()
    waves = Counter()
    for _, r in rows:
        hour = ref.EPOCH + dt.timedelta(milliseconds=(r["measurement_time"] // 3_600_000) * 3_600_000)
        agg[(r["detector_id"], hour)] += 1
        waves[(r["detector_id"], hour)] += int(ref.is_wave(r))
    want = [{"detector_id": k[0], "hour_start": k[1], "messages": n, "waves": waves[k]} for k, n in agg.items()]
    assert spark_rows(counts) == as_rows(want, counts.columns)


def test_message_landing_once_per_position(spark, root, scratch):
    path = work(scratch, f"landing-{os.path.basename(root)}")
    got = streams.message_landing(spark, root, path)
    want = [{**m, "day": m["ts"].astimezone(dt.timezone.utc).date()} for m in ref.distinct_positions(ref.messages(root))]
    assert spark_rows(got) == as_rows(want, got.columns)
    assert glob.glob(os.path.join(path, "rows", "topic=*", "day=*", "batch=*", "*.parquet"))


def _readings_expected(root, mode):
    return ref.merge(ref.table(root, "readings"), ref.reading_changes(root), "reading_id", READING_COLS, mode)


def test_regex_reading_upsert_and_insert(spark, root, scratch):
    tag = os.path.basename(root)
    up = streams.regex_reading_sink_stream(spark, root, work(scratch, f"rx-up-{tag}"))
    assert spark_rows(up, READING_COLS) == as_rows(_readings_expected(root, "upsert"), READING_COLS)
    ins = streams.regex_reading_insert_stream(spark, root, work(scratch, f"rx-in-{tag}"))
    assert spark_rows(ins, READING_COLS) == as_rows(_readings_expected(root, "insert"), READING_COLS)


def _avro_changes(root):
    registry = {r["schema_url"]: r["schema_text"] for r in ref.table(root, "schema_registry")}
    from wavelake.schemas import READINGS_SPEC
    out = []
    for m in ref.topic_messages(root, "readings.avro"):
        if ref.has_header(m, avro.URL_HEADER):
            text = registry.get(ref.last_header(m, avro.URL_HEADER).decode("utf-8", "replace"))
        elif ref.has_header(m, avro.LITERAL_HEADER):
            text = ref.last_header(m, avro.LITERAL_HEADER).decode("utf-8", "replace")
        else:
            text = registry.get("registry:readings/v1")
        try:
            record = avro.read_datum(avro.parse_schema(text), m["body"])
            values, unset = avro._conform(READINGS_SPEC, record, {"reading_id": {"long"}})
        except (ValueError, TypeError, AttributeError):
            continue
        if values.get("gain") is not None:
            values["gain"] = float(__import__("numpy").float32(values["gain"]))
        out.append(((m["ts"], m["partition"], m["offset"], 0), values, set(unset)))
    return out


def test_avro_reading_upsert_and_insert(spark, root, scratch):
    tag = os.path.basename(root)
    base = ref.table(root, "readings")
    changes = _avro_changes(root)
    up = streams.avro_reading_sink_stream(spark, root, work(scratch, f"av-up-{tag}"))
    assert spark_rows(up, READING_COLS) == as_rows(ref.merge(base, changes, "reading_id", READING_COLS, "upsert"), READING_COLS)
    ins = streams.avro_reading_insert_stream(spark, root, work(scratch, f"av-in-{tag}"))
    assert spark_rows(ins, READING_COLS) == as_rows(ref.merge(base, changes, "reading_id", READING_COLS, "insert"), READING_COLS)


def test_stream_preview_first_ten_per_batch(spark, sf01, scratch):
    got = streams.stream_preview(spark, sf01, work(scratch, "preview"))
    rows = got.collect()
    assert len(rows) == 10 and sorted(r["rank"] for r in rows) == list(range(1, 11))
    positions = sorted((m["topic"], m["partition"], m["offset"]) for m, _ in ref.decoded(sf01))
    assert sorted((r.topic, r.partition, r.offset) for r in rows) == positions[:10]


def test_line_feed_publish_gap_free(spark, sf01, scratch):
    topic = work(scratch, "published-topic")
    first = layout.line_feed_publish(spark, sf01, topic)
    lines = [r["line"] for r in ref.table(sf01, "landed_lines")]
    msgs = first.collect()
    assert Counter(bytes(m.body) for m in msgs) == Counter(s.encode("utf-8") for s in lines)
    by_part = {}
    for m in msgs:
        assert 0 <= m.partition < 5 and m.key is None
        by_part.setdefault(m.partition, []).append(m.offset)
    for offs in by_part.values():
        assert sorted(offs) == list(range(len(offs)))
    again = layout.line_feed_publish(spark, sf01, topic).collect()
    by_part = {}
    for m in again:
        by_part.setdefault(m.partition, []).append(m.offset)
    for offs in by_part.values():
        assert sorted(offs) == list(range(len(offs)))
    assert len(again) == 2 * len(lines)


def test_key_clustered_layout(spark, sf01, scratch):
    path = work(scratch, "clustered")
    got = layout.key_clustered_write(spark, sf01, path, files=4)
    assert spark_rows(got) == as_rows(ref.table(sf01, "readings"), got.columns)
    ranges = []
    for f in sorted(glob.glob(os.path.join(path, "part-*.parquet"))):
        pf = pq.ParquetFile(f)
        ids = pf.read(columns=["reading_id"]).column(0).to_pylist()
        assert ids == sorted(ids)
        assert pf.metadata.row_group(0).column(0).compression == "ZSTD"
        ranges.append((ids[0], ids[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def _avro_long(n: int) -> bytes:
    n, out = (n << 1) ^ (n >> 63), b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def test_avro_decoder_reads_known_datums():
    schema = avro.parse_schema('''{"type": "record", "name": "reading", "fields": [
        {"name": "reading_id", "type": "long"}, {"name": "amplitude", "type": "double"},
        {"name": "note", "type": ["string", "null"]}, {"name": "calibrated", "type": "boolean"}]}''')
    for number, amplitude, note, calibrated in [(0, 0.25, None, True), (-65, 0.9951, "dérive", False), (2 ** 62, -1.5, "", True)]:
        text = b"\x02" if note is None else b"\x00" + _avro_long(len(note.encode())) + note.encode()
        body = _avro_long(number) + struct.pack("<d", amplitude) + text + bytes([calibrated])
        row = avro.read_datum(schema, body)
        assert [row[c][0] for c in ("reading_id", "amplitude", "note", "calibrated")] == [number, amplitude, note, calibrated]
        for broken in (body[:-1], body + b"\x00"):
            with pytest.raises(avro.AvroDatumError):
                avro.read_datum(schema, broken)


def test_line_publisher_stream(spark, scratch):
    folder = work(scratch, "line-feed")
    os.makedirs(folder)
    for i, chunk in enumerate((["a", "b", "c"], ["d", "e", "", "f", "g", "h", "a"])):
        with open(os.path.join(folder, f"lines-{i}.txt"), "w") as fh:
            fh.write("\n".join(chunk) + "\n")
        os.utime(os.path.join(folder, f"lines-{i}.txt"), (1_000_000 + i, 1_000_000 + i))
    publisher = layout.LinePublisher(spark, work(scratch, "line-topic"), partitions=3)
    publisher.run(spark.readStream.option("maxFilesPerTrigger", 1).text(folder))
    got = publisher.messages().collect()
    assert Counter(bytes(m.body).decode() for m in got) == Counter(["a", "b", "c", "d", "e", "", "f", "g", "h", "a"])
    by_part = {}
    for m in got:
        by_part.setdefault(m.partition, []).append(m.offset)
    assert all(sorted(o) == list(range(len(o))) for o in by_part.values())
    batch = spark.read.text(os.path.join(folder, "lines-1.txt"))
    publisher.process(batch, 1)
    assert sorted((m.partition, m.offset) for m in publisher.messages().collect()) == sorted((m.partition, m.offset) for m in got)


def test_append_once_across_batches(spark, scratch):
    from wavelake.functions.keys import utc_day
    from wavelake.schemas import MESSAGES
    from wavelake.streaming.sinks import AppendOnceSink
    from pyspark.sql import functions as F

    ts = dt.datetime(2026, 5, 1, 23, 59, tzinfo=dt.timezone.utc)
    rows = [("a", 0, i, ts + dt.timedelta(minutes=i), None, b"x", []) for i in range(3)]
    sink = AppendOnceSink(spark, work(scratch, "append-once"), partition_by=("topic", "day"))

    def batch(rs):
        return spark.createDataFrame(rs, MESSAGES).withColumn("day", utc_day(F.col("ts")))

    sink.process(batch(rows[:2] + rows[:1]), 0)
    sink.process(batch(rows[1:]), 1)
    sink.process(batch(rows[1:]), 1)
    got = sorted((r.offset, str(r.day)) for r in sink.read().collect())
    assert got == [(0, "2026-05-01"), (1, "2026-05-02"), (2, "2026-05-02")]


def test_landing_and_alerts_over_many_batches(spark, sf01, scratch):
    from wavelake.plans.tables import load
    from wavelake.streaming.topic import file_stream

    topic_dir = work(scratch, "many-batches-topic")
    # Cut the dump into small files so copies of a position fall into different micro-batches.
    load(spark, sf01, "messages").repartition(7).write.option("maxRecordsPerFile", 400).parquet(topic_dir)
    landed = streams.message_landing(spark, sf01, work(scratch, "many-landing"),
                                     source=file_stream(spark, topic_dir, "*.parquet", 2))
    want = [{**m, "day": m["ts"].astimezone(dt.timezone.utc).date()} for m in ref.distinct_positions(ref.messages(sf01))]
    assert spark_rows(landed) == as_rows(want, landed.columns)
    alerts = streams.stream_wave_alerts(spark, sf01, work(scratch, "many-alerts"),
                                        source=file_stream(spark, topic_dir, "*.parquet", 2))
    want = [{"topic": m["topic"], "partition": m["partition"], "offset": m["offset"], "ts": m["ts"], **r}
            for m, r in ref.decoded(sf01) if ref.is_wave(r)]
    assert spark_rows(alerts) == as_rows(want, alerts.columns)


def test_keyed_jobs_over_many_batches(spark, sf01, scratch):
    from wavelake.plans.tables import load
    from wavelake.streaming.topic import file_stream

    topic_dir = work(scratch, "many-keyed-topic")
    # Files are cut in no particular time order, so batch order differs from message order.
    load(spark, sf01, "messages").repartition(5).write.option("maxRecordsPerFile", 500).parquet(topic_dir)

    def src():
        return file_stream(spark, topic_dir, "*.parquet", 2)

    up = streams.regex_reading_sink_stream(spark, sf01, work(scratch, "many-rx"), source=src())
    assert spark_rows(up, READING_COLS) == as_rows(_readings_expected(sf01, "upsert"), READING_COLS)
    single = streams.keyvalue_cell_stream(spark, sf01, work(scratch, "one-kv"))
    many = streams.keyvalue_cell_stream(spark, sf01, work(scratch, "many-kv"), source=src())
    assert spark_rows(many) == spark_rows(single)
    counts_one = streams.hourly_wave_counts(spark, sf01, work(scratch, "one-hourly"))
    counts_many = streams.hourly_wave_counts(spark, sf01, work(scratch, "many-hourly"), source=src())
    assert spark_rows(counts_many) == spark_rows(counts_one)


def test_stream_sink_metrics(spark, sf01, scratch):
    from tests.oracle import assert_same
    from wavelake.plans import topics

    got = streams.stream_sink_metrics(spark, sf01, work(scratch, "sink-metrics"))
    assert_same(got, sf01, topics.SINK_BATCH_METRICS_SQL)


def test_live_hourly_counts_match_exact_counts_in_one_batch(spark, sf01, scratch):
    live = streams.hourly_wave_counts_live(spark, sf01, work(scratch, "live-hourly"))
    exact = streams.hourly_wave_counts(spark, sf01, work(scratch, "exact-hourly"))
    assert spark_rows(live) == spark_rows(exact)


def test_live_hourly_counts_drop_rows_beyond_lateness(spark, scratch):
    from wavelake.schemas import MESSAGES

    folder = work(scratch, "live-late-topic")
    base = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
    ms = ref.epoch_ms(base)

    # Made-up comma records: two on time, then (once the watermark has moved) one 5 h and
    # one 10 h older than them.
    def msg(offset, event_ms):
        body = f"m{offset},1,1,1,{event_ms},0.5,0.5,0.5".encode()
        return ("measures.csv", 0, offset, base, None, body, [])

    batches = [[msg(0, ms)], [msg(1, ms + 60_000)], [msg(2, ms + 120_000)],
               [msg(3, ms - 5 * 3_600_000), msg(4, ms - 10 * 3_600_000)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
        for f in glob.glob(os.path.join(folder, f"b{i}", "*.parquet")):
            os.utime(f, (1_000_000 + i, 1_000_000 + i))
    from wavelake.streaming.topic import file_stream

    live = streams.hourly_wave_counts_live(spark, "", work(scratch, "live-late"),
                                           source=file_stream(spark, folder + "/*", "*.parquet", 1))
    got = {r.hour_start.hour: r.messages for r in live.collect()}
    assert got == {12: 3, 7: 1}
