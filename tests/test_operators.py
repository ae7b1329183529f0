"""Operator rules on small rows built by the tests, odd rows included."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests import brute as ref
from wavelake.functions.coerce import jvm_double, parse_text, strict_integer
from wavelake.operators import avro, cells, decode, keyed
from wavelake.operators.publish import publish_lines
from wavelake.schemas import MESSAGES, TableSpec
from wavelake.sources.text_tables import typed_measurement_lines
from wavelake.streaming.sinks import validate_options

TS = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def msgs(spark, bodies, topic="t", headers=None):
    rows = []
    for i, b in enumerate(bodies):
        body = b.encode("utf-8") if isinstance(b, str) else b
        rows.append((topic, 0, i, TS + dt.timedelta(seconds=i), None, body, (headers or {}).get(i, [])))
    return spark.createDataFrame(rows, MESSAGES)


def test_delimited_decoding_cases(spark):
    # Made-up message bodies; several are deliberately malformed (short, non-numeric, invalid UTF-8).
    bodies = ["a,1,2,3,1497000000000,0.1,0.2,0.3", "a,1,2", None, "a,1,2,3,x,0.1,0.2,0.3",
              "a,1,2,3,1,0.1,0.2,0.3,extra", "a,1,2,3,1,0,4,0.2", "a,+1,2,3,1,NaN,1.5d,9.0E-4",
              "a, 1,2,3,1,0.1,0.2,0.3", "a,99999999999,2,3,1,0.1,0.2,0.3", "a,1,2,3,1,inf,0.2,0.3",
              b"\xffid,1,2,3,1,0.1,0.2,0.3"]
    got = decode.csv_measurements(msgs(spark, bodies)).orderBy("offset").collect()
    assert [r._error for r in got] == [None, "short_record", "null_body", "bad_value", None, None, None,
                                       "bad_value", "bad_value", "bad_value", None]
    assert got[0].measurement_time == 1497000000000 and got[0].amplitude_3 == 0.3
    assert got[5].amplitude_1 == 0.0 and got[5].amplitude_2 == 4.0
    assert got[6].detector_id == 1 and got[6].amplitude_2 == 1.5 and got[6].amplitude_3 == 0.0009
    assert got[10].measurement_id == "�id"
    soh = decode.soh_measurements(msgs(spark, ["a\x011\x012\x013\x011497000000000\x010.1\x010.2\x010.3"])).first()
    assert (soh.astrophysicist_id, soh.detector_id, soh.galaxy_id) == (1, 2, 3)


def test_key_value_split(spark):
    got = decode.split_key_value(msgs(spark, ["a\x01b\x01c", "a", None, "\x01x"])).orderBy("offset").collect()
    assert (got[0].row_key, got[0].value_text, got[0]._error) == ("a", "b\x01c", None)
    assert got[1]._error == "no_separator" and got[2]._error == "null_body"
    assert (got[3].row_key, got[3].value_text) == ("", "x")


def test_coercion_follows_jvm_parsers(spark):
    texts = [" 1 ", "+5", "1.5d", "inf", "NaN", "Infinity", "0x1p3", "1e400", "", None, "1,5", "-0"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(strict_integer(F.col("s"), T.IntegerType()).alias("i"), jvm_double(F.col("s")).alias("d")).collect()
    ints = [r.i for r in got]
    assert ints == [None, 5, None, None, None, None, None, None, None, None, None, 0]
    dbl = [r.d for r in got]
    assert dbl[0] == 1.0 and dbl[2] == 1.5 and dbl[3] is None and dbl[4] != dbl[4]
    assert dbl[5] == float("inf") and dbl[6] == 8.0 and dbl[7] == float("inf") and dbl[8] is None
    bools = spark.createDataFrame([("TRUE",), ("yes",), ("open",), ("",)], "s string")
    assert [r.b for r in bools.select(parse_text(F.col("s"), T.BooleanType()).alias("b")).collect()] == [True, False, False, False]
    narrow = spark.createDataFrame([("128",), ("127",), ("1.0",)], "s string")
    got = narrow.select(parse_text(F.col("s"), T.ByteType()).alias("b"), parse_text(F.col("s"), T.IntegerType()).alias("i")).collect()
    assert [r.b for r in got] == [None, 127, None] and got[2].i is None


def test_lenient_line_typing(spark):
    # Made-up landed lines, deliberately dirty: a carriage return, blanks, tokens, overflow.
    lines = ["a,1,2,3,4,0.99504,0.0049,0.99505,5\r", "", "\r", "null,,x, 7 ,1,n/a,NaN, 0.5", "b,1,2,3,4,1,5,0.1,0.2",
             "c,2147483648,2,3,4,12345.6,0.1,0.1,1", "d"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = typed_measurement_lines(df).collect()
    assert len(got) == 5
    assert got[0].amplitude_1 == Decimal("0.9950") and got[0].amplitude_3 == Decimal("0.9951") and got[0].mt_time == 5
    odd = got[1]
    assert odd.measurement_id is None and odd.detector_id is None and odd.galaxy_id is None
    assert odd.astrophysicist_id == 7 and odd.amplitude_1 is None and odd.amplitude_2 is None
    assert odd.amplitude_3 == Decimal("0.5000") and odd.mt_time is None
    assert got[2].amplitude_1 == Decimal("1.0000") and got[2].amplitude_2 == Decimal("5.0000")
    assert got[3].detector_id is None and got[3].amplitude_1 is None
    assert got[4].measurement_id == "d" and got[4].detector_id is None


def test_group_numbers():
    pat = r"(?:x)(?<a>\d+)[(](?<b>[^)]*)\((?=y)(?<c>z)\Q(\E(w)(?<d>v)"
    assert decode.group_numbers(pat) == {"a": 1, "b": 2, "c": 3, "d": 5}


SPEC = TableSpec(T.StructType([T.StructField("k", T.IntegerType()), T.StructField("n", T.ByteType()),
                               T.StructField("flag", T.BooleanType()), T.StructField("s", T.StringType())]), ("k",))


def test_regex_rows_missing_and_bad_values(spark):
    # Made-up records; values out of range and unmatched bodies are deliberate.
    pattern = r"\|(?<key>-?\d+),(?<num>-?\d+),(?<flag>\w*)\|"
    spec = decode.RegexSpec(pattern, SPEC, {"k": "key", "n": "num"}, skip_missing=True, skip_bad=True)
    rows = decode.regex_rows(msgs(spark, ["|1,128,TRUE||2,5,no|", "nothing", None, "|99999999999,1,x|"]), spec)
    got = rows.orderBy("offset", "_pos").collect()
    assert [(r.k, r.n, r.flag) for r in got] == [(1, None, True), (2, 5, False), (None, 1, False)]
    assert sorted(got[0]._unset) == ["n", "s"] and got[0]._error is None
    assert got[2]._error == "bad_key"
    strict = decode.RegexSpec(pattern, SPEC, {"k": "key", "n": "num"}, skip_missing=True, skip_bad=False)
    assert [r._error for r in decode.regex_rows(msgs(spark, ["|1,128,TRUE|"]), strict).collect()] == ["bad_value"]
    with pytest.raises(ValueError):
        decode.regex_rows(msgs(spark, ["|1,2,x|"]), decode.RegexSpec(pattern, SPEC, {"k": "key", "n": "num"}))
    rejects = decode.unmatched_messages(msgs(spark, ["|1,128,TRUE|", "nothing", None, ""]), pattern)
    assert sorted(r.offset for r in rejects.collect()) == [1, 2, 3]


PARTIAL = TableSpec(T.StructType([T.StructField("k", T.IntegerType()), T.StructField("a", T.StringType()),
                                  T.StructField("b", T.IntegerType())]), ("k",), {"b": 7})
SEQ_TYPE = "struct<ts:int,partition:int,offset:int,match:int>"


def changes_frame(spark, rows):
    schema = f"k int, a string, b int, _unset array<string>, _seq {SEQ_TYPE}"
    data = [(k, a, b, unset, (i, 0, i, 0)) for i, (k, a, b, unset) in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def test_partial_upsert_keeps_unset_and_defaults(spark):
    base = spark.createDataFrame([(1, "x", 1)], "k int, a string, b int")
    ch = changes_frame(spark, [(1, None, 2, ["a"]), (1, None, None, ["b"]), (2, None, None, ["a", "b"])])
    got = {r.k: (r.a, r.b) for r in keyed.upsert_partial(base, ch, PARTIAL).collect()}
    assert got == {1: (None, 2), 2: (None, 7)}
    first = keyed.upsert_partial(base, changes_frame(spark, [(1, None, 2, ["a"])]), PARTIAL).collect()
    assert [(r.k, r.a, r.b) for r in first] == [(1, "x", 2)]
    ins = {r.k: (r.a, r.b) for r in keyed.insert_ignore(base, ch, PARTIAL).collect()}
    assert ins == {1: ("x", 1), 2: (None, 7)}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["p", "q", None]), st.integers(0, 9),
                          st.sampled_from([[], ["a"], ["b"], ["a", "b"]])), min_size=1, max_size=12),
       st.integers(1, 4))
def test_merges_do_not_depend_on_batch_cuts(spark, rows, cut):
    base = spark.createDataFrame([(0, "base", 0)], "k int, a string, b int")
    all_changes = changes_frame(spark, rows)
    batches = [rows[i:i + cut] for i in range(0, len(rows), cut)]
    for op, mode in ((keyed.insert_ignore, "insert"), (keyed.upsert_partial, "upsert")):
        once = sorted(tuple(r) for r in op(base, all_changes, PARTIAL).collect())
        current, offset = base, 0
        for b in batches:
            data = [(k, a, v, u, (offset + i, 0, offset + i, 0)) for i, (k, a, v, u) in enumerate(b)]
            current = op(current, spark.createDataFrame(data, f"k int, a string, b int, _unset array<string>, _seq {SEQ_TYPE}"), PARTIAL)
            current = spark.createDataFrame(current.collect(), "k int, a string, b int")
            offset += len(b)
        stepwise = sorted(tuple(r) for r in current.collect())
        brute = ref.merge([{"k": 0, "a": "base", "b": 0}],
                          [((i,), {"k": k, "a": a, "b": v}, set(u)) for i, (k, a, v, u) in enumerate(rows)],
                          "k", ["k", "a", "b"], mode)
        # Values of b are never set to NULL here, so a NULL b was never set: its default is 7.
        brute = sorted((r["k"], r["a"], 7 if r["b"] is None else r["b"]) for r in brute)
        assert once == stepwise
        assert once == brute


def test_strict_insert_conflicts(spark):
    ch = spark.createDataFrame([(b"x",), (b"x",), (b"y",), (None,), (None,)], "payload binary")
    got = {bytes(r.payload): r.occurrences for r in keyed.insert_conflicts(ch, ["payload"]).collect()}
    assert got == {b"x": 2}
    current = spark.createDataFrame([(b"y",)], "payload binary")
    got = {bytes(r.payload) for r in keyed.insert_conflicts(ch, ["payload"], current).collect()}
    assert got == {b"x", b"y"}


def test_cells_expiry_and_one_version(spark):
    as_of = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    cutoff = as_of - dt.timedelta(seconds=cells.DEFAULT_TTL_S)
    rows = [("r", "cf", "q", b"\x7f", cutoff), ("r", "cf", "q", b"\x01", cutoff + dt.timedelta(seconds=1)),
            ("s", "cf", "q", b"\x7f", as_of), ("s", "cf", "q", b"\x80", as_of), ("t", "cf", "q", b"z", cutoff)]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value binary, cell_ts timestamp")
    assert cells.expire_cells(df, "2026-06-01 00:00:00").count() == 3
    got = {r.row_key: bytes(r.value) for r in cells.visible_cells(df, "2026-06-01 00:00:00").collect()}
    assert got == {"r": b"\x01", "s": b"\x80"}


def test_put_cells_prefers_new_then_later_position(spark):
    schema = "row_key string, family string, qualifier string, value binary, cell_ts timestamp"
    old = spark.createDataFrame([("r", "cf", "v", b"old", TS), ("o", "cf", "v", b"keep", TS)], schema)
    new = spark.createDataFrame([("r", "cf", "v", b"n1", TS, 0, 5), ("r", "cf", "v", b"n2", TS, 1, 2),
                                 ("o", "cf", "v", b"older", TS - dt.timedelta(seconds=1), 0, 9)],
                                schema + ", partition int, offset long")
    got = {r.row_key: bytes(r.value) for r in cells.put_cells(old, new).collect()}
    assert got == {"r": b"n2", "o": b"keep"}


def test_reverse_time_keys_sort_newest_first(spark):
    rows = [("t", 0, 1, TS, None, b"a", []), ("t", 3, 7, TS + dt.timedelta(milliseconds=5), None, b"b", [])]
    df = spark.createDataFrame(rows, MESSAGES).select(cells.reverse_time_key().alias("k"))
    keys = sorted(r.k for r in df.collect())
    newest = ref.LONG_MAX - ref.epoch_ms(TS + dt.timedelta(milliseconds=5))
    assert keys[0] == f"C.{newest}.3.7"


def test_header_keyed_rows(spark):
    headers = {0: [{"key": "key", "value": b"a"}, {"key": "key", "value": b"b"}],
               1: [{"key": "Key", "value": b"x"}], 2: [{"key": "key", "value": b""}], 3: [{"key": "key", "value": b"k"}]}
    got = decode.header_keyed_rows(msgs(spark, ["p0", "p1", "p2", None], headers=headers)).orderBy("offset").collect()
    assert [(r.key, r._error) for r in got] == [("b", None), (None, "missing_key"), ("", None), ("k", "null_body")]


def test_avro_schema_choice(spark):
    registry = spark.createDataFrame([("u1", '{"type":"record","name":"r","fields":[{"name":"k","type":"long"}]}')],
                                     "schema_url string, schema_text string")
    headers = {0: [{"key": avro.URL_HEADER, "value": b"zz"}, {"key": avro.URL_HEADER, "value": b"u1"},
                   {"key": avro.LITERAL_HEADER, "value": b"{}"}],
               1: [{"key": avro.LITERAL_HEADER, "value": b'{"type":"record","name":"r","fields":[]}'}],
               2: [], 3: [{"key": avro.URL_HEADER, "value": b"missing"}]}
    got = avro.schema_choice(msgs(spark, ["", "", "", ""], headers=headers), registry, "u1").orderBy("offset").collect()
    assert [(r.schema_source, r.schema_url, r.known) for r in got] == [
        ("url", "u1", True), ("literal", None, True), ("default", "u1", True), ("url", "missing", False)]
    assert got[1].schema_text.startswith('{"type":"record"')


def test_publish_appends_after_existing_offsets(spark):
    lines = spark.createDataFrame([(f"line {i}",) for i in range(23)], "line string").repartition(3)
    existing = spark.createDataFrame([(0, 4), (2, 0)], "partition int, offset long")
    got = publish_lines(lines, 5, existing).collect()
    by_part = {}
    for m in got:
        by_part.setdefault(m.partition, []).append(m.offset)
    start = {0: 5, 2: 1}
    for p, offs in by_part.items():
        assert sorted(offs) == list(range(start.get(p, 0), start.get(p, 0) + len(offs)))
    assert sorted(bytes(m.body).decode() for m in got) == sorted(f"line {i}" for i in range(23))


def test_sink_options_are_validated():
    assert validate_options("t", "UPSERT") == "upsert"
    assert validate_options("t", " insert ") == "insert"
    with pytest.raises(ValueError):
        validate_options(None, "insert")
    with pytest.raises(ValueError):
        validate_options("t", "delete")


def test_keyed_job_replay_is_harmless(spark, scratch):
    import os

    from wavelake.plans.streams import keyed_payload_decoder
    from wavelake.schemas import KEYED_PAYLOAD_SPEC
    from wavelake.streaming.sinks import KeyedStreamJob

    job = KeyedStreamJob(spark, os.path.join(scratch, "replay-job"), KEYED_PAYLOAD_SPEC, "upsert", keyed_payload_decoder)
    key = [{"key": "key", "value": b"k"}]
    first = msgs(spark, ["v1", "v2"], headers={0: key, 1: key})
    second = spark.createDataFrame([("t", 0, 9, TS + dt.timedelta(hours=1), None, b"v3", key)], MESSAGES)
    job.process(first, 0)
    job.process(first, 0)
    assert [(r.key, bytes(r.payload)) for r in job.current().collect()] == [("k", b"v2")]
    job.process(second, 1)
    job.process(second, 1)
    assert [(r.key, bytes(r.payload)) for r in job.current().collect()] == [("k", b"v3")]
    assert job.offset_ranges().count() == 2
    metrics = job.sink_metrics(batch_size=2).first()
    assert (metrics.events_drained, metrics.full_batches, metrics.underfull_batches) == (3, 1, 1)


def test_keyed_job_compaction(spark, scratch):
    import os

    from wavelake.plans.streams import keyed_payload_decoder
    from wavelake.schemas import KEYED_PAYLOAD_SPEC
    from wavelake.streaming.sinks import KeyedStreamJob

    job = KeyedStreamJob(spark, os.path.join(scratch, "compact-job"), KEYED_PAYLOAD_SPEC, "insert", keyed_payload_decoder)
    key = [{"key": "key", "value": b"k"}]
    other = [{"key": "key", "value": b"j"}]
    job.process(msgs(spark, ["v1"], headers={0: key}), 0)
    assert job.compact() == 0
    job.process(spark.createDataFrame([("t", 0, 5, TS + dt.timedelta(hours=1), None, b"v2", key),
                                       ("t", 0, 6, TS + dt.timedelta(hours=1), None, b"w", other)], MESSAGES), 1)
    assert sorted((r.key, bytes(r.payload)) for r in job.current().collect()) == [("j", b"w"), ("k", b"v1")]
    assert job.compact() == 1 and job.compact() == 1
    assert sorted((r.key, bytes(r.payload)) for r in job.current().collect()) == [("j", b"w"), ("k", b"v1")]


def test_keyed_job_runs_continuously(spark, scratch, sf01):
    import os

    from wavelake.plans import streams, topics
    from wavelake.streaming.sinks import KeyedStreamJob

    job = KeyedStreamJob(spark, os.path.join(scratch, "continuous"), streams.PAYLOAD_SPEC, "insert",
                         streams.payload_decoder)
    query = job.start(streams.message_source(spark, sf01, topics.RAW_TOPIC), every_s=0.5)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.current().count() == len({bytes(m["body"]) for m in ref.topic_messages(sf01, "payloads.raw")
                                         if m["body"] is not None})


def test_failing_batch_writes_nothing(spark, scratch):
    import os

    from wavelake.plans.streams import keyed_payload_decoder
    from wavelake.schemas import KEYED_PAYLOAD_SPEC
    from wavelake.streaming.sinks import KeyedStreamJob

    job = KeyedStreamJob(spark, os.path.join(scratch, "fail-job"), KEYED_PAYLOAD_SPEC, "insert",
                         keyed_payload_decoder, on_error="fail")
    good = msgs(spark, ["v1"], headers={0: [{"key": "key", "value": b"k"}]})
    job.process(good, 0)
    with pytest.raises(ValueError):
        job.process(msgs(spark, ["no header"]), 1)
    assert job.offset_ranges().select("batch").distinct().count() == 1
    assert [r.key for r in job.current().collect()] == ["k"]


def test_coerce_columns_types_text(spark):
    from wavelake.functions.coerce import coerce_columns

    # Made-up text values, some deliberately invalid for their column.
    df = spark.createDataFrame([("7", "300", "x", "TRUE", "1.5", "1497000000000000")],
                               "k string, d string, s string, c string, g string, t string")
    spec = TableSpec(T.StructType([T.StructField("k", T.LongType()), T.StructField("d", T.ByteType()),
                                   T.StructField("s", T.BinaryType()), T.StructField("c", T.BooleanType()),
                                   T.StructField("g", T.FloatType()), T.StructField("t", T.TimestampType()),
                                   T.StructField("n", T.StringType())]), ("k",))
    r = coerce_columns(df, spec).first()
    assert (r.k, r.d, bytes(r.s), r.c, r.g, r.n) == (7, None, b"x", True, 1.5, None)
    want = dt.datetime.fromtimestamp(1497000000, tz=dt.timezone.utc).astimezone().replace(tzinfo=None)
    assert r.t.replace(tzinfo=None) == want


def test_keyed_job_compacts_every_n_batches(spark, scratch):
    import os

    from wavelake.plans.streams import keyed_payload_decoder
    from wavelake.schemas import KEYED_PAYLOAD_SPEC
    from wavelake.streaming.sinks import KeyedStreamJob

    job = KeyedStreamJob(spark, os.path.join(scratch, "auto-compact"), KEYED_PAYLOAD_SPEC, "upsert",
                         keyed_payload_decoder, compact_every=2)
    key = [{"key": "key", "value": b"k"}]
    for i in range(3):
        job.process(spark.createDataFrame([("t", 0, i, TS + dt.timedelta(seconds=i), None, f"v{i}".encode(), key)],
                                          MESSAGES), i)
    upto, _ = job._folded()
    assert upto == 1
    assert [(r.key, bytes(r.payload)) for r in job.current().collect()] == [("k", b"v2")]


def test_merge_touched_equals_full_merge(spark):
    base = spark.createDataFrame([(k, f"a{k}", k) for k in range(20)], "k int, a string, b int")
    ch = changes_frame(spark, [(3, "x", 1, []), (3, None, None, ["a", "b"]), (25, "n", None, ["b"]), (7, None, 9, ["a"])])
    for op in (keyed.insert_ignore, keyed.upsert_partial, keyed.upsert):
        def merge(cur, c, op=op):
            return op(cur, c, PARTIAL)
        full = sorted(tuple(r) for r in merge(base, ch).collect())
        touched = keyed.merge_touched(base, ch, ["k"], merge)
        assert sorted(tuple(r) for r in touched.collect()) == full
        assert sorted(tuple(r) for r in keyed.merge_touched(base, ch, ["k"], merge, max_touched=1).collect()) == full
    from tests.oracle import plan_text
    plan = plan_text(keyed.merge_touched(base, ch, ["k"], lambda cur, c: keyed.upsert_partial(cur, c, PARTIAL)))
    assert "BroadcastHashJoin LeftAnti" in plan


def test_strict_insert_stream_fails_on_repeated_keys(spark, scratch):
    import os

    from wavelake.plans.streams import keyed_payload_decoder
    from wavelake.schemas import KEYED_PAYLOAD_SPEC
    from wavelake.streaming.sinks import DuplicateKeyError, KeyedStreamJob

    job = KeyedStreamJob(spark, os.path.join(scratch, "strict-job"), KEYED_PAYLOAD_SPEC, "insert",
                         keyed_payload_decoder, ignore_duplicates=False)
    k0 = [{"key": "key", "value": b"key-0"}]
    k1 = [{"key": "key", "value": b"key-1"}]
    first = msgs(spark, ["a"], headers={0: k0})
    job.process(first, 0)
    job.process(first, 0)
    with pytest.raises(DuplicateKeyError):
        job.process(msgs(spark, ["b", "c"], headers={0: k1, 1: k1}), 1)
    with pytest.raises(DuplicateKeyError):
        job.process(msgs(spark, ["d"], headers={0: k0}), 1)
    assert job.offset_ranges().select("batch").distinct().count() == 1
    job.process(msgs(spark, ["e"], headers={0: k1}), 1)
    assert sorted((r.key, bytes(r.payload)) for r in job.current().collect()) == [("key-0", b"a"), ("key-1", b"e")]


def test_keyed_job_logs_offset_ranges(spark, scratch, caplog):
    import logging
    import os

    from wavelake.plans.streams import keyed_payload_decoder
    from wavelake.schemas import KEYED_PAYLOAD_SPEC
    from wavelake.streaming.sinks import KeyedStreamJob

    job = KeyedStreamJob(spark, os.path.join(scratch, "logged-job"), KEYED_PAYLOAD_SPEC, "insert", keyed_payload_decoder)
    with caplog.at_level(logging.INFO, logger="wavelake.streaming.sinks"):
        job.process(msgs(spark, ["a", "b"], headers={0: [{"key": "key", "value": b"k"}]}), 0)
    text = caplog.text
    assert "batch 0 read t[0] offsets 0 until 2 (2 events)" in text and "batch 0 rejected 1 messages" in text


def test_matched_groups_with_marks_in_the_text(spark):
    """Texts that hold the marks used to cut matches apart give the same groups as others."""
    texts = ["a=1;b=;", "none", "", None, "x\u0001=2;y=3;", "\u0002k=4;", "a=1;\u0002b=2\u0001;", "q=$1;\\w=2;"]
    pattern = r"(?<name>[^=;]*)=(?<value>[^;]*);"
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = rows.select("text", decode.matched_groups(F.col("text"), pattern, [2, 1]).alias("found")).collect()
    for row in got:
        want = None if row.text is None else [[value, name] for name, value in re.findall(r"([^=;]*)=([^;]*);", row.text)]
        assert row.found == want
