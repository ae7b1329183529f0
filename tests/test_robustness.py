"""Inputs that once lost rows, changed values or ended a job.  All malformed values are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelake.functions.coerce import strict_integer
from wavelake.functions.keys import utc_hour_start_of_millis
from wavelake.operators import avro_datum
from wavelake.plans import streams, topics
from wavelake.schemas import KEYED_PAYLOAD_SPEC, MESSAGES
from wavelake.streaming.sinks import KeyedStreamJob
from wavelake.streaming.topic import file_stream

TIME = dt.datetime(2026, 5, 1)


@pytest.mark.parametrize("layout", ["folder", "by topic"])
def test_streams_read_message_tables_stored_as_folders(spark, scratch, sf001, layout):
    root = os.path.join(scratch, f"folder-table-{layout.replace(' ', '-')}")
    writer = spark.read.parquet(f"{sf001}/messages.parquet").repartition(3).write
    (writer.partitionBy("topic") if layout == "by topic" else writer).parquet(f"{root}/messages.parquet")
    rows = lambda where: sorted(map(str, streams.csv_measurement_sink_stream(spark, where).collect()))
    assert rows(root) == rows(sf001) != []


def test_a_missing_message_table_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams.message_source(spark, os.path.join(scratch, "nowhere"))


@pytest.mark.parametrize("operation", ["insert", "upsert"])
def test_folding_changes_keeps_message_order(spark, scratch, operation):
    header = [{"key": "key", "value": b"k"}]
    found = []
    for fold in (None, 1):
        job = KeyedStreamJob(spark, os.path.join(scratch, f"fold-{operation}-{fold}"), KEYED_PAYLOAD_SPEC, operation, streams.keyed_payload_decoder, compact_every=fold)
        for batch, (hour, body) in enumerate([(2, b"late"), (1, b"early"), (3, b"last")]):
            job.process(spark.createDataFrame([("t", 0, hour, TIME + dt.timedelta(hours=hour), None, body, header)], MESSAGES), batch)
        found.append([bytes(r["payload"]) for r in job.current().collect()])
    assert found[0] == found[1] == [b"early" if operation == "insert" else b"last"]


def test_integers_end_where_their_digits_end(spark):
    df = spark.createDataFrame([("1",), ("1\n",), ("-7",)], "v string")
    assert [r[0] for r in df.select(strict_integer(F.col("v"), T.IntegerType())).collect()] == [1, None, -7]


def test_times_beyond_a_timestamp_have_no_hour(spark):
    df = spark.createDataFrame([(0,), (2 ** 63 - 1,), (-2 ** 63,), (None,)], "v long")
    assert [r[0] is None for r in df.select(utc_hour_start_of_millis(F.col("v"))).collect()] == [False, True, True, True]


def test_odd_avro_input_is_refused_not_fatal():
    for fields in ([{"type": "long"}], ["x"], [{"name": "a"}]):
        with pytest.raises(avro_datum.AvroSchemaError):
            avro_datum.parse_schema(json.dumps({"type": "record", "name": "r", "fields": fields}))
    with pytest.raises(avro_datum.AvroDatumError):
        avro_datum.read_datum((("a", "long"),), b"\xff" * 9 + b"\x7f")
    values, _ = avro_datum.conform(["a", "b"], {"a": T.StringType(), "b": T.StringType()}, (), {"a": (True, "boolean"), "b": (b"x", "bytes")}, {})
    assert values == {"a": "true", "b": "x"}


def test_nested_avro_fields_are_read_and_passed_over():
    node = {"type": "record", "name": "node", "namespace": "x", "fields": [{"name": "v", "type": "int"}, {"name": "next", "type": ["null", "node"]}]}
    fields = [{"name": "a", "type": "long"}, {"name": "list", "type": {"type": "array", "items": node}}, {"name": "same", "type": "x.node"},
              {"name": "map", "type": {"type": "map", "values": {"type": "fixed", "name": "f", "size": 2}}}, {"name": "e", "type": {"type": "enum", "name": "e", "symbols": ["P", "Q"]}}]
    schema = avro_datum.parse_schema(json.dumps({"type": "record", "name": "r", "fields": fields}))
    body = b"\x02" + b"\x03\x06\x02\x02\x04\x00\x04\x00\x00" + b"\x02\x00" + b"\x02\x02kzz\x00" + b"\x02"
    record = avro_datum.read_datum(schema, body)
    assert {k: v for k, (v, _) in record.items()} == {"a": 1, "list": [{"v": 1, "next": {"v": 2, "next": None}}, {"v": 2, "next": None}],
                                                      "same": {"v": 1, "next": None}, "map": {"k": b"zz"}, "e": "Q"}
    values, unset = avro_datum.conform(["a", "e", "list"], {"a": T.LongType(), "e": T.StringType(), "list": T.StringType()}, ("a",), record, {})
    assert values["e"] == "Q" and json.loads(values["list"])[1] == {"v": 2, "next": None} and not unset
    for cut in range(len(body)):
        with pytest.raises(avro_datum.AvroDatumError):
            avro_datum.read_datum(schema, body[:cut])
    endless = avro_datum.parse_schema(json.dumps({"type": "record", "name": "r", "fields": [{"name": "n", "type": {"type": "array", "items": "null"}}]}))
    with pytest.raises(avro_datum.AvroDatumError):
        avro_datum.read_datum(endless, b"\xfe" + b"\xff" * 7 + b"\x7f" + b"\x00")


def test_an_avro_time_beyond_64_bits_is_a_mismatch():
    kinds = {"t": T.TimestampType()}
    assert avro_datum.conform(["t"], kinds, (), {"t": (5, ("long", "timestamp-millis"))}, {})[0] == {"t": 5000}
    with pytest.raises(TypeError):
        avro_datum.conform(["t"], kinds, (), {"t": (2 ** 62, ("long", "timestamp-millis"))}, {})


def test_site_names_keep_their_accents(spark, scratch):
    # Made-up messages of stations that write ISO-8859-1.
    bodies = ["7\x01Vall\u00e9e Nord ", "8\x01", "x\x01bad", "9", "7\x01\u00c5s\x01b", None]
    rows = [("sites", 0, i, TIME, None, None if b is None else b.encode("latin-1"), None) for i, b in enumerate(bodies)]
    path = os.path.join(scratch, "site-names")
    spark.createDataFrame(rows, MESSAGES).write.parquet(path)
    got = streams.site_name_stream(spark, file_stream(spark, path), "iso-8859-1").collect()
    assert {(r.reading_id, r.site, bytes(r.site_bytes)) for r in got} == {(7, "\u00c5s\x01b", b"\xc5s\x01b"), (8, "", b"")}
    with pytest.raises(ValueError, match="unknown charset"):
        streams.site_name_stream(spark, file_stream(spark, path), "latin-one")


def test_live_counts_pass_over_times_beyond_a_timestamp(spark, scratch):
    # Made-up measurements, one with a valid number that no timestamp holds.
    bodies = [b"a,1,1,1,3600000,0.1,0.1,0.1", b"b,1,1,1,9223372036854775807,0.1,0.1,0.1"]
    root = os.path.join(scratch, "live-times")
    spark.createDataFrame([(topics.CSV_TOPIC, 0, i, TIME, None, b, None) for i, b in enumerate(bodies)], MESSAGES).write.parquet(f"{root}/messages.parquet")
    assert [(r.detector_id, r.messages) for r in streams.hourly_wave_counts_live(spark, root).collect()] == [(1, 1)]


def test_a_record_with_a_key_out_of_range_is_rejected(spark):
    body = b"|99999999999999999999,1,2,3,4,raw,site,true,1.0,2.0|"
    batch = spark.createDataFrame([(topics.REGEX_TOPIC, 0, 1, TIME, None, body, None), (topics.REGEX_TOPIC, 0, 2, TIME, None, b"nothing", None)], MESSAGES)
    changes, rejects = streams.regex_decoder(batch)
    assert changes.count() == 0 and sorted(r["reason"] for r in rejects.collect()) == ["bad_key", "no_match"]
