"""Batch jobs over the message dump and the cell table."""

from __future__ import annotations

import pytest

from tests import brute as ref
from tests.oracle import assert_same, norm
from wavelake.plans import cells as c
from wavelake.plans import topics as t
from wavelake.schemas import MESSAGES

EXACT = [
    (t.duplicate_delivery_report, t.DUPLICATE_DELIVERY_REPORT_SQL),
    (t.offset_range_report, t.OFFSET_RANGE_REPORT_SQL),
    (t.sink_batch_metrics, t.SINK_BATCH_METRICS_SQL),
    (t.strict_payload_insert, t.STRICT_PAYLOAD_INSERT_SQL),
    (t.avro_schema_usage, t.AVRO_SCHEMA_USAGE_SQL),
    (c.cell_expiry, c.CELL_EXPIRY_SQL),
    (c.visible_cells, c.VISIBLE_CELLS_SQL),
    (c.latest_reverse_time_cells, c.LATEST_REVERSE_TIME_CELLS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_backfill_matches_python_decoder(spark, request, which):
    root = request.getfixturevalue(which)
    got = t.topic_backfill_measurements(spark, root)
    cols = got.columns
    want = sorted((tuple(norm(r[k]) for k in cols) for r in ref.backfill(root)), key=repr)
    have = sorted((tuple(norm(r[k]) for k in cols) for r in got.collect()), key=repr)
    assert len(have) == len(want)
    assert have == want


def test_quarantine_reasons(spark, sf01):
    q = t.decode_quarantine(spark, sf01)
    rows = q.collect()
    positions = [(r.topic, r.partition, r.offset) for r in rows]
    assert len(positions) == len(set(positions))
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r.topic, set()).add(r.reason)
    assert by_topic["measures.csv"] <= {"null_body", "short_record", "bad_value"}
    assert by_topic["readings.regex"] == {"no_match"}
    assert by_topic["readings.avro"] <= {"unknown_schema", "bad_datum", "type_mismatch"}
    assert "unknown_schema" in by_topic["readings.avro"]
    assert by_topic["payloads.keyed"] <= {"missing_key", "null_body"}
    assert "payloads.raw" not in by_topic
    # Every measurement message is either decoded or quarantined, exactly once.
    msgs = {(m["topic"], m["partition"], m["offset"]): m for m in ref.messages(sf01)
            if m["topic"] in ("measures.csv", "measures.soh")}
    bad = {p for p in positions if p[0] in ("measures.csv", "measures.soh")}
    good = {(r["topic"], r["partition"], r["offset"]) for r in ref.backfill(sf01)}
    assert bad | good == set(msgs) and not bad & good
    for p in bad:
        reason = ref.decode_measurement(msgs[p])[0]
        assert reason == next(r.reason for r in rows if (r.topic, r.partition, r.offset) == p)


def test_wave_precision_disagreement(spark, sf01):
    from decimal import ROUND_HALF_UP, Decimal

    def dec(x):
        if x != x or abs(x) == float("inf") or abs(x) >= 1000:
            return None
        return Decimal(repr(x)).quantize(Decimal("0.0001"), ROUND_HALF_UP)

    want = set()
    for m, r in ref.decoded(sf01):
        a1, a2, a3 = r["amplitude_1"], r["amplitude_2"], r["amplitude_3"]
        as_double = a1 > 0.995 and a2 < 0.005 and a3 > 0.995
        d1, d2, d3 = dec(a1), dec(a2), dec(a3)
        as_decimal = (None not in (d1, d2, d3) and d1 > Decimal("0.995") and d2 < Decimal("0.005")
                      and d3 > Decimal("0.995"))
        if as_double != as_decimal:
            want.add((m["topic"], m["partition"], m["offset"], as_double))
    got = {(r.topic, r.partition, r.offset, r.wave_as_double) for r in t.wave_precision_disagreement(spark, sf01).collect()}
    assert got == want and len(got) > 0


def _brute_quarantine(root):
    from wavelake.operators import avro
    from wavelake.schemas import READINGS_SPEC

    registry = {r["schema_url"]: r["schema_text"] for r in ref.table(root, "schema_registry")}
    out = {}
    for m in ref.distinct_positions(ref.messages(root)):
        pos, topic_ = (m["topic"], m["partition"], m["offset"]), m["topic"]
        reason = None
        if topic_ in ("measures.csv", "measures.soh"):
            reason = ref.decode_measurement(m)[0]
        elif topic_ == "readings.regex":
            if m["body"] is None or not ref.READING_RE.search(m["body"].decode("utf-8", "replace")):
                reason = "no_match"
        elif topic_ == "readings.avro":
            if ref.has_header(m, avro.URL_HEADER):
                text = registry.get(ref.last_header(m, avro.URL_HEADER).decode("utf-8", "replace"))
            elif ref.has_header(m, avro.LITERAL_HEADER):
                text = ref.last_header(m, avro.LITERAL_HEADER).decode("utf-8", "replace")
            else:
                text = registry.get("registry:readings/v1")
            try:
                if text is None:
                    raise avro.AvroSchemaError("unknown")
                schema = avro.parse_schema(text)
                if m["body"] is None:
                    raise avro.AvroDatumError("null")
                avro._conform(READINGS_SPEC, avro.read_datum(schema, m["body"]), {"reading_id": {"long"}})
            except avro.AvroSchemaError:
                reason = "unknown_schema"
            except avro.AvroDatumError:
                reason = "bad_datum"
            except TypeError:
                reason = "type_mismatch"
        elif topic_ == "payloads.keyed":
            if not ref.has_header(m, "key"):
                reason = "missing_key"
            elif m["body"] is None:
                reason = "null_body"
        if reason is not None:
            out[pos] = (reason, m["body"])
    return out


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quarantine_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    got = {(r.topic, r.partition, r.offset): (r.reason, None if r.body is None else bytes(r.body))
           for r in t.decode_quarantine(spark, root).collect()}
    want = _brute_quarantine(root)
    assert got == want
    assert {v[0] for v in want.values()} >= {"no_match", "unknown_schema", "type_mismatch", "missing_key", "short_record"}


def test_strict_payload_insert_writes_nothing_on_conflict(spark, sf01, scratch):
    import os

    from wavelake.streaming.sinks import DuplicateKeyError

    target = os.path.join(scratch, "strict-payloads")
    with pytest.raises(DuplicateKeyError):
        t.insert_payloads(spark, sf01, target)
    assert t.strict_payload_insert(spark, sf01, target).count() > 0
    assert not os.path.exists(target)


def test_strict_payload_insert_writes_distinct_payloads(spark, scratch):
    import os

    # Made-up payloads without a repeated key.
    root = os.path.join(scratch, "distinct-payloads")
    rows = [("payloads.raw", 0, i, None, None, None if i == 3 else bytearray([i]), None) for i in range(5)]
    spark.createDataFrame(rows, MESSAGES).write.parquet(f"{root}/messages.parquet")
    assert t.strict_payload_insert(spark, root, f"{root}/out").count() == 0
    assert sorted(bytes(r.payload) for r in spark.read.parquet(f"{root}/out").collect()) == [b"\0", b"\1", b"\2", b"\4"]
