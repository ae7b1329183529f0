"""Past states of keyed tables, against changes applied one by one."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests import brute as ref
from tests.test_streams import READING_COLS, _avro_changes, as_rows, spark_rows
from wavelake.operators import history
from wavelake.operators.keyed import SEQ, UNSET
from wavelake.plans import streams
from wavelake.schemas import TableSpec


def replay(base, changes, key, columns):
    """Each key's states in order, from changes ``(order, values, unset)`` whose order begins with their time."""
    states = {r[key]: [dict(r, version=0, valid_from=None, valid_to=None)] for r in base}
    for order, values, unset in sorted(changes, key=lambda c: c[0]):
        past = states.setdefault(values[key], [])
        last = past[-1] if past else dict.fromkeys(columns)
        state = {c: last[c] if c in unset else values.get(c) for c in columns}
        if past:
            past[-1]["valid_to"] = order[0]
        past.append(state | {key: values[key], "version": last.get("version", 0) + 1, "valid_from": order[0], "valid_to": None})
    return [state for past in states.values() for state in past]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_readings_history(spark, request, which):
    root = request.getfixturevalue(which)
    changes = [((o[0], topic, *o[1:]), values, unset) for topic, found in (("readings.regex", ref.reading_changes(root)), ("readings.avro", _avro_changes(root)))
               for o, values, unset in found if values["reading_id"] is not None]
    columns = [*READING_COLS, "version", "valid_from", "valid_to"]
    assert spark_rows(streams.readings_history(spark, root), columns) == as_rows(replay(ref.table(root, "readings"), changes, "reading_id", READING_COLS), columns)


@pytest.mark.parametrize("bits", [2, 6, 20])
def test_hot_key_over_many_blocks(spark, monkeypatch, bits):
    monkeypatch.setattr(history, "BLOCK_BITS", bits)
    rng, start = random.Random(bits), dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    base = [{"id": i, "a": i, "b": None} for i in range(3)]
    changes = []
    for i in range(200):
        at = start + dt.timedelta(milliseconds=rng.randrange(150))
        unset = {c for c in "ab" if rng.random() < 0.4}
        changes.append(((at, i % 3, i), {"id": rng.choice([1, 1, 1, 2, 7, 8]), "a": rng.choice([None, i]), "b": f"b{i}"}, unset))
    spec = TableSpec(spark.createDataFrame([], "id long, a long, b string").schema, ("id",))
    rows = [(v["id"], v["a"], v["b"], o, sorted(u)) for o, v, u in [*changes, *changes[:20]]]
    rows.append((None, 1, "no key", (start, 0, 999), []))
    schema = f"id long, a long, b string, {SEQ} struct<ts: timestamp, partition: int, offset: int>, {UNSET} array<string>"
    columns = ["id", "a", "b", "version", "valid_from", "valid_to"]
    got = history.versions(spark.createDataFrame(base, "id long, a long, b string"), spark.createDataFrame(rows, schema), spec)
    assert spark_rows(got, columns) == as_rows(replay(base, changes, "id", ["id", "a", "b"]), columns)
    alone = history.versions(None, spark.createDataFrame(rows, schema), spec).where(F.col("id") > 6)
    assert spark_rows(alone, columns) == as_rows([s for s in replay([], changes, "id", ["id", "a", "b"]) if s["id"] > 6], columns)
