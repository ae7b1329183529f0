"""The wave catalog, the cells read back, the as-of join and the comparison of two imports."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tests import brute as ref
from wavelake.operators import asof
from wavelake.plans import cells


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_cells_are_read_back_as_measurements(spark, request, which):
    root = request.getfixturevalue(which)
    want = Counter()
    for r in cells.visible_cells(spark, root).collect():
        if r.family == "cf" and r.qualifier in ("value", "colName"):
            body = bytes(r.value) if r.qualifier == "colName" else b"\x01" + bytes(r.value)
            reason, row = ref.decode_measurement({"topic": "measures.soh", "body": body})
            if reason is None:
                row["measurement_id"] = row["measurement_id"] if r.qualifier == "colName" else r.row_key
                want[(r.row_key, r.qualifier, *(row[c] for c in ref.CSV_ORDER), r.cell_ts)] += 1
    got = cells.cell_store_measurements(spark, root)
    assert Counter(tuple(r) for r in got.collect()) == want and len(want) > 50


@pytest.mark.parametrize("bits", [0, 4, 20])
def test_last_before_matches_a_scan(spark, monkeypatch, bits):
    monkeypatch.setattr(asof, "BLOCK_BITS", bits)
    rng = random.Random(bits)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, rng.choice([1, 1, 2, None]), rng.choice([None, *range(-40, 40)])) for i in range(150)] + [(900, 1, 2**63 - 1), (901, 1, -(2**63)), (902, 3, 5)]
    past = [(rng.choice([1, 2, None]), rng.choice([None, rng.randrange(-30_000, 30_000)]), i) for i in range(40)] + [(1, 5_000, 50), (1, 5_000, 51), (1, 5_001, 52)]
    table = spark.createDataFrame([(k, None if u is None else epoch + dt.timedelta(microseconds=u), i) for k, u, i in past], "k int, seen timestamp, value int")
    got = asof.last_before(spark.createDataFrame(rows, "id int, k int, t long"), table, "k", "t", "seen", ["value"]).collect()
    want = {i: max(((u, v) for q, u, v in past if None not in (k, t, u) and q == k and u <= 1000 * t), default=(None, None))[1] for i, k, t in rows}
    assert {r["id"]: r["value"] for r in got} == want and len(got) == len(rows)
