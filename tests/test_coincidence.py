"""Nearest events of other detectors, against all pairs."""

from __future__ import annotations

import random

import pytest

from tests.oracle import assert_same
from wavelake.operators import coincidence
from wavelake.plans import measurements


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_coincident_waves_match_duckdb(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(measurements.coincident_waves(spark, root), root, measurements.COINCIDENT_WAVES_SQL)


@pytest.mark.parametrize("bits,span,detectors", [(3, 60, 3), (0, 40, 2), (5, 2000, 4), (20, 100, 3)])
def test_matches_all_pairs(spark, monkeypatch, bits, span, detectors):
    monkeypatch.setattr(coincidence, "BLOCK_BITS", bits)
    rng = random.Random(bits)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), 1 if rng.random() < 0.6 else rng.randrange(1, detectors + 1), rng.randrange(-span, span)) for i in range(250)]
    rows += [(900, 4, 1, 5), (901, 4, 1, 9), (902, 5, 1, -(1 << 63)), (903, 5, 2, (1 << 63) - 1), (904, 1, None, 3), (905, 1, 2, None), rows[0]]
    got = coincidence.nearest_other_detector(spark.createDataFrame(rows, "id long, galaxy_id int, detector_id int, measurement_time long")).collect()
    want = []
    for i, g, d, t in rows:
        if None not in (g, d, t):
            gap, other = min(((abs(t - u), e) for _, h, e, u in rows if h == g and e not in (d, None) and u is not None), default=(None, None))
            want.append((i, g, d, t, gap, other))
    assert sorted(map(str, want)) == sorted(str((*r[:4], None if r[4] is None else int(r[4]), r[5])) for r in got)
