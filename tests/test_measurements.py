"""Batch jobs over the measurement star, checked against DuckDB and exact recounts."""

from __future__ import annotations

import math
import re
from decimal import Decimal

import pytest

from tests.oracle import assert_same, duck, plan_text
from wavelake.operators import waves
from wavelake.plans import measurements as m

EXACT = [
    (m.source_wave_search, m.SOURCE_WAVE_SEARCH_SQL),
    (m.measurement_dedup, m.MEASUREMENT_DEDUP_SQL),
    (m.measurement_latest, m.MEASUREMENT_LATEST_SQL),
    (m.orphan_measurements, m.ORPHAN_MEASUREMENTS_SQL),
    (m.wave_summary_by_galaxy, m.WAVE_SUMMARY_BY_GALAXY_SQL),
    (m.wave_summary_by_detector, m.WAVE_SUMMARY_BY_DETECTOR_SQL),
    (m.repeatable_measurement_sample, m.REPEATABLE_MEASUREMENT_SAMPLE_SQL),
    (m.measurement_cells, m.MEASUREMENT_CELLS_SQL),
    (m.master, m.MASTER_TABLE_SQL),
    (m.wave_candidates_near_threshold, m.WAVE_CANDIDATES_NEAR_THRESHOLD_SQL),
    (m.detector_state_at_measurement, m.DETECTOR_STATE_AT_MEASUREMENT_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_wave_boundaries(spark):
    rows = [("a", Decimal("0.9951"), Decimal("0.0049"), Decimal("0.9951"), "Y"),
            ("b", Decimal("0.9950"), Decimal("0.0049"), Decimal("0.9951"), "N"),
            ("c", Decimal("0.9951"), Decimal("0.0050"), Decimal("0.9951"), "N"),
            ("d", Decimal("0.9951"), Decimal("0.0049"), Decimal("0.9950"), "N"),
            ("e", None, Decimal("0.0049"), Decimal("0.9951"), "N")]
    df = spark.createDataFrame(rows, "id string, amplitude_1 decimal(7,4), amplitude_2 decimal(7,4), "
                                     "amplitude_3 decimal(7,4), want string")
    got = waves.wave_flag(df).collect()
    assert all(r.flag == r.want for r in got)
    assert [r.id for r in waves.wave_filter(df).collect()] == ["a"]
    # 0.99504 rounds to 0.9950 as a decimal and fails, but passes as a double.
    dbl = spark.createDataFrame([(0.99504, 0.0049, 0.9951)], "amplitude_1 double, amplitude_2 double, amplitude_3 double")
    assert waves.wave_filter(dbl, as_double=True).count() == 1


def test_wave_filter_is_pushed_to_scan(spark, sf01):
    plan = plan_text(m.source_wave_search(spark, sf01))
    assert "GreaterThan(amplitude_1,0.9950)" in plan
    assert "LessThan(amplitude_2,0.0050)" in plan


def test_star_join_broadcasts_dimensions(spark, sf01):
    plan = plan_text(m.master(spark, sf01))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 3
    assert "SortMergeJoin" not in plan


def test_approx_distinct_within_five_percent(spark, sf01):
    got = {r.detector_id: r.approx_distinct_ids for r in m.approx_distinct_measurements(spark, sf01).collect()}
    exact = dict(duck(sf01).sql("SELECT detector_id, count(DISTINCT measurement_id) FROM measurements GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_amplitude_quantiles_rank_error(spark, sf01):
    got = {r.detector_id: r for r in m.amplitude_quantiles(spark, sf01).collect()}
    con = duck(sf01)
    for name, col, q in [("p50_1", "amplitude_1", 0.5), ("p995_1", "amplitude_1", 0.995),
                         ("p005_2", "amplitude_2", 0.005), ("p995_3", "amplitude_3", 0.995)]:
        for det, row in got.items():
            cond = "detector_id IS NULL" if det is None else f"detector_id = {det}"
            vals = sorted(v for (v,) in con.sql(f"SELECT {col} FROM measurements WHERE {cond} AND {col} IS NOT NULL").fetchall())
            value = row[name]
            n = len(vals)
            lo = sum(1 for v in vals if v < value)
            hi = sum(1 for v in vals if v <= value)
            assert value in vals
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def test_heavy_galaxies_exact_threshold(spark, sf01):
    got = {r.galaxy_id: r.est_rows for r in m.heavy_galaxies(spark, sf01).collect()}
    con = duck(sf01)
    total = con.sql("SELECT count(*) FROM measurements").fetchall()[0][0]
    counts = dict(con.sql("SELECT galaxy_id, count(*) FROM measurements GROUP BY 1").fetchall())
    assert 7 in got
    for g, n in counts.items():
        if n >= 0.05 * total:
            assert got[g] == n
        if n < 0.04 * total:
            assert g not in got


def test_sampled_wave_estimate_bounds(spark, sf01):
    r = m.sampled_wave_estimate(spark, sf01, seed=7).first()
    con = duck(sf01)
    n = con.sql("SELECT count(*) FROM measurements").fetchall()[0][0]
    w = con.sql(f"SELECT count(*) FROM measurements WHERE {m.WAVE_SQL_PREDICATE}").fetchall()[0][0]
    assert abs(r.sampled_rows - 0.01 * n) <= 5 * math.sqrt(0.01 * n) + 5
    assert abs(r.estimated_waves - w) <= 5 * math.sqrt(100 * w) + 500
    again = m.sampled_wave_estimate(spark, sf01, seed=7).first()
    assert again == r


def test_nan_amplitude_is_never_a_double_wave(spark):
    df = spark.createDataFrame([(float("nan"), 0.001, 0.999), (0.999, float("nan"), 0.999), (0.999, 0.001, float("inf"))],
                               "amplitude_1 double, amplitude_2 double, amplitude_3 double")
    assert [r.flag for r in waves.wave_flag(df, as_double=True).collect()] == ["N", "N", "Y"]


def test_unknown_key_wave_is_searched_but_not_reported(spark):
    from wavelake.schemas import MEASUREMENTS

    # Made-up measurements: one wave with an unknown galaxy, one with known keys.
    fact = spark.createDataFrame([
        ("m1", 1, 999, 1, 0, Decimal("0.9951"), Decimal("0.0049"), Decimal("0.9951"), 0),
        ("m2", 1, 1, 1, 0, Decimal("0.9951"), Decimal("0.0049"), Decimal("0.9951"), 0),
    ], MEASUREMENTS)
    dets = spark.createDataFrame([(1, "d1", None)], "detector_id int, detector_name string, country string")
    gals = spark.createDataFrame([(1, "g1 ", "SPIRAL"), (1, "g1 copy", None)], "galaxy_id int, galaxy_name string, galaxy_type string")
    asts = spark.createDataFrame([(1, None)], "astrophysicist_id int, astrophysicist_name string")
    assert sorted(r.measurement_id for r in waves.wave_filter(fact).collect()) == ["m1", "m2"]
    flagged = waves.flagged_waves(waves.master_table(fact, gals, dets, asts)).collect()
    assert sorted((r.measurement_id, r.galaxy_name) for r in flagged) == [("m2", "g1 "), ("m2", "g1 copy")]
    orphans = waves.orphan_measurements(fact, dets, gals, asts).collect()
    assert [(r.measurement_id, r.missing) for r in orphans] == [("m1", "galaxy")]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_boundary_measurements(spark, request, which):
    root = request.getfixturevalue(which)
    got = m.boundary_measurements(spark, root)
    assert_same(got, root, m.BOUNDARY_MEASUREMENTS_SQL)
    assert got.count() > 0
