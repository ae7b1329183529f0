"""The incremental master refresh: where runs are cut changes nothing."""

from __future__ import annotations

import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, plan_text, rows_of_spark
from wavelake.plans import refresh
from wavelake.plans.tables import load
from wavelake.schemas import MEASUREMENTS
from wavelake.session import work_dir


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_one_full_merge(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(refresh.incremental_master_refresh(spark, root), root, refresh.INCREMENTAL_MASTER_REFRESH_SQL)


@pytest.fixture(scope="module")
def small(spark, scratch, sf001):
    """Made-up measurements with many versions, some with unknown keys, and the usual dimensions."""
    rng = random.Random(8)
    amplitude = lambda: rng.choice([None, Decimal("0.9960"), Decimal("0.0010"), Decimal("0.5000")])
    rows = [(f"m{rng.randrange(60)}", rng.choice([1, 2, None, 9]), rng.choice([1, 2, 999]), 1, rng.choice([5, None]),
             amplitude(), amplitude(), amplitude(), rng.choice([None, *range(10)])) for _ in range(400)]
    root = os.path.join(scratch, "refresh")
    spark.createDataFrame(rows, MEASUREMENTS).write.parquet(f"{root}/measurements.parquet")
    for name in ("detectors", "galaxies", "astrophysicists"):
        load(spark, sf001, name).write.parquet(f"{root}/{name}.parquet")
    return root


def test_any_cut_gives_the_same_table(spark, small):
    whole = rows_of_spark(refresh.master_refresh(spark, small, work_dir(spark, "t"), "whole_master").run())
    assert 10 < len(whole) < 60
    for number, cuts in enumerate([[4], [0, 1, 2, 8], [9, 9], [-5, 3, 2]]):
        job = refresh.master_refresh(spark, small, work_dir(spark, "t"), f"cut_master_{number}")
        for until in cuts:
            job.run(until)
        assert rows_of_spark(job.run()) == whole
        assert rows_of_spark(job.run()) == whole and job.last_run()["mark"] == 9


def test_a_version_with_an_unknown_key_withdraws_the_row(spark, small, scratch):
    root = os.path.join(scratch, "withdrawn")
    half = Decimal("0.5000")
    rows = [("a", 1, 1, 1, 5, half, half, half, 1), ("a", 9, 1, 1, 5, half, half, half, 2), ("b", 1, 1, 1, 5, half, half, half, 1)]
    spark.createDataFrame(rows, MEASUREMENTS).write.parquet(f"{root}/measurements.parquet")
    for name in ("detectors", "galaxies", "astrophysicists"):
        load(spark, small, name).write.parquet(f"{root}/{name}.parquet")
    job = refresh.master_refresh(spark, root, work_dir(spark, "t"), "withdrawn_master")
    assert {r["measurement_id"] for r in job.run(1).collect()} == {"a", "b"}
    assert {r["measurement_id"] for r in job.run().collect()} == {"b"}


def test_later_runs_read_only_newer_rows(spark, small):
    job = refresh.master_refresh(spark, small, work_dir(spark, "t"), "read_master")
    assert "GreaterThanOrEqual(mt_time,7)" in plan_text(job.loaded_since(7))
    assert job.loaded_since(7).agg(F.min("mt_time")).first()[0] == 7


def test_a_run_that_fails_before_its_last_step_is_repeated(spark, small, monkeypatch):
    job = refresh.master_refresh(spark, small, work_dir(spark, "t"), "failed_master")
    job.run(4)
    before = job.last_run()
    with monkeypatch.context() as patch:
        patch.setattr(job.runs, "write", lambda *_: (_ for _ in ()).throw(OSError("disk")))
        with pytest.raises(OSError):
            job.run()
    assert job.last_run() == before
    whole = refresh.master_refresh(spark, small, work_dir(spark, "t"), "whole_again").run()
    assert rows_of_spark(job.run()) == rows_of_spark(whole)
