"""Batch jobs over the measurement fact and its dimensions.

Each job is a function of (spark, root) that reads the tables under ``root`` and returns
its result.  Where the result is exact, a DuckDB query over the same tables (registered
as views under their names) states it, and the tests compare the two.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.functions.keys import md5_sample_predicate
from wavelake.functions.predicates import HIGH, LOW, wave_flag_expr, wave_predicate
from wavelake.operators import asof, coincidence, keyed, sketches, waves
from wavelake.operators.cells import measurement_cells as to_cells
from wavelake.plans.tables import load, star
from wavelake.schemas import MEASUREMENT_COLUMNS

WAVE_SQL_PREDICATE = "amplitude_1 > 0.995 AND amplitude_2 < 0.005 AND amplitude_3 > 0.995"

MASTER_TABLE_SQL = """
SELECT g.galaxy_name, g.galaxy_type, d.detector_name, d.country, a.astrophysicist_name,
       m.measurement_id, m.amplitude_1, m.amplitude_2, m.amplitude_3,
       CASE WHEN m.amplitude_1 > 0.995 AND m.amplitude_2 < 0.005 AND m.amplitude_3 > 0.995
            THEN 'Y' ELSE 'N' END AS flag
FROM measurements m
JOIN detectors d ON m.detector_id = d.detector_id
JOIN galaxies g ON m.galaxy_id = g.galaxy_id
JOIN astrophysicists a ON m.astrophysicist_id = a.astrophysicist_id
"""


def master(spark: SparkSession, root: str) -> DataFrame:
    """The denormalised master table built from the tables under ``root``."""
    fact, galaxies, detectors, astrophysicists = star(spark, root)
    return waves.master_table(fact, galaxies, detectors, astrophysicists)


SOURCE_WAVE_SEARCH_SQL = f"SELECT * FROM measurements WHERE {WAVE_SQL_PREDICATE}"


def source_wave_search(spark: SparkSession, root: str) -> DataFrame:
    """Every source measurement that is a wave; the predicate is pushed to the scan."""
    return waves.wave_filter(load(spark, root, "measurements"))


MEASUREMENT_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY measurement_id
      ORDER BY mt_time ASC NULLS FIRST, amplitude_2 ASC NULLS FIRST,
               detector_id NULLS FIRST, galaxy_id NULLS FIRST, astrophysicist_id NULLS FIRST,
               measurement_time NULLS FIRST, amplitude_1 NULLS FIRST, amplitude_3 NULLS FIRST) AS rn
  FROM measurements) WHERE rn = 1
"""


def measurement_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per measurement id: its first loaded version (insert ignoring repeats)."""
    return keyed.first_per_key(load(spark, root, "measurements"), ["measurement_id"],
                               ["mt_time", "amplitude_2"])


MEASUREMENT_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY measurement_id
      ORDER BY mt_time DESC NULLS LAST, amplitude_2 DESC NULLS LAST,
               detector_id DESC NULLS LAST, galaxy_id DESC NULLS LAST,
               astrophysicist_id DESC NULLS LAST, measurement_time DESC NULLS LAST,
               amplitude_1 DESC NULLS LAST, amplitude_3 DESC NULLS LAST) AS rn
  FROM measurements) WHERE rn = 1
"""


def measurement_latest(spark: SparkSession, root: str) -> DataFrame:
    """One row per measurement id: its last loaded version (upsert, latest wins)."""
    return keyed.last_per_key(load(spark, root, "measurements"), ["measurement_id"],
                              ["mt_time", "amplitude_2"])


ORPHAN_MEASUREMENTS_SQL = """
SELECT m.*, concat_ws(',',
    CASE WHEN m.detector_id IS NULL OR m.detector_id NOT IN (SELECT detector_id FROM detectors WHERE detector_id IS NOT NULL) THEN 'detector' END,
    CASE WHEN m.galaxy_id IS NULL OR m.galaxy_id NOT IN (SELECT galaxy_id FROM galaxies WHERE galaxy_id IS NOT NULL) THEN 'galaxy' END,
    CASE WHEN m.astrophysicist_id IS NULL OR m.astrophysicist_id NOT IN (SELECT astrophysicist_id FROM astrophysicists WHERE astrophysicist_id IS NOT NULL) THEN 'astrophysicist' END
  ) AS missing
FROM measurements m
WHERE m.detector_id IS NULL OR m.detector_id NOT IN (SELECT detector_id FROM detectors WHERE detector_id IS NOT NULL)
   OR m.galaxy_id IS NULL OR m.galaxy_id NOT IN (SELECT galaxy_id FROM galaxies WHERE galaxy_id IS NOT NULL)
   OR m.astrophysicist_id IS NULL OR m.astrophysicist_id NOT IN (SELECT astrophysicist_id FROM astrophysicists WHERE astrophysicist_id IS NOT NULL)
"""


def orphan_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Source rows the star join drops, with the failing dimension names."""
    fact, galaxies, detectors, astrophysicists = star(spark, root)
    return waves.orphan_measurements(fact, detectors, galaxies, astrophysicists)


WAVE_SUMMARY_BY_GALAXY_SQL = f"""
SELECT galaxy_name, galaxy_type, count(*) AS measurements,
       count(*) FILTER (WHERE flag = 'Y') AS waves
FROM ({MASTER_TABLE_SQL}) GROUP BY galaxy_name, galaxy_type
"""


def wave_summary_by_galaxy(spark: SparkSession, root: str) -> DataFrame:
    """Master rows and flagged waves per (galaxy_name, galaxy_type)."""
    fact, galaxies, detectors, astrophysicists = star(spark, root)
    return waves.wave_summary(fact, galaxies, detectors, astrophysicists, ["galaxy_name", "galaxy_type"])


WAVE_SUMMARY_BY_DETECTOR_SQL = f"""
SELECT detector_name, country, count(*) AS measurements,
       count(*) FILTER (WHERE flag = 'Y') AS waves,
       (count(*) FILTER (WHERE flag = 'Y'))::DOUBLE / count(*) AS wave_rate
FROM ({MASTER_TABLE_SQL}) GROUP BY detector_name, country
"""


def wave_summary_by_detector(spark: SparkSession, root: str) -> DataFrame:
    """Master rows, flagged waves and the wave rate per (detector_name, country)."""
    fact, galaxies, detectors, astrophysicists = star(spark, root)
    out = waves.wave_summary(fact, galaxies, detectors, astrophysicists, ["detector_name", "country"])
    return out.withColumn("wave_rate", F.col("waves").cast("double") / F.col("measurements"))


def sampled_wave_estimate(spark: SparkSession, root: str, percent: float = 1.0,
                          seed: int | None = None) -> DataFrame:
    """Estimated waves from a ``percent`` Bernoulli sample of the source rows."""
    return sketches.sampled_wave_estimate(load(spark, root, "measurements"), percent / 100.0, seed)


def approx_distinct_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct measurement ids per detector (HyperLogLog++, 1% error)."""
    return sketches.approx_distinct(load(spark, root, "measurements"), ["detector_id"],
                                    "measurement_id", 0.01, "approx_distinct_ids")


def amplitude_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Medians and the wave-threshold percentiles of each amplitude per detector."""
    return sketches.quantiles(load(spark, root, "measurements"), ["detector_id"], {
        "p50_1": ("amplitude_1", 0.5), "p995_1": ("amplitude_1", 0.995),
        "p50_2": ("amplitude_2", 0.5), "p005_2": ("amplitude_2", 0.005),
        "p50_3": ("amplitude_3", 0.5), "p995_3": ("amplitude_3", 0.995),
    })


def heavy_galaxies(spark: SparkSession, root: str, share: float = 0.05) -> DataFrame:
    """Galaxies holding at least ``share`` of all measurement rows: the join's hot keys."""
    return sketches.heavy_hitters(load(spark, root, "measurements"), "galaxy_id", share, "est_rows")


REPEATABLE_MEASUREMENT_SAMPLE_SQL = """
SELECT * FROM measurements
WHERE ('x' || substr(md5(measurement_id), 1, 8))::BIT::UBIGINT < 42949673
"""


def repeatable_measurement_sample(spark: SparkSession, root: str, percent: float = 1.0) -> DataFrame:
    """A ``percent`` sample chosen by an MD5 hash of the id: the same on every run."""
    df = load(spark, root, "measurements")
    return df.where(md5_sample_predicate(F.col("measurement_id"), percent))


MEASUREMENT_CELLS_SQL = """
SELECT measurement_id AS row_key, 'cf' AS family, q AS qualifier, encode(v) AS value FROM (
  SELECT measurement_id, unnest([
    {'q': 'detector_id', 'v': detector_id::VARCHAR},
    {'q': 'galaxy_id', 'v': galaxy_id::VARCHAR},
    {'q': 'astrophysicist_id', 'v': astrophysicist_id::VARCHAR},
    {'q': 'measurement_time', 'v': measurement_time::VARCHAR},
    {'q': 'amplitude_1', 'v': amplitude_1::VARCHAR},
    {'q': 'amplitude_2', 'v': amplitude_2::VARCHAR},
    {'q': 'amplitude_3', 'v': amplitude_3::VARCHAR},
    {'q': 'mt_time', 'v': mt_time::VARCHAR}], recursive := true)
  FROM measurements) WHERE v IS NOT NULL
"""


def measurement_cells(spark: SparkSession, root: str) -> DataFrame:
    """Each non-NULL measurement value as a cell keyed by measurement id."""
    df = load(spark, root, "measurements").select(*MEASUREMENT_COLUMNS)
    return to_cells(df, "measurement_id")


BOUNDARY_MEASUREMENTS_SQL = """
SELECT * FROM measurements
WHERE amplitude_1 >= 0.995 AND amplitude_2 <= 0.005 AND amplitude_3 >= 0.995
  AND NOT (amplitude_1 > 0.995 AND amplitude_2 < 0.005 AND amplitude_3 > 0.995)
"""


def boundary_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Source rows that are waves only if the thresholds were inclusive.

    An amplitude lies exactly on 0.9950 or 0.0050; the strict rule rejects these rows.
    Their number shows how much the choice of strict comparison matters.
    """
    inclusive = ((F.col("amplitude_1") >= F.lit(Decimal(HIGH))) & (F.col("amplitude_2") <= F.lit(Decimal(LOW)))
                 & (F.col("amplitude_3") >= F.lit(Decimal(HIGH))))
    return load(spark, root, "measurements").where(inclusive & ~wave_predicate())


def coincident_waves(spark: SparkSession, root: str) -> DataFrame:
    """Every wave with the nearest one that another detector saw in the same galaxy.

    A real signal reaches several detectors at about the same time; noise reaches one.
    """
    found = waves.wave_filter(load(spark, root, "measurements")).select("measurement_id", "galaxy_id", "detector_id", "measurement_time")
    return coincidence.nearest_other_detector(found.distinct())


COINCIDENT_WAVES_SQL = """
WITH w AS (SELECT DISTINCT measurement_id, galaxy_id, detector_id, measurement_time FROM measurements
           WHERE amplitude_1 > 0.995 AND amplitude_2 < 0.005 AND amplitude_3 > 0.995
             AND galaxy_id IS NOT NULL AND detector_id IS NOT NULL AND measurement_time IS NOT NULL),
     p AS (SELECT w.*, o.detector_id AS other, abs(w.measurement_time::HUGEINT - o.measurement_time::HUGEINT) AS gap
           FROM w LEFT JOIN w o ON w.galaxy_id = o.galaxy_id AND w.detector_id <> o.detector_id)
SELECT DISTINCT measurement_id, galaxy_id, detector_id, measurement_time, gap::DECIMAL(20, 0) AS gap_ms, other AS nearest_detector_id
FROM (SELECT *, row_number() OVER (PARTITION BY measurement_id, galaxy_id, detector_id, measurement_time ORDER BY gap, other) AS n FROM p)
WHERE n = 1
"""


def detector_state_at_measurement(spark: SparkSession, root: str) -> DataFrame:
    """Every measurement with the last reading its detector gave before it.

    Tells which waves were seen by a detector that was not calibrated at the time.
    """
    rows = load(spark, root, "measurements").select("measurement_id", "detector_id", "measurement_time", wave_flag_expr().alias("flag"))
    readings = load(spark, root, "readings").select("detector_id", "reading_id", "sample_time", "calibrated", "gain")
    found = asof.last_before(rows, readings, "detector_id", "measurement_time", "sample_time", ["reading_id", "calibrated", "gain"])
    return found.select(*rows.columns, "reading_id", "sample_time", "calibrated", "gain")


DETECTOR_STATE_AT_MEASUREMENT_SQL = """
WITH r AS (SELECT detector_id::INTEGER AS detector_id, reading_id, sample_time, calibrated, gain, epoch_us(sample_time) AS us FROM readings
           WHERE detector_id IS NOT NULL AND sample_time IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY detector_id, sample_time ORDER BY reading_id DESC) = 1),
     m AS (SELECT *, measurement_time::HUGEINT * 1000 AS us FROM measurements)
SELECT m.measurement_id, m.detector_id, m.measurement_time,
       CASE WHEN amplitude_1 > 0.995 AND amplitude_2 < 0.005 AND amplitude_3 > 0.995 THEN 'Y' ELSE 'N' END AS flag,
       r.reading_id, r.sample_time, r.calibrated, r.gain
FROM m ASOF LEFT JOIN r ON m.detector_id = r.detector_id AND m.us >= r.us
"""


def wave_candidates_near_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per detector, the measurements so near a wave threshold that rounding can decide their flag.

    ``near_threshold`` counts those with an amplitude within 0.0001 of its threshold, and
    ``candidates`` those of them whose other amplitudes all pass.
    """
    step, high, low = Decimal("0.0001"), Decimal(HIGH), Decimal(LOW)
    limits = {"amplitude_1": high, "amplitude_2": low, "amplitude_3": high}
    near = [F.coalesce(F.col(c).between(x - step, x + step), F.lit(False)) for c, x in limits.items()]
    passes = [F.coalesce(F.col(c) < x if x == low else F.col(c) > x, F.lit(False)) for c, x in limits.items()]
    some = near[0] | near[1] | near[2]
    decided = (near[0] | passes[0]) & (near[1] | passes[1]) & (near[2] | passes[2])
    return load(spark, root, "measurements").groupBy("detector_id").agg(
        F.count("*").alias("measurements"), F.count_if(some).alias("near_threshold"), F.count_if(some & decided).alias("candidates"))


WAVE_CANDIDATES_NEAR_THRESHOLD_SQL = """
WITH m AS (SELECT detector_id, coalesce(amplitude_1 IN (0.9949, 0.9950, 0.9951), false) AS n1, coalesce(amplitude_2 IN (0.0049, 0.0050, 0.0051), false) AS n2,
                  coalesce(amplitude_3 IN (0.9949, 0.9950, 0.9951), false) AS n3, coalesce(amplitude_1 > 0.995, false) AS p1,
                  coalesce(amplitude_2 < 0.005, false) AS p2, coalesce(amplitude_3 > 0.995, false) AS p3 FROM measurements)
SELECT detector_id, count(*) AS measurements, count(*) FILTER (n1 OR n2 OR n3) AS near_threshold,
       count(*) FILTER ((n1 OR n2 OR n3) AND (n1 OR p1) AND (n2 OR p2) AND (n3 OR p3)) AS candidates
FROM m GROUP BY detector_id
"""
