"""Wave search over the measurement star.

* :func:`wave_filter` keeps the rows that are waves (pushed to the Parquet scan);
* :func:`wave_flag` adds the Y/N flag;
* :func:`star_join` joins the fact with its dimensions through broadcast hash joins;
* :func:`master_table` is the denormalised fact with its flag;
* :func:`wave_summary` counts master rows and waves per dimension attribute, aggregating
  the fact by its foreign keys *before* the join so that only one row per key
  combination crosses the shuffle;
* :func:`orphan_measurements` lists fact rows that the inner star join drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelake.functions.predicates import HIGH, LOW, is_wave, wave_flag_expr, wave_predicate
from wavelake.operators.joins import broadcast_if_small
from wavelake.schemas import MASTER_COLUMNS

DIMENSION_KEYS = ("detector_id", "galaxy_id", "astrophysicist_id")


def wave_filter(df: DataFrame, high=HIGH, low=LOW, as_double: bool = False) -> DataFrame:
    """All columns of the rows whose amplitudes make a wave; NULL amplitudes drop the row."""
    return df.filter(wave_predicate(high, low, as_double))


def wave_flag(df: DataFrame, high=HIGH, low=LOW, as_double: bool = False,
              name: str = "flag") -> DataFrame:
    """Add a 'Y'/'N' wave flag column."""
    return df.withColumn(name, wave_flag_expr(high, low, as_double))


def star_join(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Inner equi-join of ``fact`` with each dimension on its key column.

    ``dims`` maps a key column to its dimension table.  Rows with a NULL or unknown key
    vanish, and a repeated dimension key repeats fact rows, as an inner join does.
    Each dimension is broadcast when its size is proven small, so the fact is never
    shuffled for the join.
    """
    out = fact
    for key, dim in dims.items():
        out = out.join(broadcast_if_small(dim), on=key, how="inner")
    return out


def master_table(fact: DataFrame, galaxies: DataFrame, detectors: DataFrame,
                 astrophysicists: DataFrame, high=HIGH, low=LOW) -> DataFrame:
    """The denormalised master table: dimension attributes, id, amplitudes and flag."""
    fact = fact.select("measurement_id", *DIMENSION_KEYS, "amplitude_1", "amplitude_2", "amplitude_3")
    joined = star_join(fact, {"detector_id": detectors, "galaxy_id": galaxies,
                              "astrophysicist_id": astrophysicists})
    return wave_flag(joined, high, low).select(*MASTER_COLUMNS)


def flagged_waves(master: DataFrame) -> DataFrame:
    """The master rows flagged as waves."""
    return master.filter(F.col("flag") == F.lit("Y"))


def wave_summary(fact: DataFrame, galaxies: DataFrame, detectors: DataFrame,
                 astrophysicists: DataFrame, by: list[str], high=HIGH, low=LOW) -> DataFrame:
    """Master rows and waves per ``by`` attributes, equal to grouping the master table.

    The fact is first reduced to one row per (detector, galaxy, astrophysicist) key
    combination with partial (map-side) aggregation, which also tames hot keys; the
    reduced rows are joined to the dimensions, and the counts summed per ``by``.
    Summing after the join keeps the inner-join semantics: unknown keys contribute
    nothing, and a repeated dimension key counts its fact rows once per copy.
    """
    per_key = (fact.where(F.col("detector_id").isNotNull() & F.col("galaxy_id").isNotNull()
                          & F.col("astrophysicist_id").isNotNull())
               .groupBy(*DIMENSION_KEYS)
               .agg(F.count(F.lit(1)).alias("_rows"), F.sum(is_wave(high, low)).alias("_waves")))
    joined = star_join(per_key, {"detector_id": detectors, "galaxy_id": galaxies,
                                 "astrophysicist_id": astrophysicists})
    return (joined.groupBy(*by)
            .agg(F.sum("_rows").cast("bigint").alias("measurements"),
                 F.sum("_waves").cast("bigint").alias("waves")))


def orphan_measurements(fact: DataFrame, detectors: DataFrame, galaxies: DataFrame,
                        astrophysicists: DataFrame) -> DataFrame:
    """Fact rows whose detector, galaxy or astrophysicist key is NULL or unknown.

    Adds ``missing``: the failing dimension names in the order detector, galaxy,
    astrophysicist, joined by ','.  Each dimension contributes only its distinct keys,
    broadcast when small, so fact rows are never multiplied.
    """
    out = fact
    names = []
    for key, dim, name in (("detector_id", detectors, "detector"),
                           ("galaxy_id", galaxies, "galaxy"),
                           ("astrophysicist_id", astrophysicists, "astrophysicist")):
        flag = f"_has_{name}"
        ids = dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
        out = out.join(broadcast_if_small(ids), on=key, how="left")
        names.append(F.when(F.col(flag).isNull(), F.lit(name)))
    missing = F.concat_ws(",", *names)
    cols = fact.columns
    return (out.withColumn("missing", missing)
            .where(F.col("missing") != F.lit(""))
            .select(*cols, "missing"))
