"""Approximate summaries of the measurement fact.

All of them are single-pass aggregations with bounded per-group state (HyperLogLog++
registers, quantile summaries, counters), so they scale with the data and survive hot
keys through partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelake.functions.predicates import HIGH, LOW, is_wave


def approx_distinct(df: DataFrame, by: list[str], col: str, rsd: float = 0.01,
                    name: str = "approx_distinct") -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of ``col`` per ``by`` group.

    With ``rsd`` 0.01 the standard error is 1%, so 5% is five standard errors; repeated
    rows hash to the same registers and never inflate the estimate.
    """
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(name))


def quantiles(df: DataFrame, by: list[str], spec: dict[str, tuple[str, float]],
              accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group: ``spec`` maps output name to (column, q).

    The result is a value of the column whose rank error is at most ``1/accuracy`` of the
    group's non-NULL count (Greenwald-Khanna summaries merged across partitions).
    """
    aggs = [F.percentile_approx(c, q, accuracy).alias(name) for name, (c, q) in spec.items()]
    return df.groupBy(*by).agg(*aggs)


def heavy_hitters(df: DataFrame, col: str, share: float, name: str = "est_rows") -> DataFrame:
    """Values of ``col`` (NULL included) holding at least ``share`` of all rows, with counts.

    Counting per value is one pass with partial aggregation, so a value holding a third
    of the data costs no more than any other; the total row count is a scalar subquery
    that Parquet answers from file footers.  Counts are exact, so the reported set is
    exactly the values at or above the share.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(name))
    return counts.where(F.col(name) >= F.lit(share) * total)


def sampled_wave_estimate(df: DataFrame, fraction: float = 0.01, seed: int | None = None,
                          high=HIGH, low=LOW) -> DataFrame:
    """Bernoulli-sample rows, count sample rows and sampled waves, and scale up."""
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = sample.agg(F.count(F.lit(1)).alias("sampled_rows"),
                     F.coalesce(F.sum(is_wave(high, low)), F.lit(0)).cast("bigint").alias("sampled_waves"))
    return agg.withColumn("estimated_waves",
                          F.round(F.col("sampled_waves") / F.lit(fraction)).cast("bigint"))
