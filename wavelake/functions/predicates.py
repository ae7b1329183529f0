"""The gravitational-wave predicate and related expressions.

A wave is a measurement whose first and third amplitudes lie strictly above ``high``
and whose second lies strictly below ``low``.  The comparison is made in the column's
own type: DECIMAL(7,4) for the source tables (so 0.99504, stored as 0.9950, fails) and
DOUBLE for stream records (where 0.99504 passes).  Decimal literals keep the filter
pushable to the Parquet reader.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH = "0.995"
LOW = "0.005"


def _literal(value, as_double: bool) -> Column:
    if as_double:
        return F.lit(float(value))
    return F.lit(Decimal(str(value)))


def wave_predicate(high=HIGH, low=LOW, as_double: bool = False, prefix: str = "") -> Column:
    """``a1 > high AND a2 < low AND a3 > high``; NULL when an amplitude is NULL.

    Spark orders NaN above every double, while the JVM comparison is false for NaN; as
    doubles, a NaN amplitude therefore never makes a wave.
    """
    hi, lo = _literal(high, as_double), _literal(low, as_double)
    a1, a2, a3 = (F.col(f"{prefix}amplitude_{i}") for i in (1, 2, 3))
    cond = (a1 > hi) & (a2 < lo) & (a3 > hi)
    if as_double:
        cond = cond & ~F.isnan(a1) & ~F.isnan(a3)
    return cond


def wave_flag_expr(high=HIGH, low=LOW, as_double: bool = False) -> Column:
    """'Y' for a wave, else 'N' (also when an amplitude is NULL)."""
    return F.when(wave_predicate(high, low, as_double), F.lit("Y")).otherwise(F.lit("N"))


def is_wave(high=HIGH, low=LOW, as_double: bool = False) -> Column:
    """1 for a wave, else 0, for summing."""
    return F.when(wave_predicate(high, low, as_double), F.lit(1)).otherwise(F.lit(0))
