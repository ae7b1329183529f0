"""Batch jobs over the wide-column cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.operators import cells as cell_ops, decode
from wavelake.operators.decode import ERROR, SOH
from wavelake.plans.tables import load
from wavelake.schemas import STREAM_MEASUREMENT_COLUMNS

# The point in time the reports read the store at, and its time to live.
AS_OF = "2026-06-01 00:00:00"
TTL_S = 2_678_400

CELL_EXPIRY_SQL = """
SELECT * FROM cells WHERE cell_ts > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 2678400 SECOND
"""


def cell_expiry(spark: SparkSession, root: str, as_of: str = AS_OF, ttl_s: int = TTL_S) -> DataFrame:
    """Cells still alive at ``as_of`` under the time to live (all live versions)."""
    return cell_ops.expire_cells(load(spark, root, "cells"), as_of, ttl_s)


VISIBLE_CELLS_SQL = """
SELECT row_key, family, qualifier, value, cell_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY cell_ts DESC, value DESC) AS rn
  FROM cells WHERE cell_ts > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 2678400 SECOND)
WHERE rn = 1
"""


def visible_cells(spark: SparkSession, root: str, as_of: str = AS_OF, ttl_s: int = TTL_S) -> DataFrame:
    """The one-version view at ``as_of``: newest unexpired version per cell."""
    return cell_ops.visible_cells(load(spark, root, "cells"), as_of, ttl_s)


LATEST_REVERSE_TIME_CELLS_SQL = """
SELECT * FROM cells WHERE row_key IN (
  SELECT DISTINCT row_key FROM cells WHERE starts_with(row_key, 'C.') ORDER BY row_key LIMIT 10)
"""


def latest_reverse_time_cells(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Cells of the ``n`` newest reverse-time row keys (the first keys in key order)."""
    return cell_ops.newest_reverse_time_rows(load(spark, root, "cells"), n)


def cell_store_measurements(spark: SparkSession, root: str, as_of: str = AS_OF, ttl_s: int = TTL_S) -> DataFrame:
    """The measurements that stream jobs stored as cells, typed again for analysis.

    Cells named ``colName`` hold a whole U+0001 record, and those named ``value`` the record
    after its id, which is the row key.  A cell whose record does not decode gives no row.
    """
    whole = F.col("qualifier") == "colName"
    cells = visible_cells(spark, root, as_of, ttl_s).where((F.col("family") == cell_ops.DEFAULT_FAMILY) & F.col("qualifier").isin("value", "colName"))
    # an empty id stands in for the row key, so that both kinds are split alike
    bodies = cells.withColumn("body", F.when(whole, F.col("value")).otherwise(F.concat(F.lit(SOH).cast("binary"), F.col("value"))))
    rows = decode.soh_measurements(bodies).where(F.col(ERROR).isNull())
    rows = rows.withColumn("measurement_id", F.when(whole, F.col("measurement_id")).otherwise(F.col("row_key")))
    return rows.select("row_key", "qualifier", *STREAM_MEASUREMENT_COLUMNS, "cell_ts")
