"""A wide-column cell store in long form: (row_key, family, qualifier, value, cell_ts).

The store keeps one version per cell and lets cells expire after a time to live; both
are restated here as filters and keyed aggregations, so any cell table (a Parquet
folder, a change log of micro-batches) can be read at a point in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelake.functions.keys import reverse_time, utc_instant
from wavelake.schemas import CELL_KEY, CELLS

CELL_COLUMNS = CELLS.fieldNames()
DEFAULT_TTL_S = 31 * 24 * 3600
DEFAULT_FAMILY = "cf"


def expire_cells(cells: DataFrame, as_of, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Cells alive at ``as_of``: ``cell_ts`` strictly after ``as_of`` minus the TTL.

    ``as_of`` is a UTC wall-clock time (text or datetime); the filter is a timestamp
    literal, so it is pushed to the Parquet scan.
    """
    cutoff = utc_instant(as_of) - F.make_interval(secs=F.lit(ttl_s))
    return cells.where(F.col("cell_ts") > cutoff)


def latest_cells(cells: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """One version per (row_key, family, qualifier): the greatest by ``order``.

    The default order is ``cell_ts`` then the value bytes (unsigned, lexicographic).
    One keyed aggregation with partial aggregation; a row key with many versions costs
    no more than others.
    """
    order = order if order is not None else [F.col("cell_ts"), F.col("value")]
    best = F.max_by(F.struct(*[F.col(c) for c in CELL_COLUMNS]), F.struct(*order)).alias("_c")
    return cells.groupBy(*CELL_KEY).agg(best).select("_c.*")


def visible_cells(cells: DataFrame, as_of, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """The one-version view at ``as_of``: the newest unexpired version of each cell."""
    return latest_cells(expire_cells(cells, as_of, ttl_s))


def put_cells(current: DataFrame | None, new: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Put ``new`` cells into a one-version table; the newest version of a cell is kept.

    Versions compare by ``cell_ts``; on a tie a new cell beats a stored one, a later
    message (``partition``, ``offset`` when present in ``new``) beats an earlier one, and
    among stored cells the greatest value bytes win.
    """
    order = order or [c for c in ("partition", "offset") if c in new.columns]
    new_rows = new.select(*CELL_COLUMNS, F.lit(1).alias("_new"),
                          *[F.col(c).alias(f"_o_{c}") for c in order],
                          F.lit(None).cast("binary").alias("_old_value"))
    rows = new_rows
    if current is not None:
        old_rows = current.select(*CELL_COLUMNS, F.lit(0).alias("_new"),
                                  *[F.lit(None).cast(new.schema[c].dataType).alias(f"_o_{c}") for c in order],
                                  F.col("value").alias("_old_value"))
        rows = old_rows.unionByName(new_rows)
    ordering = [F.col("cell_ts"), F.col("_new"), *[F.col(f"_o_{c}") for c in order], F.col("_old_value")]
    return latest_cells(rows, ordering)


def newest_puts(new: DataFrame) -> DataFrame:
    """Of the puts to each cell the one that :func:`put_cells` would keep, with all its columns."""
    order = [c for c in ("cell_ts", "partition", "offset") if c in new.columns]
    return new.groupBy(*CELL_KEY).agg(F.max_by(F.struct(*new.columns), F.struct(*order, "value")).alias("_row")).select("_row.*")


def measurement_cells(df: DataFrame, key: str = "measurement_id", family: str = DEFAULT_FAMILY,
                      columns: list[str] | None = None) -> DataFrame:
    """Typed rows to cells: one per non-NULL column value, keyed by ``key``.

    The value is the UTF-8 text of the column (integers in plain decimal, decimals with
    their scale).  A single ``stack`` generator turns a row into its cells without a
    shuffle.
    """
    columns = columns or [c for c in df.columns if c != key]
    pairs = [F.struct(F.lit(c).alias("q"), F.col(c).cast("string").alias("v")) for c in columns]
    return (df.select(F.col(key).alias("row_key"), F.explode(F.array(*pairs)).alias("_kv"))
            .where(F.col("_kv.v").isNotNull())
            .select("row_key", F.lit(family).alias("family"), F.col("_kv.q").alias("qualifier"),
                    F.encode(F.col("_kv.v"), "UTF-8").alias("value")))


def reverse_time_key(prefix: str = "C.", unique: bool = True) -> Column:
    """Row key ``prefix`` + (LONG_MAX - epoch ms of ``ts``), newest first in key order.

    With ``unique`` the message's partition and offset follow, so two messages of one
    millisecond never share a key and a replay rewrites the same key.
    """
    parts = [F.lit(prefix), reverse_time(F.col("ts")).cast("string")]
    if unique:
        parts += [F.lit("."), F.col("partition").cast("string"), F.lit("."), F.col("offset").cast("string")]
    return F.concat(*parts)


def newest_reverse_time_rows(cells: DataFrame, n: int = 10, prefix: str = "C.") -> DataFrame:
    """All cells whose row key is among the ``n`` smallest reverse-time keys.

    The distinct keys go through a top-``n`` (per-partition heaps, then a merge of
    ``n`` rows per partition), and the ``n`` keys are broadcast back: nothing larger than
    ``n`` rows ever meets in one task.
    """
    rt = cells.where(F.col("row_key").startswith(prefix))
    top = rt.select("row_key").distinct().orderBy("row_key").limit(n)
    return rt.join(F.broadcast(top), on="row_key", how="left_semi")
