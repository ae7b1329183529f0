"""Every past state of a keyed table, from its first rows and the ordered changes to it.

States are put in order inside blocks of 2^20 ms of change time; what a block leaves behind
is one row, handed on to the key's later blocks.  A key with a large share of all changes is
therefore spread over as many tasks as it has blocks, and only its blocks, not its changes,
meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavelake.operators.keyed import is_set, ranked
from wavelake.schemas import TableSpec

#: Blocks span 2 to this power milliseconds, about 17 minutes.
BLOCK_BITS = 20


def versions(current: DataFrame | None, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per state of a key: ``(keys, version, valid_from, valid_to, values)``.

    Version 0 is the key's row in ``current``, valid since before the first change (NULL).
    Each change adds the next version, from 1, valid from the ``ts`` of its ``_seq`` until the
    next version's (NULL for the last).  Columns that a change leaves unset keep their value,
    or take the default, else NULL, if none was ever set.  Exact copies of a change count
    once; rows without a key have no history.
    """
    keys = list(spec.keys)
    has_key = F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    since = F.struct(F.col("_ord.s")["ts"].alias("at"))
    rows = ranked(current, changes, spec).where(has_key).withColumn(
        "_block", F.coalesce(F.shiftright(F.unix_millis(since["at"]), BLOCK_BITS), F.lit(-1 << 63)))
    inside = Window.partitionBy(*keys, "_block").orderBy("_ord")
    rows = rows.withColumn("_copy", F.lag("_ord").over(inside).eqNullSafe(F.col("_ord"))).where("NOT _copy")

    # a struct around each value tells a NULL that was set from a column that was not
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = rows.select(
        *keys, "_block", since.alias("_since"), F.sum("_ord.r").over(upto).alias("_changes"),
        F.first(since).over(upto).alias("_first"), F.lead(since).over(inside).alias("_next"),
        *[F.last(F.when(is_set(c), F.struct(F.col(c).alias("value"))), ignorenulls=True).over(upto).alias(c) for c in spec.values])

    blocks = Window.partitionBy(*keys).orderBy("_block")
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    handed = states.where("_next IS NULL").select(
        *keys, "_block", F.coalesce(F.sum("_changes").over(before), F.lit(0)).alias("_changes_before"), F.lead("_first").over(blocks).alias("_next_block"),
        *[F.last(c, ignorenulls=True).over(before).alias(f"_before_{c}") for c in spec.values])

    def value(c: str):
        known = F.coalesce(F.col(c), F.col(f"_before_{c}"))
        default = F.lit(spec.defaults.get(c)).cast(spec.type_of(c))
        return F.when(known.isNotNull(), known["value"]).otherwise(default).alias(c)

    return states.join(handed, [*keys, "_block"]).select(
        *keys, (F.col("_changes") + F.col("_changes_before")).alias("version"), F.col("_since.at").alias("valid_from"),
        F.coalesce("_next", "_next_block")["at"].alias("valid_to"), *[value(c) for c in spec.values])
