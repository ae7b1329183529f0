"""The nearest event in time that another detector saw, for every event.

Events are reduced to one row per galaxy and millisecond, with the two smallest detectors
seen then.  These rows are scanned forwards and backwards.  What a scan carries is small:
the last moment, and, if only one detector was seen then, the last moment at which another
one was.  Each scan runs inside blocks of 2^20 ms, which hold at most that many rows however
busy a galaxy is; a second scan over one row per block hands the carried moments on from
block to block.  Events are never paired with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks span 2 to this power milliseconds, about 17 minutes.
BLOCK_BITS = 20


def _other(moment: Column, detector: Column) -> Column:
    """The smallest detector of a moment that is not ``detector``, or NULL."""
    return F.when(moment["first"] != detector, moment["first"]).otherwise(moment["second"])


def _alone(state: Column) -> Column:
    """Whether all that the state knows of was seen by one detector."""
    return state["last"]["second"].isNull() & state["before"].isNull()


def _joined(earlier: Column, later: Column) -> Column:
    """The state after ``earlier`` and then ``later``; either may be NULL."""
    seen = later["last"]["first"]
    before = F.when(_other(earlier["last"], seen).isNotNull(), earlier["last"]).otherwise(earlier["before"])
    both = F.when(_alone(later), F.struct(later["last"].alias("last"), before.alias("before"))).otherwise(later)
    return F.when(later.isNull(), earlier).when(earlier.isNull(), later).otherwise(both)


def _carry(rows: DataFrame, by: list[str], order: Column) -> DataFrame:
    """Add ``through`` and ``carried``: the state after each row of its group, and before it."""
    group = Window.partitionBy(*by).orderBy(order)
    state, previous = F.col("state"), F.col("_previous")
    same = _alone(state) & _alone(previous) & (state["last"]["first"] == previous["last"]["first"])
    # a run of rows with one and the same detector needs the state from before the run
    rows = rows.withColumn("_previous", F.lag("state").over(group)).withColumn("_start", F.when(~F.coalesce(same, F.lit(False)), previous))
    upto = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_start", F.last("_start", ignorenulls=True).over(upto)).withColumn("through", _joined(F.col("_start"), state))
    return rows.withColumn("carried", F.lag("through").over(group)).drop("_previous", "_start")


def _scan(moments: DataFrame, group: str, backwards: bool, name: str) -> DataFrame:
    """Add ``name``: the state of all moments before each one (after it, if ``backwards``)."""
    turn = (lambda c: F.desc(c)) if backwards else (lambda c: F.asc(c))
    nothing = F.lit(None).cast("struct<time: bigint, first: int, second: int>")
    rows = moments.withColumn("state", F.struct(F.struct("time", "first", "second").alias("last"), nothing.alias("before")))
    rows = _carry(rows, [group, "_block"], turn("time"))
    last = (F.min_by if backwards else F.max_by)("through", "time").alias("state")
    blocks = _carry(rows.groupBy(group, "_block").agg(last), [group], turn("_block"))
    incoming = blocks.select(group, "_block", F.col("carried").alias("_incoming"))
    return rows.join(incoming, [group, "_block"]).withColumn(name, _joined(F.col("_incoming"), F.col("carried"))).drop("state", "through", "carried", "_incoming")


def nearest_other_detector(events: DataFrame, group: str = "galaxy_id", detector: str = "detector_id", time: str = "measurement_time") -> DataFrame:
    """Add ``gap_ms`` and ``nearest_detector_id`` to the columns of ``events``.

    ``gap_ms`` is the smallest difference in ``time`` (epoch ms) to an event of the same group
    and another detector, and ``nearest_detector_id`` the smallest such detector at that gap;
    both are NULL if there is none.  Rows with a NULL group, detector or time are left out.
    """
    events = events.where(F.col(group).isNotNull() & F.col(detector).isNotNull() & F.col(time).isNotNull())
    seen = events.select(group, F.col(time).alias("time"), F.col(detector).cast("int").alias("detector")).distinct()
    first = seen.groupBy(group, "time").agg(F.min("detector").alias("first"), F.max("detector").alias("_last"))
    # the second smallest matters only where more than one detector was seen
    more = seen.join(first.where(F.col("first") != F.col("_last")), [group, "time"]).where(F.col("detector") != F.col("first"))
    second = more.groupBy(group, "time").agg(F.min("detector").alias("second"))
    moments = first.drop("_last").join(second, [group, "time"], "left").withColumn("_block", F.shiftright("time", BLOCK_BITS))
    moments = _scan(_scan(moments, group, False, "_earlier"), group, True, "_later")

    own = F.col(detector)
    wide = lambda c: c.cast("decimal(20,0)")

    def at(moment: Column) -> Column:
        other = _other(moment, own)
        gap = F.abs(wide(F.col(time)) - wide(moment["time"])).cast("decimal(20,0)")
        return F.when(other.isNotNull(), F.struct(gap.alias("gap"), other.alias("detector")))

    found = [at(F.struct("time", "first", "second"))] + [at(F.col(state)[part]) for state in ("_earlier", "_later") for part in ("last", "before")]
    joined = events.join(moments.withColumn(time, F.col("time")), [group, time]).withColumn("_nearest", F.array_min(F.array(*found)))
    return joined.select(*events.columns, F.col("_nearest.gap").alias("gap_ms"), F.col("_nearest.detector").alias("nearest_detector_id"))
