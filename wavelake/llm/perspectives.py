"""Chat training texts from every speaker's point of view.

For each participant of a dialogue, that speaker's turns are the assistant's and carry the
loss, and everyone else is a user with a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavelake.operators.joins import broadcast_if_small
from wavelake.session import checkpoint_root

#: Turn numbers in a part, and most turns in a piece of it; longer dialogues are rendered piece by piece.
PART = 256
START, END = "<|im_start|>", "<|im_end|>"


def _pieces(rows: DataFrame, part: int) -> DataFrame:
    """Add ``piece``: 0, or where more than ``part`` turns share a part, the turn's place in it over ``part``."""
    keys = ["key", "lone", "section"]
    rows = rows.withColumn("section", F.coalesce("part", F.lit(-1 << 63)))
    order = [*keys, "turn", "speaker", "text"]
    checkpoint_root(rows.sparkSession)
    crowded = broadcast_if_small(rows.groupBy(*keys).count().where(F.col("count") > part).select(*keys).checkpoint())
    # written once, since sorting again may cut the partitions elsewhere
    placed = rows.join(crowded, keys, "left_semi").repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("at")).checkpoint()
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy(*keys, "slice").agg(F.min("at").alias("first"), F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = placed.join(broadcast_if_small(slices), [*keys, "slice"]).withColumn("piece", F.floor((F.col("at") - F.col("first") + F.col("before")) / part))
    return rows.join(crowded, keys, "left_anti").withColumn("piece", F.lit(0).cast("long")).unionByName(numbered.select(*rows.columns, "piece"))


def rotate(turns: DataFrame, narrators: tuple[str, ...] = ("system",), part: int = PART, conversation: str = "conv_id",
           turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """``(conversation, speaker, part, piece, n_turns, rendered, trained)``: one row for each participant and piece of a part.

    ``trained`` lists the ``(first, end)`` characters of ``rendered`` that the speaker wrote,
    each with the mark that ends its turn.  Narrators keep their role and are nobody's point
    of view; a dialogue without participants gives no rows.  Turns are ordered by number,
    then speaker and text; exact repeats count once, null texts are empty, a null speaker is
    called ``unknown``, and turns without a number form a part of their own, the last.  A part
    is one piece, 0, unless more than ``part`` turns share its numbers.  Rows
    without a conversation are dialogues of one turn each.  Marks inside a text are broken up.
    """
    breaks = lambda c: F.replace(c, F.lit("<|im_"), F.lit("< |im_"))
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), breaks(F.coalesce(F.col(speaker), F.lit("unknown"))).alias("speaker"),
        breaks(F.coalesce(F.col(text), F.lit(""))).alias("text")).distinct()
    rows = rows.withColumn("lone", F.when(F.col("conversation").isNull(), F.xxhash64("turn", "speaker", "text")).otherwise(0))
    rows = rows.withColumn("key", F.coalesce(F.col("conversation").cast("string"), F.lit("")))
    parts = _pieces(rows.withColumn("part", F.floor(F.col("turn") / part)), part).groupBy("key", "lone", "conversation", "part", "piece").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    speakers = rows.where(~F.col("speaker").isin(*narrators)).select("key", "lone", F.col("speaker").alias("me")).distinct()

    def shown(t):
        own = t["speaker"] == F.col("me")
        role = F.when(own, "assistant").when(t["speaker"].isin(*narrators), t["speaker"]).otherwise(F.concat(F.lit("user name="), t["speaker"]))
        head = F.concat(F.lit(START), role, F.lit("\n"))
        return F.struct(own.alias("own"), F.length(head).alias("head"), F.concat(head, t["text"], F.lit(END + "\n")).alias("text"))

    def span(done, t):
        end = done["at"] + F.length(t["text"])
        here = F.array(F.struct((done["at"] + t["head"]).alias("first"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(t["own"], F.concat(done["spans"], here)).otherwise(done["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,end:int>>").alias("spans"))
    seen = parts.join(speakers, ["key", "lone"]).withColumn("lines", F.transform("turns", shown))
    return seen.select(F.col("conversation").alias(conversation), F.col("me").alias("speaker"), "part", "piece", F.size("turns").alias("n_turns"),
                       F.array_join("lines.text", "").alias("rendered"), F.aggregate("lines", none, span)["spans"].alias("trained"))
