"""Join helpers: broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tables are broadcast when they have at most this many rows, and this many bytes of text and binary values.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 128 << 20


def row_count_at_most(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes in its text and binary columns.

    Both are summed where the rows are, so no rows move.
    """
    sizes = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    size = sum(sizes, F.lit(0)).cast("long")
    rows, total = df.agg(F.count("*"), F.sum(size)).first()
    return rows <= max_rows and (total or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast for ``df`` when its rows and bytes are within bounds.

    Beyond them the frame is returned unhinted, and Spark (with AQE) picks a
    shuffle join at run time.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
