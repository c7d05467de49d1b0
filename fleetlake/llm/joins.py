"""Join helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows and bytes of a table that every executor can hold.
BROADCAST_ROWS, BROADCAST_BYTES = 1_000_000, 64 << 20


def small_side(rows: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it is small, long arrays counted; else leave the join to Spark."""
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    n, size = rows.limit(BROADCAST_ROWS + 1).agg(F.count("*"), F.coalesce(size, F.lit(0))).first()
    return F.broadcast(rows) if n <= BROADCAST_ROWS and size <= BROADCAST_BYTES else rows
