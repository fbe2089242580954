"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.config import BROADCAST_MAX_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a dimension only after checking its size.

    Counts at most ``max_rows + 1`` rows of ``df`` (a cheap job on a timetable-sized
    table). Under the bound the frame gets a broadcast hint; over it the frame is
    returned unchanged, and the join falls back to a shuffle join (AQE may still
    convert it at runtime from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
