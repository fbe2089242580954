"""Operations-log helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.config import COLLECTOR
from headway.functions._util import as_col


def extract_row_count(info) -> Column:
    """The integer after ``->`` in a collector message: ``New Data -> 0042`` gives 42."""
    return F.regexp_extract(as_col(info), r"->\s*(\d+)", 1).try_cast("long")


def is_poll_row(reporter="reporter", level="warning_level") -> Column:
    """A successful poll: the collector reporting at level 1."""
    return F.coalesce((as_col(reporter) == COLLECTOR) & (as_col(level) == 1), F.lit(False))
