"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.functions._util import as_col


def round_half_even(c, decimals: int) -> Column:
    """Round the scaled binary value half to even: ``rint(x * 10^d) / 10^d``.

    This matches array-library rounding (1.015 -> 1.01 at 2 places), unlike ``bround``,
    which rounds the decimal text (1.015 -> 1.02).
    """
    scale = float(10**decimals)
    return F.rint(as_col(c) * scale) / scale


def truncate_2(c) -> Column:
    """Truncate a non-negative value to 2 decimals on its decimal form (0.29 stays 0.29)."""
    return F.floor(as_col(c), F.lit(2)).cast("double")


def int_or_null(text) -> Column:
    """Integer value of a text that is an integer, optionally signed and padded; else NULL, as for one beyond 64 bits."""
    t = F.trim(as_col(text))
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("long"))


def version_number(c) -> Column:
    """Feed versions are ``YYYYMMDD`` text; they order numerically."""
    return as_col(c).try_cast("long")
