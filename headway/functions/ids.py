"""Identifier clean-up.

Feeds send the same stop as ``412``, ``00412``, ``412.0`` or `` 412\\t``. Joins between
positions, calls and stops compare normalised ids; NULL stays NULL and never matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.functions._util import as_col


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def normalize_id(c) -> Column:
    """Strip white space, one trailing ``.0``, then leading zeros if only digits remain.

    ``00012`` -> ``12``, ``12.0`` -> ``12``, ``000`` -> ``0``; ``00A1`` and ``12.00`` stay.
    """
    c = F.regexp_replace(strip_ws(c), r"\.0$", "")
    return F.regexp_replace(c, r"^0+(\d+)$", "$1")


def strip_leading_zeros(c) -> Column:
    """Unconditionally drop leading zeros: ``00A1`` -> ``A1``, ``0`` -> empty string.

    This is the stop key of the trip-speed job, which joins calls to stops this way.
    """
    return F.regexp_replace(as_col(c), r"^0+", "")
