"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.config import EARTH_RADIUS_KM
from headway.functions._util import as_col


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``2 r atan2(sqrt(a), sqrt(1 - a))`` with
    ``a = sin^2(dlat / 2) + cos(lat1) cos(lat2) sin^2(dlon / 2)``. NULL if any input is NULL.
    ``a`` is clamped at 1 with ``when`` (``least`` would turn a NULL into 1).
    """
    p1, p2 = F.radians(as_col(lat1)), F.radians(as_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(as_col(lon2)) - F.radians(as_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return 2 * radius_km * F.atan2(F.sqrt(a), F.sqrt(1 - a))
