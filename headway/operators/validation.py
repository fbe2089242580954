"""Range validation of position reports, and the derived "clean report" sets.

Checks are inclusive and run on coordinates rounded half-even to 5 places; a NULL value
fails its check. Every check is a plain column predicate, so validation is a narrow
(map-side) step that sits inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway import config
from headway.functions import local_date, round_half_even

CHECK_NAMES = ("speed", "bearing", "latitude", "longitude")

LAT_R = "lat_r"
LON_R = "lon_r"


def rounded_coordinates(df: DataFrame, decimals: int = config.COORD_DECIMALS) -> DataFrame:
    """Add ``lat_r`` / ``lon_r``: coordinates rounded half-even."""
    return df.withColumns(
        {
            LAT_R: round_half_even("position_latitude", decimals),
            LON_R: round_half_even("position_longitude", decimals),
        }
    )


def _between(c: Column, bounds: tuple[float, float]) -> Column:
    return F.coalesce(c.between(bounds[0], bounds[1]), F.lit(False))


def check_columns(
    speed=config.SPEED_RANGE,
    bearing=config.BEARING_RANGE,
    latitude=config.LATITUDE_RANGE,
    longitude=config.LONGITUDE_RANGE,
) -> dict[str, Column]:
    """One boolean per check (True = passes), over the rounded coordinates."""
    return {
        "speed": _between(F.col("position_speed"), speed),
        "bearing": _between(F.col("position_bearing"), bearing),
        "latitude": _between(F.col(LAT_R), latitude),
        "longitude": _between(F.col(LON_R), longitude),
    }


def is_valid(**bounds) -> Column:
    checks = check_columns(**bounds)
    ok = F.lit(True)
    for name in CHECK_NAMES:
        ok = ok & checks[name]
    return ok


def failed_checks(**bounds) -> Column:
    """Names of the failed checks, in check order."""
    checks = check_columns(**bounds)
    return F.array_compact(F.array(*[F.when(~checks[n], F.lit(n)) for n in CHECK_NAMES]))


def with_local_day(df: DataFrame, tz: str = config.TIME_ZONE, name: str = "day") -> DataFrame:
    return df.withColumn(name, local_date("dt_colc", tz))


def valid_reports(bronze: DataFrame, tz: str = config.TIME_ZONE) -> DataFrame:
    """Bronze rows passing validation, repeats kept, with ``day``, ``lat_r``, ``lon_r``."""
    return with_local_day(rounded_coordinates(bronze), tz).where(is_valid())


def clean_reports(bronze: DataFrame, tz: str = config.TIME_ZONE) -> DataFrame:
    """Bronze rows with identical rows removed, then validated."""
    return valid_reports(bronze.distinct(), tz)
