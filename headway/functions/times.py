"""Time helpers.

Instants are ``TIMESTAMP`` values; local wall-clock values are ``TIMESTAMP_NTZ``. The
conversions assume the session clock is UTC (see :func:`headway.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.config import TIME_ZONE
from headway.functions._util import as_col

_GTFS_TIME = r"^(\d+):([0-5]\d):([0-5]\d)$"


def local_time(ts, tz: str = TIME_ZONE) -> Column:
    """Local wall-clock time (TIMESTAMP_NTZ) of an instant."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), as_col(ts).cast("timestamp_ntz"))


def local_date(ts, tz: str = TIME_ZONE) -> Column:
    """Local calendar date of an instant."""
    return F.to_date(local_time(ts, tz))


def epoch_of(ts) -> Column:
    """Epoch seconds of an instant."""
    return F.unix_seconds(as_col(ts))


def local_noon_epoch(d, tz: str = TIME_ZONE) -> Column:
    """Epoch seconds of local noon on date ``d``.

    GTFS times count from "noon minus 12 h" of the service day, which is midnight
    except on days when the clocks change.
    """
    noon_wall = F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(12), F.lit(0), F.lit(0))
    return F.unix_seconds(F.to_utc_timestamp(noon_wall.cast("timestamp"), tz))


def calendar_features(ts, tz: str = TIME_ZONE) -> dict[str, Column]:
    """Local hour of day, English weekday name and weekend flag of an instant."""
    local = local_time(ts, tz)
    return {
        "hour_of_day": F.hour(local),
        "day_of_week": F.date_format(local, "EEEE"),
        "is_weekend": F.dayofweek(local).isin(1, 7),
    }


def decimal_hour(ts) -> Column:
    """``hour + minute / 60``; seconds are ignored."""
    c = as_col(ts)
    return F.hour(c) + F.minute(c) / 60.0


def is_valid_gtfs_time(c) -> Column:
    """True for ``H:MM:SS`` / ``HH:MM:SS`` with minutes and seconds below 60, after trimming.

    Hours are unbounded: ``25:10:00`` is a valid time after midnight of the service day.
    """
    return F.coalesce(F.trim(as_col(c)).rlike(_GTFS_TIME), F.lit(False))


def gtfs_time_seconds(c) -> Column:
    """Seconds since the start of the service day; NULL for empty or malformed times."""
    t = F.trim(as_col(c))
    h = F.regexp_extract(t, _GTFS_TIME, 1).try_cast("long")
    m = F.regexp_extract(t, _GTFS_TIME, 2).try_cast("long")
    s = F.regexp_extract(t, _GTFS_TIME, 3).try_cast("long")
    return F.when(is_valid_gtfs_time(t), h * 3600 + m * 60 + s)


def parse_yyyymmdd(c) -> Column:
    """``YYYYMMDD`` text to a date; NULL when it is not a valid date."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(r"^\d{8}$"), F.try_to_date(t, "yyyyMMdd"))
