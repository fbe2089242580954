"""Column -> Column helpers. All are built-in Spark expressions (no Python UDFs)."""

from headway.functions.geo import haversine_km
from headway.functions.ids import normalize_id, strip_leading_zeros, strip_ws
from headway.functions.numbers import int_or_null, round_half_even, truncate_2, version_number
from headway.functions.times import (
    calendar_features,
    decimal_hour,
    epoch_of,
    gtfs_time_seconds,
    is_valid_gtfs_time,
    local_date,
    local_time,
    local_noon_epoch,
    parse_yyyymmdd,
)
from headway.functions.logs import extract_row_count, is_poll_row

__all__ = [
    "haversine_km",
    "normalize_id",
    "strip_leading_zeros",
    "strip_ws",
    "int_or_null",
    "round_half_even",
    "truncate_2",
    "version_number",
    "calendar_features",
    "decimal_hour",
    "epoch_of",
    "gtfs_time_seconds",
    "is_valid_gtfs_time",
    "local_date",
    "local_time",
    "local_noon_epoch",
    "parse_yyyymmdd",
    "extract_row_count",
    "is_poll_row",
]
