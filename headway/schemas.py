"""Declared schemas of every stored table. Readers never infer types."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, I, L = StringType(), DoubleType(), IntegerType(), LongType()

BRONZE = _schema(
    ("u_id", S), ("id", S), ("trip_trip_id", S), ("trip_schedule_relationship", S), ("trip_route_id", S),
    ("position_latitude", D), ("position_longitude", D), ("position_bearing", D), ("position_speed", D),
    ("current_status", S), ("timestamp", L), ("stop_id", S), ("vehicle_id", S), ("vehicle_label", S),
    ("dt_colc", TimestampType()), ("obs_date", DateType()),
)

# Bronze rows with the poll that brought them, and the keys that may still suppress a repeat.
INSERTED = StructType([StructField("poll_id", L, True), *BRONZE.fields])
RECENT_KEYS = _schema(("u_id", S), ("timestamp", L))

PAYLOADS = _schema(("poll_id", L), ("landed_at", TimestampType()), ("file_name", S), ("body", S))

FEED_INFO = _schema(
    ("feed_publisher_name", S), ("feed_lang", S), ("feed_start_date", S), ("feed_end_date", S), ("feed_version", S),
)

ROUTES = _schema(("route_id", S), ("route_short_name", S), ("route_long_name", S), ("feed_version", S))

TRIPS = _schema(
    ("route_id", S), ("service_id", S), ("trip_id", S), ("trip_headsign", S), ("direction_id", I),
    ("block_id", S), ("shape_id", S), ("feed_version", S),
)

STOPS = _schema(
    ("stop_id", S), ("stop_code", S), ("stop_name", S), ("stop_lat", D), ("stop_lon", D), ("zone_id", S),
    ("stop_url", S), ("parent_station", S), ("feed_version", S),
)

STOP_TIMES = _schema(
    ("trip_id", S), ("arrival_time", S), ("departure_time", S), ("stop_id", S), ("stop_sequence", I),
    ("pickup_type", I), ("drop_off_type", I), ("timepoint", I), ("feed_version", S),
)

OPS_LOGS = _schema(("time_stamp", TimestampNTZType()), ("reporter", S), ("warning_level", I), ("info", S))

TABLES: dict[str, StructType] = {
    "position_reports": BRONZE,
    "run_reports": BRONZE,
    "feed_payloads": PAYLOADS,
    "feed_info": FEED_INFO,
    "routes": ROUTES,
    "trips": TRIPS,
    "stops": STOPS,
    "stop_times": STOP_TIMES,
    "ops_logs": OPS_LOGS,
}

# The five timetable tables, in load order; feed_info goes last as the completion marker.
TIMETABLE_TABLES = ("routes", "trips", "stops", "stop_times", "feed_info")

# Columns a GTFS feed may omit; they load as NULL.
OPTIONAL_COLUMNS = {
    "feed_info": {"feed_publisher_name", "feed_lang", "feed_start_date", "feed_end_date"},
    "routes": {"route_short_name", "route_long_name"},
    "trips": {"trip_headsign", "direction_id", "block_id", "shape_id"},
    "stops": {"stop_code", "stop_name", "stop_lat", "stop_lon", "zone_id", "stop_url", "parent_station"},
    "stop_times": {"pickup_type", "drop_off_type", "timepoint", "arrival_time", "departure_time"},
}

# Output schemas of the stored derived tables.
ROUTE_KEY = _schema(
    ("route_id", S), ("service_id", S), ("trip_id", S), ("trip_headsign", S), ("direction_id", I),
    ("stop_sequence", I), ("stop_id", S), ("stop_name", S), ("stop_lat", D), ("stop_lon", D), ("feed_version", S),
)

TRIP_SPEEDS = _schema(
    ("trip_id", S), ("feed_version", S), ("tot_dist", D), ("tot_idle_time", L), ("tot_trvl_time", L),
    ("tot_trip_time", L), ("avg_trip_speed", D), ("avg_trvl_speed", D),
)

SILVER = _schema(
    ("obs_date", DateType()), ("trip_trip_id", S), ("trip_schedule_relationship", S), ("trip_route_id", S),
    ("service_id", S), ("trip_headsign", S), ("direction_id", I), ("batch_timestamp", TimestampType()),
    ("hour_of_day", I), ("day_of_week", S), ("is_weekend", BooleanType()), ("obs_per_btch_tmstmp", L),
    ("vehicle_id", S), ("position_latitude", D), ("position_longitude", D), ("position_bearing", D),
    ("speed_kmph", D), ("current_status", S), ("stop_sequence", I), ("stop_id", S), ("stop_name", S),
    ("stop_lat", D), ("stop_lon", D), ("km2nxtstp", D),
)
SILVER_COLUMNS = tuple(SILVER.fieldNames())

# Stored silver also says which timetable version its stops come from.
STORED_SILVER = StructType([*SILVER.fields, StructField("feed_version", S, True)])

__all__ = [
    "BRONZE", "INSERTED", "RECENT_KEYS", "PAYLOADS", "FEED_INFO", "ROUTES", "TRIPS", "STOPS", "STOP_TIMES", "OPS_LOGS", "TABLES",
    "TIMETABLE_TABLES", "OPTIONAL_COLUMNS", "ROUTE_KEY", "TRIP_SPEEDS", "SILVER", "SILVER_COLUMNS", "STORED_SILVER",
]
