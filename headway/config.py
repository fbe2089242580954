"""Defaults shared by the jobs. Every job takes these as parameters."""

# Local time zone of the agency; days, hours and weekdays are taken here.
TIME_ZONE = "America/Toronto"

# Inclusive validation ranges for a position report (after rounding coordinates).
SPEED_RANGE = (0.0, 120.0)
BEARING_RANGE = (0.0, 360.0)
LATITUDE_RANGE = (43.5, 44.0)
LONGITUDE_RANGE = (-80.0, -79.4)

# Decimal places for rounded coordinates, and for rounded trip distance and speeds.
COORD_DECIMALS = 5
SPEED_DECIMALS = 2

# Mean earth radius used by the haversine distance, in km.
EARTH_RADIUS_KM = 6371.0

# Seconds a report key stays in the collector's recent-key cache.
DEDUP_HORIZON_S = 300

# Width of the log volume buckets and of the centred rolling mean.
BUCKET = "5 minutes"
BUCKET_S = 300
ROLLING_BEFORE = 3
ROLLING_AFTER = 2

# Collector log conventions.
COLLECTOR = "Data Collector"
POLL_INFO_FORMAT = "New Data -> %04d"

# Retention: daily bronze partitions, daily report outputs.
BRONZE_RETENTION_DAYS = 30
REPORT_RETENTION_DAYS = 7

# Statuses that mean a vehicle is standing at its stop.
STOPPED_STATUSES = ("1", "STOPPED_AT")

# Largest dimension table, in rows, that a job will broadcast to a fact join.
BROADCAST_MAX_ROWS = 1_000_000
