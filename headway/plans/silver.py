"""Bronze to silver: validated, deduplicated positions matched to their scheduled stop.

Plan, per local day of the vehicle's own clock:

1. round coordinates, validate, drop bad rows (narrow);
2. normalise trip and stop ids (narrow);
3. keep each standing vehicle's earliest report per position, status and stop: one
   hash aggregate with a ``min(struct(...))`` so partial aggregation runs map-side;
4. left-join the route key (a size-checked broadcast dimension) on trip and stop;
5. measure the distance to the stop and count rows per vehicle and timestamp (one
   window, partitioned by day, vehicle and timestamp);
6. add calendar features.

Identical output rows can only come from identical route-key rows, so the route key
is grouped with a multiplicity before the join instead of a ``distinct`` over the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway import config
from headway.functions import calendar_features, haversine_km, normalize_id, truncate_2
from headway.operators.joins import broadcast_if_small
from headway.operators.validation import (
    LAT_R,
    LON_R,
    failed_checks,
    is_valid,
    rounded_coordinates,
    with_local_day,
)
from headway.plans.schedule import route_key, route_key_at_versions
from headway.schemas import SILVER_COLUMNS
from headway.session import use_utc
from headway.sources.tables import Tables

DEDUP_KEY = ("day", "vehicle_id", "trip_n", LAT_R, LON_R, "current_status", "stop_n")

# Tie-break order after the timestamp: the remaining bronze columns.
_TIE_COLUMNS = (
    "timestamp", "trip_schedule_relationship", "trip_route_id", "position_bearing", "position_speed",
    "u_id", "id", "vehicle_label", "position_latitude", "position_longitude", "dt_colc", "obs_date",
)


def dealt(reports: DataFrame, n: int) -> DataFrame:
    """Reports dealt evenly over ``n`` tasks, those of one dedup key together."""
    return reports.repartition(n, "day", "vehicle_id", LAT_R, LON_R)


def prepared(bronze: DataFrame, tz: str = config.TIME_ZONE, tasks: int | None = None) -> DataFrame:
    """Bronze with local ``day``, rounded coordinates, ``ok`` flag and normalised ids.

    ``tasks``: over how many tasks to deal the rows, for a day that lies in few files.
    """
    df = with_local_day(rounded_coordinates(bronze), tz)
    df = dealt(df, tasks) if tasks else df
    return df.withColumns(
        {"ok": is_valid(), "trip_n": normalize_id("trip_trip_id"), "stop_n": normalize_id("stop_id")}
    )


def first_reports(valid: DataFrame) -> DataFrame:
    """Earliest report per dedup key (NULLs equal), with ``n_collapsed`` rows per key."""
    first = F.min(F.struct(*[F.col(c) for c in _TIE_COLUMNS])).alias("first")
    agg = valid.groupBy(*DEDUP_KEY).agg(first, F.count("*").alias("n_collapsed"))
    return agg.select(*DEDUP_KEY, "first.*", "n_collapsed")


def route_key_groups(key: DataFrame) -> DataFrame:
    """Route key rows as the silver join needs them, with a multiplicity.

    ``_call`` numbers the calls of a trip at a stop, so a report that joins several of them
    can be counted once.
    """
    cols = ["service_id", "trip_headsign", "direction_id", "stop_sequence", "stop_name", "stop_lat", "stop_lon"]
    on = ["trip_n", "stop_n"] + (["feed_version"] if "feed_version" in key.columns else [])
    groups = (
        key.where(F.col("stop_id").isNotNull())
        .withColumns({"trip_n": normalize_id("trip_id"), "stop_n": F.col("stop_id")})
        .groupBy(*on, *cols)
        .agg(F.count("*").alias("_mult"))
    )
    return groups.withColumn("_call", F.row_number().over(Window.partitionBy(*on).orderBy(*cols)))


def match_to_stops(first: DataFrame, key: DataFrame, on_version: bool = False, grouped: bool = False) -> DataFrame:
    """Left-join first reports to route-key calls on trip and stop; loop trips duplicate.

    Adds ``_mult``, the number of identical route-key rows behind each joined row, and ``_call``,
    which is 1 in exactly one of the rows that a report becomes. ``grouped``
    says that ``key`` comes from :func:`route_key_groups` already, with a broadcast hint if it is small.
    """
    groups = key if grouped else broadcast_if_small(route_key_groups(key))
    on = ["trip_n", "stop_n"] + (["feed_version"] if on_version else [])
    if not on_version and "feed_version" in groups.columns:
        groups = groups.drop("feed_version")
    return first.join(groups, on, "left").withColumns({c: F.coalesce(c, F.lit(1)) for c in ("_mult", "_call")})


def silver_rows(matched: DataFrame, tz: str = config.TIME_ZONE, speed_factor: float = 1.0) -> DataFrame:
    """Distance, rows per vehicle timestamp and calendar features; silver columns.

    Rows per (day, vehicle, report second) are counted with a window: a group is bounded
    by the entities of the polls reporting that second, even for a vehicle id shared by
    many vehicles.
    """
    per_ts = Window.partitionBy("day", "vehicle_id", "dt_colc")
    n = F.when(F.col("vehicle_id").isNull(), F.lit(1)).otherwise(F.sum("_mult").over(per_ts)).cast("long")
    km = truncate_2(haversine_km(LAT_R, LON_R, "stop_lat", "stop_lon"))
    out = matched.withColumns(
        {
            "obs_per_btch_tmstmp": n,
            "km2nxtstp": km,
            **calendar_features("dt_colc", tz),
        }
    )
    speed = F.col("position_speed") if speed_factor == 1.0 else F.col("position_speed") * speed_factor
    renamed = {
        "obs_date": F.col("day"),
        "trip_trip_id": F.col("trip_n"),
        "batch_timestamp": F.col("dt_colc"),
        "position_latitude": F.col(LAT_R),
        "position_longitude": F.col(LON_R),
        "speed_kmph": speed,
        "stop_id": F.col("stop_n"),
    }
    extra = [c for c in ("feed_version",) if c in matched.columns]
    return out.select(*[renamed.get(c, F.col(c)).alias(c) for c in SILVER_COLUMNS], *extra, "_mult", "_call")


def on_local_days(bronze: DataFrame, days, tz: str = config.TIME_ZONE) -> DataFrame:
    """Bronze rows whose local day (of ``dt_colc`` in ``tz``) is one of ``days``.

    A UTC range from the day before the first day to two days after the last one holds
    every instant of those local days in any zone, and is a plain comparison on the
    stored column, so the Parquet scan skips row groups outside it. The exact local-day
    test follows.
    """
    import datetime as dt

    from headway.functions import local_date

    days = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days})
    if not days:
        return bronze.where(F.lit(False))
    # A range per stretch of days: one report with a clock years ahead must not widen the scan.
    day = dt.timedelta(days=1)
    starts = [d for i, d in enumerate(days) if i == 0 or d - days[i - 1] > 3 * day]
    ends = [d for i, d in enumerate(days) if i == len(days) - 1 or days[i + 1] - d > 3 * day]
    near = F.lit(False)
    for first, last in zip(starts, ends):
        lo, hi = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (first - day, last + 2 * day))
        near = near | ((F.col("dt_colc") >= F.lit(lo)) & (F.col("dt_colc") < F.lit(hi)))
    return bronze.where(near).where(local_date("dt_colc", tz).isin(days))


def silver_from(bronze: DataFrame, key: DataFrame, tz: str = config.TIME_ZONE, days=None) -> DataFrame:
    """Silver rows of every local day of ``bronze``, or only of ``days`` when given.

    Every step works within one local day, so restricting the days first gives the
    same rows for those days as the whole run.
    """
    if days is not None:
        bronze = on_local_days(bronze, days, tz)
    p = prepared(bronze, tz)
    first = first_reports(p.where("ok"))
    return silver_rows(match_to_stops(first, key), tz).drop("_mult", "_call")


def silver_positions(spark: SparkSession, tables_dir: str, days=None) -> DataFrame:
    """Silver rows for every local day of bronze (or only ``days``), matched to the newest route key."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    key = route_key(t.trips, t.stop_times, t.stops)
    return silver_from(t.position_reports, key, days=days)


def silver_positions_at_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows where each day joins the route key of the version in force that day."""
    from headway.operators.versions import with_version_in_force

    use_utc(spark)
    t = Tables(spark, tables_dir)
    keys = route_key_at_versions(t.trips, t.stop_times, t.stops)
    p = prepared(t.position_reports)
    first = with_version_in_force(first_reports(p.where("ok")), t.feed_info, "day")
    matched = match_to_stops(first, keys, on_version=True)
    rows = silver_rows(matched)
    return rows.select(
        "obs_date", "feed_version", "trip_trip_id", "vehicle_id", "batch_timestamp", "stop_sequence",
        "stop_id", "km2nxtstp", "obs_per_btch_tmstmp",
    )


def quality_funnel(bronze: DataFrame, key: DataFrame, tz: str = config.TIME_ZONE) -> DataFrame:
    """Per local day: raw, bad, operable, deduplicated and final silver row counts."""
    p = prepared(bronze, tz)
    return funnel(p, match_to_stops(first_reports(p.where("ok")), key))


def raw_counts(p: DataFrame) -> DataFrame:
    """Per local day: the reports, and those that fail a check."""
    return p.groupBy("day").agg(F.count("*").alias("raw_rows"), F.count_if(~F.col("ok")).alias("bad_rows"))


def silver_counts(matched: DataFrame, day: str = "day") -> DataFrame:
    """Per local day: the first reports, and the silver rows: one per report and matching route-key call."""
    return matched.groupBy(day).agg(F.count_if(F.col("_call") == 1).alias("dedup_rows"), F.count("*").alias("final_rows"))


def funnel(p: DataFrame, matched: DataFrame) -> DataFrame:
    """The counts of :func:`quality_funnel`, from prepared bronze and its matched first reports."""
    out = raw_counts(p).join(silver_counts(matched), "day", "left")
    return out.select(
        F.col("day").alias("obs_date"), "raw_rows", "bad_rows",
        (F.col("raw_rows") - F.col("bad_rows")).alias("operable_rows"),
        F.coalesce("dedup_rows", F.lit(0)).alias("dedup_rows"),
        F.coalesce("final_rows", F.lit(0)).alias("final_rows"),
    )


def silver_quality_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return quality_funnel(t.position_reports, route_key(t.trips, t.stop_times, t.stops))


def first_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A standing vehicle's repeated reports collapsed to its earliest per position and stop."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    first = first_reports(prepared(t.position_reports).where("ok"))
    return first.select(
        F.col("day").alias("obs_date"), "vehicle_id", F.col("trip_n").alias("trip_id"),
        F.col(LAT_R).alias("position_latitude"), F.col(LON_R).alias("position_longitude"),
        "current_status", F.col("stop_n").alias("stop_id"),
        F.col("timestamp").alias("first_timestamp"), "n_collapsed",
    )


def quarantine(bronze: DataFrame, tz: str = config.TIME_ZONE) -> DataFrame:
    """Every bronze row failing a check, with the names of the failed checks."""
    df = with_local_day(rounded_coordinates(bronze), tz)
    df = df.withColumn("failed", failed_checks()).where(F.size("failed") > 0)
    return df.select(
        F.col("day").alias("obs_date"), "u_id", "vehicle_id", "timestamp", "position_latitude",
        "position_longitude", "position_bearing", "position_speed", "failed",
    )


def quarantine_invalid_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return quarantine(Tables(spark, tables_dir).position_reports)


def in_day_order(silver: DataFrame, n: int | None = None) -> DataFrame:
    """Rows spread over ``n`` tasks by day, vehicle and time, and in reading order within each."""
    n = n or int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return silver.repartitionByRange(n, "obs_date", "vehicle_id", "batch_timestamp").sortWithinPartitions(
        F.col("obs_date"),
        F.col("vehicle_id").asc_nulls_last(),
        F.col("batch_timestamp").asc_nulls_last(),
        F.col("stop_sequence").asc_nulls_last(),
        F.col("km2nxtstp").desc_nulls_last(),
    )


def write_silver(silver: DataFrame, path: str, fmt: str = "parquet", files_per_day: int | None = None) -> int:
    """Write one partition per day; a rerun replaces only the days it writes.

    Returns the number of rows written, observed during the write itself (no second
    pass over the data), for the run's log line.

    Rows are range-partitioned on (day, vehicle, time) so a large day spreads over many
    tasks, and each file is sorted by vehicle, timestamp, stop sequence and distance
    descending, NULLs last. A day with no rows writes nothing.
    """
    from pyspark.sql import Observation

    ordered = in_day_order(silver, files_per_day)
    # Observed above the range exchange: the job sampling range bounds reads the rows
    # below it, and would otherwise count them a second time.
    written = Observation("silver_rows")
    ordered = ordered.observe(written, F.count(F.lit(1)).alias("rows"))
    writer = ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("obs_date")
    if fmt == "csv":
        from headway.sources.exports import CSV_VERBATIM

        writer.options(**CSV_VERBATIM).csv(path)
    else:
        writer.parquet(path)
    return int(written.get.get("rows", 0))


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Quarantined rows, one partition per local day; reruns replace the days written."""
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("obs_date").parquet(path)
