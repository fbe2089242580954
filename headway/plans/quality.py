"""Bronze data-quality reports: late and bad-clock rows, repeats, stop outliers, timetable
mismatches and partition retention. All are narrow filters plus hash aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway import config
from headway.functions import haversine_km, local_date, normalize_id, strip_ws
from headway.operators.joins import broadcast_if_small
from headway.operators.versions import at_latest, with_version_in_force
from headway.session import use_utc
from headway.sources.store import Files, Store, partition_value
from headway.sources.tables import Tables


def with_event_date(bronze: DataFrame, tz: str = config.TIME_ZONE) -> DataFrame:
    return bronze.withColumn("event_date", local_date("dt_colc", tz))


def late_reports(bronze: DataFrame, tz: str = config.TIME_ZONE) -> DataFrame:
    """Rows stored on a later day than they happened, by storage and event day."""
    df = with_event_date(bronze, tz).where(F.col("event_date") < F.col("obs_date"))
    return df.groupBy("obs_date", "event_date").agg(F.count("*").alias("n_rows")).select(
        "obs_date", "event_date", F.datediff("obs_date", "event_date").alias("days_late"), "n_rows"
    )


def late_arriving_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return late_reports(Tables(spark, tables_dir).position_reports)


def clock_kind(max_behind_days: int = 7):
    ahead = F.col("event_date") > F.col("obs_date")
    behind = F.col("event_date") < F.date_sub("obs_date", max_behind_days)
    return F.when(ahead, F.lit("ahead")).when(behind, F.lit("behind"))


def bad_clocks(bronze: DataFrame, tz: str = config.TIME_ZONE, max_behind_days: int = 7) -> DataFrame:
    """Rows whose vehicle clock is after their storage day or over a week before it."""
    df = with_event_date(bronze, tz).withColumn("kind", clock_kind(max_behind_days)).where(F.col("kind").isNotNull())
    return df.select("obs_date", "event_date", "kind", "u_id", "vehicle_id", "timestamp")


def bad_clock_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return bad_clocks(Tables(spark, tables_dir).position_reports)


def duplicate_stats(bronze: DataFrame) -> DataFrame:
    """Per storage day: rows, distinct rows, distinct keys, keyless and repeated-key rows.

    Identical rows are counted with a two-level aggregate (rows per distinct row, then
    per day), so no task holds more than one day's distinct rows.
    """
    per_row = bronze.groupBy(*bronze.columns).agg(F.count("*").alias("_n"))
    by_day = per_row.groupBy("obs_date").agg(
        F.sum("_n").alias("n_rows"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.when(F.col("u_id").isNull(), F.col("_n")).otherwise(0)).alias("null_uid_rows"),
        F.sum(F.when(F.col("u_id").isNotNull(), F.col("_n")).otherwise(0)).alias("_keyed"),
    )
    uids = bronze.where(F.col("u_id").isNotNull()).groupBy("obs_date").agg(
        F.count_distinct("u_id").alias("distinct_uids")
    )
    out = by_day.join(uids, "obs_date", "left")
    return out.select(
        "obs_date",
        F.col("n_rows").cast("long"),
        "distinct_rows",
        F.coalesce("distinct_uids", F.lit(0)).alias("distinct_uids"),
        F.col("null_uid_rows").cast("long"),
        (F.col("_keyed") - F.coalesce("distinct_uids", F.lit(0))).cast("long").alias("repeated_uid_rows"),
    )


def duplicate_report_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return duplicate_stats(Tables(spark, tables_dir).position_reports)


def stop_outliers(bronze: DataFrame, stops: DataFrame, max_km: float = 2.0) -> DataFrame:
    """Reports more than ``max_km`` from the stop they claim (newest stops version)."""
    s = at_latest(stops).select(normalize_id("stop_id").alias("_stop"), "stop_lat", "stop_lon").where(
        F.col("_stop").isNotNull() & F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()
    )
    b = bronze.where(F.col("position_latitude").isNotNull() & F.col("position_longitude").isNotNull()).withColumn(
        "_stop", normalize_id("stop_id")
    )
    j = b.join(broadcast_if_small(s), "_stop", "inner")
    j = j.withColumn("km", haversine_km("position_latitude", "position_longitude", "stop_lat", "stop_lon"))
    return j.where(F.col("km") > max_km).select("u_id", "vehicle_id", "timestamp", F.col("_stop").alias("stop_id"), "km")


def stop_distance_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return stop_outliers(t.position_reports, t.stops)


def reference_mismatch(bronze: DataFrame, trips: DataFrame, feed_info: DataFrame, tz: str = config.TIME_ZONE) -> DataFrame:
    """Per event day: reports naming a trip unknown to the version in force, or a route
    that disagrees with that trip's routes."""
    days = with_event_date(bronze, tz).select(
        "event_date", normalize_id("trip_trip_id").alias("_trip"), strip_ws("trip_route_id").alias("_route")
    )
    days = with_version_in_force(days, feed_info, "event_date").where(F.col("feed_version").isNotNull())
    routes = trips.select("feed_version", normalize_id("trip_id").alias("_trip"), strip_ws("route_id").alias("_r")).groupBy(
        "feed_version", "_trip"
    ).agg(F.collect_set("_r").alias("_routes"))
    j = days.join(broadcast_if_small(routes), ["feed_version", "_trip"], "left")
    known = F.col("_routes").isNotNull()
    matches = F.coalesce(F.array_contains("_routes", F.col("_route")), F.lit(False))
    return j.groupBy("event_date", "feed_version").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~known).alias("unknown_trip"),
        F.count_if(known & ~matches).alias("route_mismatch"),
    )


def route_reference_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return reference_mismatch(t.position_reports, t.trips, t.feed_info)


def retention(partitions: DataFrame, n: int = config.BRONZE_RETENTION_DAYS, key: str = "obs_date") -> DataFrame:
    """Label partitions ``retained`` (the ``n`` newest well-formed) or ``expired``.

    ``partitions`` has one row per partition value (as text) with ``n_rows``. A value not
    shaped ``YYYY-MM-DD`` is expired as ``malformed`` and takes no retained slot. The
    window runs over the small set of partition values.
    """
    well_formed = F.col(key).rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(F.col(key), "yyyy-MM-dd").isNotNull()
    p = partitions.withColumn("_ok", F.coalesce(well_formed, F.lit(False)))
    w = Window.partitionBy("_ok").orderBy(F.col(key).desc())
    p = p.withColumn("_rank", F.row_number().over(w))
    state = F.when(F.col("_ok") & (F.col("_rank") <= n), F.lit("retained")).otherwise(F.lit("expired"))
    reason = F.when(~F.col("_ok"), F.lit("malformed")).when(F.col("_rank") > n, F.lit("age"))
    return p.select(key, "n_rows", state.alias("state"), reason.alias("reason"))


def partition_counts(df: DataFrame, key: str = "obs_date") -> DataFrame:
    return df.groupBy(F.col(key).cast("string").alias(key)).agg(F.count("*").alias("n_rows"))


def partition_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return retention(partition_counts(Tables(spark, tables_dir).position_reports))


def expired_folders(spark: SparkSession, table_dir: str, n: int = config.BRONZE_RETENTION_DAYS, key: str = "obs_date") -> list[str]:
    """Folders of the expired partitions of a ``key=value`` partitioned table, as the file system names them.

    Only names are read. The partition of rows without a key is among them.
    """
    folders = [f for f in Files(spark, table_dir).names(table_dir) if f.startswith(f"{key}=")]
    if not folders:
        return []
    parts = spark.createDataFrame([(partition_value(f), f, None) for f in folders], f"{key} string, folder string, n_rows long")
    expired = retention(parts.select(key, "n_rows"), n, key).where(F.col("state") == "expired")
    kept = parts.join(expired, parts[key].eqNullSafe(expired[key]), "left_semi")
    return sorted(f"{table_dir.rstrip('/')}/{r.folder}" for r in kept.collect())


def drop_expired(store: Store, table: str, n: int = config.BRONZE_RETENTION_DAYS, key: str = "obs_date") -> list[str | None]:
    """Take the expired partitions out of a stored table; returns their values.

    Runs only when somebody calls it. Readers no longer meet the rows; the folders stay until
    an operator removes what :meth:`~headway.sources.store.Store.unread` lists.
    """
    values = [(v, None) for v in store.partitions(table)]
    if not values:
        return []
    expired = retention(store.spark.createDataFrame(values, f"{key} string, n_rows long"), n, key).where(F.col("state") == "expired")
    gone = [r[0] for r in expired.select(key).collect()]
    if gone:
        change = store.change()
        change.remove(table, gone)
        change.commit()
    return gone
