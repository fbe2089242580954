"""Scheduled service: route key, stop-to-stop legs, trip speeds, headways and spans.

All windows over stop calls are partitioned by ``(feed_version, trip_id)`` (or by a stop
group), so they spread over the cluster; stops are joined as a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway import config
from headway.functions import (
    gtfs_time_seconds,
    haversine_km,
    normalize_id,
    round_half_even,
    strip_leading_zeros,
)
from headway.operators.joins import broadcast_if_small
from headway.operators.versions import at_version, max_version, newest_of, newest_versions
from headway.session import use_utc
from headway.sources.tables import Tables

# ---------------------------------------------------------------------------------------
# Route key


def route_key(trips: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Every trip's stop calls at the newest version, with stop name and coordinates.

    Each table is taken at its own newest version; the output is labelled with the
    largest of the three. Trips left-join calls on ``trip_id`` as stored (a trip with no
    calls keeps one row), calls left-join stops on the normalised stop id.
    """
    newest = newest_versions(trips=trips, stops=stops, stop_times=stop_times)
    v = F.lit(newest_of(newest.values())).cast("string")
    t = at_version(trips, F.lit(newest["trips"])).select("route_id", "service_id", "trip_id", "trip_headsign", "direction_id")
    calls = at_version(stop_times, F.lit(newest["stop_times"])).select(
        "trip_id", "stop_sequence", normalize_id("stop_id").alias("stop_id")
    )
    s = at_version(stops, F.lit(newest["stops"])).select(
        normalize_id("stop_id").alias("stop_id"), "stop_name", "stop_lat", "stop_lon"
    ).where(F.col("stop_id").isNotNull())
    key = t.join(calls, "trip_id", "left").join(broadcast_if_small(s), "stop_id", "left")
    return key.select(
        "route_id", "service_id", "trip_id", "trip_headsign", "direction_id", "stop_sequence",
        "stop_id", "stop_name", "stop_lat", "stop_lon", v.alias("feed_version"),
    )


def route_key_at_versions(trips: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """The route key built at every version, all tables taken at the same version."""
    t = trips.select("route_id", "service_id", "trip_id", "trip_headsign", "direction_id", "feed_version")
    calls = stop_times.select("trip_id", "stop_sequence", normalize_id("stop_id").alias("stop_id"), "feed_version")
    s = stops.select(
        normalize_id("stop_id").alias("stop_id"), "stop_name", "stop_lat", "stop_lon", "feed_version"
    ).where(F.col("stop_id").isNotNull())
    key = t.join(calls, ["feed_version", "trip_id"], "left").join(
        broadcast_if_small(s), ["feed_version", "stop_id"], "left"
    )
    return key.select(
        "route_id", "service_id", "trip_id", "trip_headsign", "direction_id", "stop_sequence",
        "stop_id", "stop_name", "stop_lat", "stop_lon", "feed_version",
    )


def build_route_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route key of the newest timetable version."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return route_key(t.trips, t.stop_times, t.stops)


# ---------------------------------------------------------------------------------------
# Legs and trip totals


def stop_legs(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """One row per call: the leg to the next call of the same trip and version.

    Calls join stops of the same version on stop ids with all leading zeros removed.
    ``leg_km`` is 0 at the last call or when a stop or coordinate is unknown. ``idle_time``
    is departure - arrival; ``trvl_time`` is next arrival - departure, where the last call
    uses its own arrival. Empty times give NULL seconds.
    """
    calls = stop_times.select(
        "feed_version", "trip_id", "stop_sequence",
        strip_leading_zeros("stop_id").alias("stop_id"),
        gtfs_time_seconds("arrival_time").alias("arr_s"),
        gtfs_time_seconds("departure_time").alias("dep_s"),
    )
    # One stop per id without zeros: the one so written if there is one, else the smallest.
    bare = strip_leading_zeros("stop_id")
    choice = F.min(F.struct((F.col("stop_id") != bare).alias("padded"), "stop_id", "stop_lat", "stop_lon"))
    s = stops.groupBy("feed_version", bare.alias("bare")).agg(choice.alias("s"))
    s = s.select("feed_version", F.col("bare").alias("stop_id"), "s.stop_lat", "s.stop_lon")
    located = calls.join(broadcast_if_small(s), ["feed_version", "stop_id"], "left")
    # Calls sharing a sequence number are ordered
    # by stop, times and coordinates, so the order is fixed.
    w = Window.partitionBy("feed_version", "trip_id").orderBy(
        "stop_sequence", "stop_id", "arr_s", "dep_s", "stop_lat", "stop_lon"
    )
    nxt = {
        "nxt_stop_id": F.lead("stop_id").over(w),
        "nxt_lat": F.lead("stop_lat").over(w),
        "nxt_lon": F.lead("stop_lon").over(w),
        "nxt_arr_s": F.lead("arr_s").over(w),
        "is_last": F.lead("stop_sequence").over(w).isNull(),
    }
    legs = located.withColumns(nxt)
    km = F.coalesce(haversine_km("stop_lat", "stop_lon", "nxt_lat", "nxt_lon"), F.lit(0.0))
    return legs.select(
        "trip_id", "stop_sequence", "stop_id", "nxt_stop_id",
        F.when(F.col("is_last"), F.lit(0.0)).otherwise(km).alias("leg_km"),
        (F.col("dep_s") - F.col("arr_s")).alias("idle_time"),
        F.when(F.col("is_last"), F.col("arr_s") - F.col("dep_s"))
        .otherwise(F.col("nxt_arr_s") - F.col("dep_s"))
        .alias("trvl_time"),
        "feed_version",
        (F.col("arr_s").isNull() | F.col("dep_s").isNull()).alias("untimed"),
    )


def _null_if_untimed(c: Column) -> Column:
    return F.when(F.max(F.col("untimed").cast("int")) == 0, c)


def trip_totals(legs: DataFrame) -> DataFrame:
    """Per (trip, version): distance, dwell, travel and trip time; unrounded distance kept.

    A trip with any empty time gets NULL times and speeds (its distance stays known).
    Speeds divide the unrounded distance by hours and are NULL at zero seconds.
    """
    agg = legs.groupBy("trip_id", "feed_version").agg(
        F.sum("leg_km").alias("dist_km"),
        _null_if_untimed(F.sum("idle_time")).alias("tot_idle_time"),
        _null_if_untimed(F.sum("trvl_time")).alias("tot_trvl_time"),
    )
    trip_time = F.col("tot_idle_time") + F.col("tot_trvl_time")
    return agg.select(
        "trip_id", "feed_version", "dist_km",
        round_half_even("dist_km", config.SPEED_DECIMALS).alias("tot_dist"),
        F.col("tot_idle_time").cast("long").alias("tot_idle_time"),
        F.col("tot_trvl_time").cast("long").alias("tot_trvl_time"),
        trip_time.cast("long").alias("tot_trip_time"),
        round_half_even(F.try_divide(F.col("dist_km"), trip_time / 3600.0), config.SPEED_DECIMALS).alias(
            "avg_trip_speed"
        ),
        round_half_even(F.try_divide(F.col("dist_km"), F.col("tot_trvl_time") / 3600.0), config.SPEED_DECIMALS).alias(
            "avg_trvl_speed"
        ),
    )


def speeds(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Distance, times and average speeds of each trip, per version."""
    return trip_totals(stop_legs(stop_times, stops)).drop("dist_km")


def current_legs(stop_times: DataFrame, stops: DataFrame, feed_info: DataFrame) -> DataFrame:
    """Legs of the version that ``feed_info`` marks as newest."""
    v = max_version(feed_info)
    return stop_legs(at_version(stop_times, v), at_version(stops, v))


def trip_speeds(stop_times: DataFrame, stops: DataFrame, feed_info: DataFrame) -> DataFrame:
    totals = trip_totals(current_legs(stop_times, stops, feed_info))
    return totals.select(
        "trip_id", "feed_version", "tot_dist", "tot_idle_time", "tot_trvl_time", "tot_trip_time",
        "avg_trip_speed", "avg_trvl_speed",
    )


def scheduled_trip_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scheduled trip of the current version: distance, times and average speeds."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return trip_speeds(t.stop_times, t.stops, t.feed_info)


def trip_stop_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scheduled leg of the current version."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return current_legs(t.stop_times, t.stops, t.feed_info).drop("untimed")


def speed_outliers(speeds: DataFrame, max_speed_kmph: float = 80.0) -> DataFrame:
    """One row per trip and reason: too fast, no distance with travel time, unknown times."""
    reasons = F.array_compact(
        F.array(
            F.when(F.col("avg_trvl_speed") > max_speed_kmph, F.lit("too_fast")),
            F.when((F.col("tot_dist") == 0) & (F.col("tot_trvl_time") > 0), F.lit("no_distance")),
            F.when(F.col("tot_trip_time").isNull(), F.lit("unknown_time")),
        )
    )
    return speeds.select(
        "trip_id", "feed_version", F.explode(reasons).alias("reason"), "tot_dist", "tot_trvl_time", "avg_trvl_speed"
    )


def trip_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled trips of the current version with implausible figures."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return speed_outliers(trip_speeds(t.stop_times, t.stops, t.feed_info))


def route_lengths(trips: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Mean trip length and time per route and direction, at every version."""
    totals = trip_totals(stop_legs(stop_times, stops))
    t = trips.select("feed_version", "trip_id", "route_id", "direction_id")
    joined = totals.join(t, ["feed_version", "trip_id"], "inner")
    return joined.groupBy("feed_version", "route_id", "direction_id").agg(
        F.count("*").alias("n_trips"),
        F.avg("dist_km").alias("avg_dist_km"),
        F.avg("tot_trip_time").alias("avg_trip_time_s"),
    )


def route_length_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return route_lengths(t.trips, t.stop_times, t.stops)


# ---------------------------------------------------------------------------------------
# Headways and service spans


def headways(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Scheduled gaps between consecutive departures at a stop, per departure hour.

    Groups are (route, direction, service, normalised stop) of the newest ``stop_times``
    version; each departure's headway is the gap to the next departure in its group.
    """
    v = max_version(stop_times)
    calls = at_version(stop_times, v).select(
        "trip_id", normalize_id("stop_id").alias("stop_id"), gtfs_time_seconds("departure_time").alias("dep_s")
    ).where(F.col("dep_s").isNotNull())
    t = at_version(trips, v).select("trip_id", "route_id", "direction_id", "service_id")
    deps = calls.join(t, "trip_id", "inner")
    group = ["route_id", "direction_id", "service_id", "stop_id"]
    w = Window.partitionBy(*group).orderBy("dep_s")
    deps = deps.withColumn("headway_s", F.lead("dep_s").over(w) - F.col("dep_s")).withColumn(
        "dep_hour", F.floor(F.col("dep_s") / 3600).cast("int")
    )
    return deps.groupBy(*group, "dep_hour").agg(
        F.count("*").alias("n_departures"),
        F.avg("headway_s").alias("avg_headway_s"),
        F.min("headway_s").alias("min_headway_s"),
        F.max("headway_s").alias("max_headway_s"),
    )


def scheduled_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return headways(t.trips, t.stop_times)


def service_spans(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Per version, route and service: trips, first departure and last arrival (seconds)."""
    dep, arr = gtfs_time_seconds("departure_time"), gtfs_time_seconds("arrival_time")
    # Among several calls at the lowest (highest) sequence, a known time is preferred,
    # then the earliest departure (latest arrival).
    per_trip = stop_times.groupBy("feed_version", "trip_id").agg(
        F.min_by(dep, F.struct(F.col("stop_sequence"), dep.isNull(), dep)).alias("start_s"),
        F.max_by(arr, F.struct(F.col("stop_sequence"), arr.isNotNull(), arr)).alias("end_s"),
    )
    t = trips.select("feed_version", "trip_id", "route_id", "service_id")
    joined = t.join(per_trip, ["feed_version", "trip_id"], "inner")
    return joined.groupBy("feed_version", "route_id", "service_id").agg(
        F.count_distinct("trip_id").alias("n_trips"),
        F.min("start_s").alias("first_departure_s"),
        F.max("end_s").alias("last_arrival_s"),
    )


def service_span_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return service_spans(t.trips, t.stop_times)
