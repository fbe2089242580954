"""Observed service: what the vehicles actually did, from bronze and silver rows.

Three input sets are used, as each report defines it:

* clean reports: bronze with identical rows removed, then validated;
* valid reports: bronze rows passing validation, repeats kept;
* matched silver rows: silver rows that found their stop in the route key.

Per-vehicle sequences (gaps, sessions, dwells) never put a vehicle's whole history in
one task: windows are partitioned by vehicle and day (or hour bucket), and runs that
cross a bucket edge are stitched by the two-pass operators of
:mod:`headway.operators.runs`. Pairwise reports (bunching) join on time buckets, so
only events within the pairing distance meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway import config
from headway.functions import local_noon_epoch, normalize_id, strip_ws
from headway.functions import calendar_features
from headway.operators.joins import broadcast_if_small
from headway.operators.runs import sessions, state_runs
from headway.operators.validation import clean_reports, valid_reports
from headway.plans.schedule import route_key
from headway.plans.silver import silver_from
from headway.session import use_utc
from headway.sources.tables import Tables

STOPPED = tuple(s.upper() for s in config.STOPPED_STATUSES)


def _ids(df: DataFrame) -> DataFrame:
    """Add the normalised trip id, normalised stop id and trimmed route id."""
    return df.withColumns(
        {
            "trip_n": normalize_id("trip_trip_id"),
            "stop_n": normalize_id("stop_id"),
            "route_t": strip_ws("trip_route_id"),
        }
    )


def is_stopped(status: str = "current_status"):
    return F.coalesce(F.upper(strip_ws(status)).isin(*STOPPED), F.lit(False))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return _ids(clean_reports(Tables(spark, tables_dir).position_reports))


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return _ids(valid_reports(Tables(spark, tables_dir).position_reports))


# ---------------------------------------------------------------------------------------
# Daily service per route and vehicle


def route_daily(reports: DataFrame) -> DataFrame:
    """Per day and trimmed route: reports, distinct vehicles and trips, mean and max speed."""
    g = reports.groupBy(F.col("day").alias("obs_date"), F.col("route_t").alias("route_id"))
    return g.agg(
        F.count("*").alias("n_reports"),
        F.count_distinct("vehicle_id").alias("n_vehicles"),
        F.count_distinct("trip_n").alias("n_trips"),
        F.avg("position_speed").alias("avg_speed"),
        F.max("position_speed").alias("max_speed"),
    )


def route_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily observed service per route from clean reports."""
    return route_daily(clean(spark, tables_dir))


def vehicle_daily(reports: DataFrame) -> DataFrame:
    """Per day and vehicle: first and last report, counts of reports, trips and routes."""
    g = reports.where(F.col("vehicle_id").isNotNull()).groupBy(F.col("day").alias("obs_date"), "vehicle_id")
    out = g.agg(
        F.min("dt_colc").alias("first_ts"),
        F.max("dt_colc").alias("last_ts"),
        F.count("*").alias("n_reports"),
        F.count_distinct("trip_n").alias("n_trips"),
        F.count_distinct("route_t").alias("n_routes"),
    )
    span = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 60e6
    return out.withColumn("span_minutes", span.cast("double"))


def vehicle_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_daily(clean(spark, tables_dir))


def speed_profile(reports: DataFrame, tz: str = config.TIME_ZONE) -> DataFrame:
    """Mean speed per route, local hour and weekend flag; moving mean over speed > 0."""
    cal = calendar_features("dt_colc", tz)
    df = reports.where(F.col("route_t").isNotNull()).select(
        F.col("route_t").alias("route_id"), cal["hour_of_day"].alias("hour_of_day"),
        cal["is_weekend"].alias("is_weekend"), "position_speed",
    )
    return df.groupBy("route_id", "hour_of_day", "is_weekend").agg(
        F.count("*").alias("n_reports"),
        F.avg("position_speed").alias("avg_speed"),
        F.avg(F.when(F.col("position_speed") > 0, F.col("position_speed"))).alias("moving_avg_speed"),
    )


def hourly_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speed_profile(clean(spark, tables_dir))


def trip_assignments(reports: DataFrame) -> DataFrame:
    """Per day, vehicle and trip: first and last sighting, reports and smallest route."""
    df = reports.where(F.col("vehicle_id").isNotNull() & F.col("trip_n").isNotNull())
    return df.groupBy(F.col("day").alias("obs_date"), "vehicle_id", F.col("trip_n").alias("trip_id")).agg(
        F.min("route_t").alias("route_id"),
        F.min("dt_colc").alias("first_ts"),
        F.max("dt_colc").alias("last_ts"),
        F.count("*").alias("n_reports"),
    )


def vehicle_trip_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which trips each vehicle served each day, from valid reports (repeats kept)."""
    return trip_assignments(valid(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Approximate aggregates


def approx_vehicles(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per day and route; counts exact.

    The sketch is merged map-side, so the shuffle carries one small sketch per group
    and partition instead of the distinct vehicle ids.
    """
    return reports.groupBy(F.col("day").alias("obs_date"), F.col("route_t").alias("route_id")).agg(
        F.count("*").alias("n_reports"),
        F.approx_count_distinct("vehicle_id", rsd).alias("n_vehicles"),
    )


def approx_distinct_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_vehicles(valid(spark, tables_dir))


def approx_quantiles(reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of speed per route (rank error 1/accuracy)."""
    df = reports.where(F.col("route_t").isNotNull())
    q = F.percentile_approx("position_speed", [0.5, 0.9], accuracy)
    out = df.groupBy(F.col("route_t").alias("route_id")).agg(F.count("*").alias("n_reports"), q.alias("_q"))
    return out.select("route_id", "n_reports", F.col("_q")[0].alias("p50_speed"), F.col("_q")[1].alias("p90_speed"))


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_quantiles(valid(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Per-vehicle sequences


def gaps(reports: DataFrame, min_gap_s: int = 300) -> DataFrame:
    """Silences over ``min_gap_s`` between consecutive distinct report times of a vehicle-day."""
    times = reports.where(F.col("vehicle_id").isNotNull()).select(
        F.col("day").alias("obs_date"), "vehicle_id", "dt_colc"
    ).distinct()
    w = Window.partitionBy("obs_date", "vehicle_id").orderBy("dt_colc")
    df = times.withColumn("gap_end", F.lead("dt_colc").over(w))
    gap_s = F.unix_seconds("gap_end") - F.unix_seconds("dt_colc")
    df = df.withColumn("gap_s", gap_s).where(F.col("gap_s") > min_gap_s)
    return df.select("obs_date", "vehicle_id", F.col("dt_colc").alias("gap_start"), "gap_end", "gap_s")


def vehicle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps(clean(spark, tables_dir))


SESSION_GAP_S = 600
SESSION_BUCKET_S = 3600


def session_input(reports: DataFrame) -> DataFrame:
    """Clean reports with a vehicle, as (vehicle_id, epoch microseconds, normalised trip)."""
    return reports.where(F.col("vehicle_id").isNotNull()).select(
        "vehicle_id", F.unix_micros("dt_colc").alias("_us"), "trip_n"
    )


def session_columns(s: DataFrame) -> DataFrame:
    """Sessions from :func:`headway.operators.runs.sessions` in output columns."""
    return s.select(
        "vehicle_id",
        F.timestamp_micros("first_ts").alias("session_start"),
        F.timestamp_micros("last_ts").alias("session_end"),
        F.col("n_rows").cast("long").alias("n_reports"),
        F.size("tags").cast("long").alias("n_trips"),
    )


def activity_sessions(reports: DataFrame, gap_s: int = SESSION_GAP_S, bucket_s: int = SESSION_BUCKET_S) -> DataFrame:
    """Sessions of each vehicle split by silences over ``gap_s``, across midnight."""
    s = sessions(session_input(reports), "vehicle_id", "_us", gap_s * 1_000_000, tags="trip_n", bucket_s=bucket_s * 1_000_000)
    return session_columns(s)


def vehicle_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_sessions(clean(spark, tables_dir))


def stop_events(reports: DataFrame) -> DataFrame:
    """Earliest stopped report per day, vehicle, trip, route and stop."""
    df = reports.where(
        is_stopped() & F.col("vehicle_id").isNotNull() & F.col("route_t").isNotNull() & F.col("stop_n").isNotNull()
    )
    return df.groupBy("day", "vehicle_id", "trip_n", "route_t", "stop_n").agg(F.min("dt_colc").alias("ts"))


def bunching(reports: DataFrame, max_gap_s: int = 60) -> DataFrame:
    """Pairs of stop events of different vehicles at one route and stop within ``max_gap_s``.

    Events are put in buckets of ``max_gap_s``; each event probes its own and the two
    neighbouring buckets of the other side, so the join is an equi-join on
    (day, route, stop, bucket) and only events that can pair are compared.
    """
    ev = stop_events(reports).withColumn("_s", F.unix_seconds("ts"))
    ev = ev.withColumn("_bucket", F.floor(F.col("_s") / max_gap_s))
    a = ev.select(
        "day", "route_t", "stop_n", F.col("vehicle_id").alias("vehicle_a"), F.col("ts").alias("ts_a"),
        F.col("_s").alias("_sa"), F.explode(F.array(F.col("_bucket") - 1, F.col("_bucket"), F.col("_bucket") + 1)).alias("_bucket"),
    )
    b = ev.select(
        "day", "route_t", "stop_n", F.col("vehicle_id").alias("vehicle_b"), F.col("ts").alias("ts_b"),
        F.col("_s").alias("_sb"), "_bucket",
    )
    j = a.join(b, ["day", "route_t", "stop_n", "_bucket"], "inner").where(
        (F.col("vehicle_a") < F.col("vehicle_b")) & (F.abs(F.col("_sa") - F.col("_sb")) <= max_gap_s)
    )
    return j.select(
        F.col("day").alias("obs_date"), F.col("route_t").alias("route_id"), F.col("stop_n").alias("stop_id"),
        "vehicle_a", "vehicle_b", "ts_a", "ts_b", F.abs(F.col("_sa") - F.col("_sb")).cast("long").alias("gap_s"),
    )


def bus_bunching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bunching(clean(spark, tables_dir))


DWELL_GAP_S = 300

# Tie-break order of a vehicle's reports at the same timestamp.
_ORDER = (
    "u_id", "id", "trip_trip_id", "trip_schedule_relationship", "trip_route_id", "position_latitude",
    "position_longitude", "position_bearing", "position_speed", "current_status", "stop_id", "vehicle_label",
    "obs_date",
)


def dwells(reports: DataFrame, gap_s: int = DWELL_GAP_S, bucket_s: int = SESSION_BUCKET_S) -> DataFrame:
    """Runs of consecutive stopped reports at one stop, per vehicle.

    One row per dwell: the trimmed route of its first report, stop id, ``start_ts`` (the
    first report's ``dt_colc``) and ``dwell_s``. Runs are found per vehicle and hour,
    then stitched across hours, so a vehicle id shared by many rows is still spread over
    many tasks.
    """
    df = reports.where(F.col("vehicle_id").isNotNull() & F.col("stop_id").isNotNull())
    df = df.withColumn("_state", F.when(is_stopped(), F.col("stop_n")))
    runs = state_runs(
        df, "vehicle_id", "timestamp", "_state", gap_s, list(_ORDER), ["route_t", "dt_colc"], bucket_s=bucket_s
    )
    runs = runs.where(F.col("_state").isNotNull())
    return runs.select(
        F.col("route_t").alias("route_id"), F.col("_state").alias("stop_id"), F.col("dt_colc").alias("start_ts"),
        (F.col("last_ts") - F.col("first_ts")).alias("dwell_s"),
    )


def dwell_stats(reports: DataFrame, gap_s: int = DWELL_GAP_S) -> DataFrame:
    return dwells(reports, gap_s).groupBy("route_id", "stop_id").agg(
        F.count("*").alias("n_dwells"),
        F.avg("dwell_s").alias("avg_dwell_s"),
        F.max("dwell_s").cast("long").alias("max_dwell_s"),
    )


def dwell_by_hour(reports: DataFrame, gap_s: int = DWELL_GAP_S, tz: str = config.TIME_ZONE) -> DataFrame:
    """Dwells per stop and local hour of the dwell's start: count, mean, longest, total."""
    d = dwells(reports, gap_s)
    hour = calendar_features("start_ts", tz)["hour_of_day"]
    return d.groupBy("stop_id", hour.alias("hour_of_day")).agg(
        F.count("*").alias("n_dwells"),
        F.avg("dwell_s").alias("avg_dwell_s"),
        F.max("dwell_s").cast("long").alias("max_dwell_s"),
        F.sum("dwell_s").cast("long").alias("total_dwell_s"),
    )


def observed_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dwell_stats(clean(spark, tables_dir))


def stop_dwell_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when buses wait longest: dwell seconds per stop and local hour."""
    return dwell_by_hour(clean(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Silver-based reports


def _silver_and_key(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, Tables]:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    key = route_key(t.trips, t.stop_times, t.stops)
    return silver_from(t.position_reports, key), key, t


def matched(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("stop_sequence").isNotNull())


def stop_visits(silver: DataFrame) -> DataFrame:
    """Per day and stop: matched silver rows and distinct (vehicle, trip) visits.

    Visits are counted with a two-level aggregate, so NULL ids count as a value and
    partial aggregation runs map-side.
    """
    per_visit = matched(silver).groupBy("obs_date", "stop_id", "vehicle_id", "trip_trip_id").agg(
        F.count("*").alias("_n"), F.min("stop_name").alias("_name")
    )
    return per_visit.groupBy("obs_date", "stop_id").agg(
        F.min("_name").alias("stop_name"), F.sum("_n").cast("long").alias("n_rows"), F.count("*").alias("n_visits")
    )


def stop_daily_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, _, _ = _silver_and_key(spark, tables_dir)
    return stop_visits(silver)


def busiest_stops(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stops with most distinct (day, vehicle, trip) visits; ties by stop id."""
    per_visit = matched(silver).groupBy("stop_id", "obs_date", "vehicle_id", "trip_trip_id").agg(
        F.min("stop_name").alias("_name")
    )
    per_stop = per_visit.groupBy("stop_id").agg(F.min("_name").alias("stop_name"), F.count("*").alias("n_visits"))
    top = per_stop.orderBy(F.col("n_visits").desc(), F.col("stop_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_visits").desc(), F.col("stop_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "stop_id", "stop_name", "n_visits")


def top_busy_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, _, _ = _silver_and_key(spark, tables_dir)
    return busiest_stops(silver)


def coverage(silver: DataFrame, key: DataFrame) -> DataFrame:
    """Per day and observed trip: stops seen against stops scheduled in the route key."""
    obs = matched(silver).groupBy("obs_date", F.col("trip_trip_id").alias("trip_id")).agg(
        F.count_distinct("vehicle_id").alias("n_vehicles"),
        F.count_distinct("stop_sequence").alias("observed_stops"),
    )
    sched = key.where(F.col("stop_sequence").isNotNull()).groupBy(normalize_id("trip_id").alias("trip_id")).agg(
        F.count("*").alias("scheduled_stops")
    )
    j = obs.join(broadcast_if_small(sched), "trip_id", "left")
    return j.select(
        "obs_date", "trip_id", "n_vehicles", "observed_stops", "scheduled_stops",
        (F.col("observed_stops") / F.col("scheduled_stops")).alias("coverage"),
    )


def trip_observed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, key, _ = _silver_and_key(spark, tables_dir)
    return coverage(silver, key)


def stop_passes(silver: DataFrame) -> DataFrame:
    """First sighting of each vehicle trip at each stop, per day and trimmed route."""
    df = matched(silver).where(F.col("vehicle_id").isNotNull() & F.col("trip_route_id").isNotNull())
    return df.groupBy(
        "obs_date", strip_ws("trip_route_id").alias("route_id"), "stop_id", "vehicle_id", "trip_trip_id"
    ).agg(F.min("batch_timestamp").alias("ts"))


def headway_regularity(silver: DataFrame, tz: str = config.TIME_ZONE) -> DataFrame:
    """Observed seconds between consecutive passes at a stop, per route, stop and local hour.

    A pass is a vehicle trip's first sighting at the stop; each pass after the first of
    its day, route and stop gives one headway, counted in the local hour of the later
    pass. ``cv_headway`` (population standard deviation over mean) is 0 for perfectly
    even service. Windows run per day, route and stop, so a group holds one stop's
    passes of one day.
    """
    p = stop_passes(silver)
    w = Window.partitionBy("obs_date", "route_id", "stop_id").orderBy("ts", "vehicle_id", "trip_trip_id")
    h = p.withColumn("_prev", F.lag("ts").over(w)).where(F.col("_prev").isNotNull())
    h = h.withColumn("headway_s", F.unix_seconds("ts") - F.unix_seconds("_prev"))
    hour = calendar_features("ts", tz)["hour_of_day"]
    g = h.groupBy("route_id", "stop_id", hour.alias("hour_of_day")).agg(
        F.count("*").alias("n_headways"),
        F.avg("headway_s").alias("avg_headway_s"),
        F.min("headway_s").alias("min_headway_s"),
        F.max("headway_s").alias("max_headway_s"),
        F.stddev_pop("headway_s").alias("_sd"),
    )
    return g.select(
        "route_id", "stop_id", "hour_of_day", "n_headways", "avg_headway_s", "min_headway_s", "max_headway_s",
        F.try_divide("_sd", "avg_headway_s").alias("cv_headway"),
    )


def observed_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly vehicles pass each stop: observed headways per route, stop and hour."""
    silver, _, _ = _silver_and_key(spark, tables_dir)
    return headway_regularity(silver)


def first_arrivals(silver: DataFrame) -> DataFrame:
    """First sighting of each vehicle trip at each scheduled stop call, per day."""
    df = matched(silver).where(F.col("vehicle_id").isNotNull())
    first = F.min(F.struct("batch_timestamp", "trip_route_id", "stop_id")).alias("_f")
    g = df.groupBy("obs_date", "vehicle_id", "trip_trip_id", "stop_sequence").agg(first)
    return g.select(
        "obs_date", "vehicle_id", "trip_trip_id", "stop_sequence",
        F.col("_f.batch_timestamp").alias("ts"), F.col("_f.trip_route_id").alias("trip_route_id"),
        F.col("_f.stop_id").alias("stop_id"),
    )


def next_calls(key: DataFrame) -> DataFrame:
    """Per normalised trip and listed stop sequence: the next sequence the route key lists."""
    seqs = key.where(F.col("stop_sequence").isNotNull()).select(
        normalize_id("trip_id").alias("trip_trip_id"), "stop_sequence"
    ).distinct()
    w = Window.partitionBy("trip_trip_id").orderBy("stop_sequence")
    return seqs.withColumn("next_sequence", F.lead("stop_sequence").over(w)).where(F.col("next_sequence").isNotNull())


def segment_times(silver: DataFrame, key: DataFrame) -> DataFrame:
    """Observed seconds between consecutive scheduled calls, per route and stop pair."""
    arr = first_arrivals(silver)
    nxt = broadcast_if_small(next_calls(key))
    a = arr.join(nxt, ["trip_trip_id", "stop_sequence"], "inner")
    b = arr.select(
        "obs_date", "vehicle_id", "trip_trip_id", F.col("stop_sequence").alias("next_sequence"),
        F.col("ts").alias("_ts_b"), F.col("stop_id").alias("to_stop_id"),
    )
    seg = a.join(b, ["obs_date", "vehicle_id", "trip_trip_id", "next_sequence"], "inner")
    seg = seg.withColumn("_s", F.unix_seconds("_ts_b") - F.unix_seconds("ts")).where(F.col("_s") >= 0)
    return seg.groupBy(F.col("trip_route_id").alias("route_id"), F.col("stop_id").alias("from_stop_id"), "to_stop_id").agg(
        F.count("*").alias("n_segments"), F.avg("_s").alias("avg_s"), F.min("_s").alias("min_s"), F.max("_s").alias("max_s"),
    )


def observed_segment_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, key, _ = _silver_and_key(spark, tables_dir)
    return segment_times(silver, key)


def adherence(
    silver: DataFrame, key: DataFrame, stop_times: DataFrame, tz: str = config.TIME_ZONE, with_route: bool = False,
) -> DataFrame:
    """Delay of each first arrival against the scheduled arrival of its call.

    The service day is the observation day or the day before, whichever gives the
    smaller absolute delay (ties keep the observation day), so trips after midnight
    compare with the previous service day's ``25:10:00``. A call that the timetable repeats
    is due at its earliest time. ``with_route`` adds the
    trimmed route id of the arrival's report as ``route_id``.
    """
    from headway.functions import gtfs_time_seconds

    v = key.select(F.max("feed_version")).scalar()
    sched = stop_times.where(F.col("feed_version") == v).select(
        normalize_id("trip_id").alias("trip_trip_id"), "stop_sequence", gtfs_time_seconds("arrival_time").alias("_arr")
    ).where(F.col("_arr").isNotNull()).groupBy("trip_trip_id", "stop_sequence").agg(F.min("_arr").alias("_arr"))
    arr = first_arrivals(silver)
    j = arr.join(broadcast_if_small(sched), ["trip_trip_id", "stop_sequence"], "inner")
    obs_s = F.unix_seconds("ts")
    same = local_noon_epoch(F.col("obs_date"), tz) - 43200 + F.col("_arr")
    prev = local_noon_epoch(F.date_sub("obs_date", 1), tz) - 43200 + F.col("_arr")
    j = j.withColumns({"_d0": obs_s - same, "_d1": obs_s - prev})
    delay = F.when(F.abs("_d1") < F.abs("_d0"), F.col("_d1")).otherwise(F.col("_d0"))
    j = j.withColumn("delay_s", delay.cast("long"))
    return j.select(
        "obs_date", "vehicle_id", F.col("trip_trip_id").alias("trip_id"), "stop_sequence",
        F.col("ts").alias("observed_ts"), F.timestamp_seconds(obs_s - F.col("delay_s")).alias("scheduled_ts"), "delay_s",
        *([strip_ws("trip_route_id").alias("route_id")] if with_route else []),
    )


def schedule_adherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, key, t = _silver_and_key(spark, tables_dir)
    return adherence(silver, key, t.stop_times)


def delay_profile(delays: DataFrame, tz: str = config.TIME_ZONE, accuracy: int = 10000) -> DataFrame:
    """Per route and local hour of arrival: arrivals, mean, median and 90th percentile delay.

    Percentiles come from ``percentile_approx``: each group keeps a sketch of bounded
    size, merged map-side, so a route with a large share of all arrivals never gathers
    its delays in one task. A reported value's rank is within ``n / accuracy`` of the
    exact rank.
    """
    hour = calendar_features("observed_ts", tz)["hour_of_day"]
    g = delays.groupBy("route_id", hour.alias("hour_of_day")).agg(
        F.count("*").alias("n_arrivals"),
        F.avg("delay_s").alias("avg_delay_s"),
        F.percentile_approx("delay_s", [0.5, 0.9], accuracy).alias("_p"),
    )
    return g.select(
        "route_id", "hour_of_day", "n_arrivals", "avg_delay_s",
        F.col("_p")[0].alias("median_delay_s"), F.col("_p")[1].alias("p90_delay_s"),
    )


def route_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when service runs late: delay percentiles per route and local hour."""
    silver, key, t = _silver_and_key(spark, tables_dir)
    return delay_profile(adherence(silver, key, t.stop_times, with_route=True))
