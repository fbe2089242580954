"""The scheduled stop network: connected parts and earliest-arrival reachability.

Both reports work on the newest ``stop_times`` version with normalised stop ids. The
graphs are timetable-sized; every round is still a distributed aggregate and join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.functions import gtfs_time_seconds, normalize_id
from headway.operators.graphs import connected_components, earliest_arrivals
from headway.operators.versions import at_version, max_version
from headway.session import use_utc
from headway.sources.tables import Tables


def network_components(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Component of every stop: consecutive calls of a trip and stop-to-station links."""
    v = max_version(stop_times)
    calls = at_version(stop_times, v).select("trip_id", "stop_sequence", normalize_id("stop_id").alias("stop_id"))
    s = at_version(stops, v).select(
        normalize_id("stop_id").alias("stop_id"), normalize_id("parent_station").alias("parent")
    )
    w = Window.partitionBy("trip_id").orderBy("stop_sequence")
    hops = calls.select(F.col("stop_id").alias("src"), F.lead("stop_id").over(w).alias("dst"))
    parents = s.where(F.col("parent").isNotNull() & (F.col("parent") != "")).select(
        F.col("stop_id").alias("src"), F.col("parent").alias("dst")
    )
    nodes = calls.select(F.col("stop_id").alias("id")).unionByName(s.select(F.col("stop_id").alias("id")))
    cc = connected_components(nodes, hops.unionByName(parents))
    return cc.select(F.col("id").alias("stop_id"), "component_id", "component_size")


def stop_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return network_components(t.stop_times, t.stops)


HORIZON_S = 3600
DEFAULT_START_S = 8 * 3600


def service_calls(trips: DataFrame, stop_times: DataFrame, service_id: str) -> DataFrame:
    """Timed calls of the newest ``stop_times`` version on trips of one service."""
    v = max_version(stop_times)
    t = at_version(trips, v).where(F.col("service_id") == service_id).select("trip_id")
    c = at_version(stop_times, v).select(
        "trip_id", "stop_sequence", normalize_id("stop_id").alias("stop_id"),
        gtfs_time_seconds("arrival_time").alias("arr_s"), gtfs_time_seconds("departure_time").alias("dep_s"),
    ).where(F.col("arr_s").isNotNull() & F.col("dep_s").isNotNull() & F.col("stop_id").isNotNull())
    return c.join(t, "trip_id", "left_semi")


def reachable(
    trips: DataFrame, stop_times: DataFrame, origin: str, start_s: int, service_id: str, horizon_s: int = HORIZON_S
) -> DataFrame:
    """Earliest arrival and fewest boardings at every stop reachable within the horizon."""
    spark = trips.sparkSession
    calls = service_calls(trips, stop_times, service_id).where(F.col("dep_s") >= start_s)
    origins = spark.range(1).select(normalize_id(F.lit(origin)).alias("stop_id"), F.lit(start_s).cast("long").alias("arrival_s"))
    return earliest_arrivals(calls, origins, start_s + horizon_s)


def busiest_origin(trips: DataFrame, stop_times: DataFrame) -> tuple[str, str]:
    """Default parameters from the data: the service with most trips at the newest
    version, and its stop with most timed departures (ties by smallest id)."""
    v = max_version(stop_times)
    svc = (
        at_version(trips, v).groupBy("service_id").agg(F.count("*").alias("n"))
        .orderBy(F.col("n").desc(), F.col("service_id")).first()
    )
    service_id = svc["service_id"]
    calls = service_calls(trips, stop_times, service_id)
    top = calls.groupBy("stop_id").agg(F.count("*").alias("n")).orderBy(F.col("n").desc(), F.col("stop_id")).first()
    return top["stop_id"], service_id


def reachable_stops(spark: SparkSession, tables_dir: str, origin: str | None = None, start_s: int = DEFAULT_START_S,
                    service_id: str | None = None, horizon_s: int = HORIZON_S) -> DataFrame:
    """Stops reachable from ``origin`` at ``start_s`` within ``horizon_s`` on one service.

    Without an origin or service, the busiest stop of the busiest service is used.
    """
    use_utc(spark)
    t = Tables(spark, tables_dir)
    if origin is None or service_id is None:
        o, s = busiest_origin(t.trips, t.stop_times)
        origin, service_id = origin or o, service_id or s
    return reachable(t.trips, t.stop_times, origin, start_s, service_id, horizon_s)
