"""How late every bus is, kept up to date from the stream of reports.

Two stores hold what the stream has learned. *Progress* says when each run was first seen at
and beyond each of its stops; these are minima, so reports may come in any order and more than
once. The *delay table* has a row per vehicle. A micro-batch adds to the progress, and works out
anew only the vehicles it mentions, from the service days of their current trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import config
from headway.functions import local_date
from headway.operators.joins import broadcast_if_small
from headway.plans.service import RUN, calls_made_once, day_start, run_rows, trip_calls
from headway.schemas import BRONZE
from headway.session import fresh_dir, use_utc
from headway.sources.tables import Tables, read_partitions
from headway.streaming.positions import launch, read_stream
from headway.streaming.upsert import BATCH, UpsertTable, write_batch

COLUMNS = ("vehicle_id", "service_date", "trip_id", "last_report_ts", "stop_sequence", "stop_id", "reached_ts", "delay_s")


def delay_table(path: str) -> UpsertTable:
    """Keyed by vehicle; the row of the latest batch is the current one."""
    return UpsertTable(path, ["vehicle_id"], snapshot_every=20)


def progress(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """Per run and stop: when it was first seen standing there (``at``), and first named at all.

    Reports of stops that don't tell how far the vehicle is share a row without a sequence number.
    """
    placed = rows.join(calls_made_once(calls), ["feed_version", "trip_id", "stop_id"], "left")
    return placed.groupBy(*RUN, "stop_sequence").agg(
        F.min(F.when(F.col("standing"), F.col("us"))).alias("at"), F.min("us").alias("named"), F.max("us").alias("last")
    )


def current_runs(runs: DataFrame) -> DataFrame:
    """The run of each vehicle's latest report; on a tie the later service day, then the smaller trip id."""
    order = F.struct(-F.col("last"), -F.unix_date("service_date"), "trip_id")
    return runs.groupBy("vehicle_id").agg(F.min_by(F.struct("service_date", "feed_version", "trip_id", "last"), order).alias("r")).select("vehicle_id", "r.*")


def delays(runs: DataFrame, seen: DataFrame, calls: DataFrame, tz: str = config.TIME_ZONE) -> DataFrame:
    """The furthest timed call that each run has reached, and its delay there."""
    stop = F.when(F.col("stop_sequence").isNotNull(), F.struct("stop_sequence", "at", "named"))
    stops = seen.groupBy(*RUN, "stop_sequence").agg(F.min("at").alias("at"), F.min("named").alias("named"))
    stops = stops.groupBy(*RUN).agg(F.collect_list(stop).alias("seen"))
    timed = broadcast_if_small(calls.where("arr_s is not null"))
    # A call is reached by standing at its stop or naming a later one.
    reached = F.expr("array_min(transform(filter(seen, s -> s.stop_sequence >= stop_sequence), s -> if(s.stop_sequence = stop_sequence, s.at, s.named)))")
    calls_of_runs = runs.join(stops, list(RUN)).join(timed, ["feed_version", "trip_id"], "left").withColumn("us", reached)
    call = F.when(F.col("us").isNotNull(), F.struct("stop_sequence", "stop_id", "us", "arr_s"))
    far = calls_of_runs.groupBy(*RUN, "last").agg(F.max(call).alias("c"))
    reached_ts = F.timestamp_micros("c.us")
    return far.select(
        *RUN, "last", F.timestamp_micros("last").alias("last_report_ts"), "c.stop_sequence", "c.stop_id", reached_ts.alias("reached_ts"),
        (F.unix_seconds(reached_ts) - day_start(F.col("service_date"), tz) - F.col("c.arr_s")).cast("long").alias("delay_s"),
    )


def update_delays(
    reports: DataFrame, batch_id: int, stop_times: DataFrame, feed_info: DataFrame, progress_dir: str, table: UpsertTable,
    tz: str = config.TIME_ZONE,
) -> None:
    """Take in one micro-batch; doing so again changes nothing."""
    spark, calls = reports.sparkSession, trip_calls(stop_times)
    sane = reports.where(local_date("dt_colc", tz) <= F.col("obs_date"))
    new = progress(run_rows(sane, stop_times, feed_info, tz), calls).persist()
    try:
        write_batch(new, progress_dir, batch_id, "service_date")
        runs = new.select(*RUN, "last")
        known = table.read(spark, before=batch_id)
        if known is not None:
            runs = runs.unionByName(known.join(new.select("vehicle_id").distinct(), "vehicle_id", "left_semi").select(*RUN, "last"))
        runs = current_runs(runs).persist()
        days = [r.service_date for r in runs.select("service_date").distinct().collect()]
        stored = read_partitions(spark, progress_dir, "service_date", days)
        if stored is not None:
            seen = stored.where(F.col(BATCH) <= batch_id).join(runs, list(RUN), "left_semi")
            table.merge(delays(runs, seen, calls, tz), batch_id)
        runs.unpersist()
    finally:
        new.unpersist()


def run_bus_delays(
    spark: SparkSession, reports_path: str, stop_times: DataFrame, feed_info: DataFrame, progress_dir: str, table_dir: str,
    checkpoint: str, max_files_per_trigger: int | None = None, processing_time: str | None = None,
):
    """Keep the delay table up to date with every report that arrives."""
    table = delay_table(table_dir)
    writer = (
        read_stream(spark, reports_path, BRONZE, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: update_delays(df, batch_id, stop_times, feed_info, progress_dir, table))
        .option("checkpointLocation", checkpoint)
    )
    return launch(writer, processing_time)


def stream_bus_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's current trip, the furthest stop it has reached and its delay there."""
    use_utc(spark)
    t, root = Tables(spark, tables_dir), fresh_dir(spark, "bus-delays")
    run_bus_delays(spark, t.path("run_reports"), t.stop_times, t.feed_info, f"{root}/progress", f"{root}/table", f"{root}/checkpoint")
    found = delay_table(f"{root}/table").read(spark)
    return found.select(*COLUMNS)
