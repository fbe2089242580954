"""Collection health from the operations log: volume series, outages, markers, totals.

Log days are calendar dates of the host's local wall clock (``TIMESTAMP_NTZ``). All
reports start by removing identical log rows. Windows over log rows are partitioned by
day; one collector writes at most a few thousand rows a day, so a day fits one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway import config
from headway.functions import decimal_hour, extract_row_count, is_poll_row
from headway.session import use_utc
from headway.sources.tables import Tables


def log_rows(logs: DataFrame) -> DataFrame:
    """Distinct log rows with ``log_date``, ``is_poll`` and the poll's row count."""
    d = logs.distinct()
    return d.withColumns(
        {
            "log_date": F.to_date("time_stamp"),
            "is_poll": is_poll_row(),
            "n_new": F.coalesce(extract_row_count("info"), F.lit(0)),
        }
    )


def on_log_days(logs: DataFrame, days) -> DataFrame:
    """Log rows whose wall-clock date is one of ``days``.

    The half-open range from the first day to the day after the last is a comparison on
    the stored column, so the Parquet scan skips row groups outside it.
    """
    import datetime as dt

    days = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days})
    if not days:
        return logs.where(F.lit(False))
    lo = F.lit(days[0]).cast("timestamp_ntz")
    hi = F.lit(days[-1] + dt.timedelta(days=1)).cast("timestamp_ntz")
    near = logs.where((F.col("time_stamp") >= lo) & (F.col("time_stamp") < hi))
    return near.where(F.to_date("time_stamp").isin(days))


def _logs(spark: SparkSession, tables_dir: str, days=None) -> DataFrame:
    use_utc(spark)
    logs = Tables(spark, tables_dir).ops_logs
    return logs if days is None else on_log_days(logs, days)


def volume_series(logs: DataFrame, width: str = config.BUCKET) -> DataFrame:
    """Rows collected per bucket between each day's first and last poll, gaps filled.

    ``rolling_avg`` is the mean over 3 buckets before to 2 after, NULL unless all six
    exist in that day. Bucket fill uses ``sequence`` per day, so no cross join is needed.
    """
    polls = log_rows(logs).where("is_poll")
    sums = polls.groupBy("log_date", F.window("time_stamp", width).start.alias("bucket_start")).agg(
        F.sum("n_new").alias("new_rows")
    )
    span = sums.groupBy("log_date").agg(F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi"))
    step = F.expr(f"INTERVAL {width}")
    grid = span.select("log_date", F.explode(F.sequence("lo", "hi", step)).alias("bucket_start"))
    filled = grid.join(sums, ["log_date", "bucket_start"], "left").withColumn(
        "new_rows", F.coalesce("new_rows", F.lit(0)).cast("long")
    )
    w = Window.partitionBy("log_date").orderBy("bucket_start").rowsBetween(-config.ROLLING_BEFORE, config.ROLLING_AFTER)
    size = config.ROLLING_BEFORE + config.ROLLING_AFTER + 1
    return filled.select(
        "log_date", "bucket_start", "new_rows",
        F.when(F.count("*").over(w) == size, F.avg("new_rows").over(w)).alias("rolling_avg"),
        decimal_hour("bucket_start").alias("decimal_hour"),
    )


def collection_volume_series(spark: SparkSession, tables_dir: str, days=None) -> DataFrame:
    return volume_series(_logs(spark, tables_dir, days))


def outages(logs: DataFrame) -> DataFrame:
    """Runs of consecutive collector warnings (level exactly 2) per log day.

    Rows of a day are ordered by time, reporter, level and text (NULLs first); a row of
    any other kind ends a run. ``prev_ts`` is the row just before the run (NULL when the
    run starts the day); ``start_ts`` / ``end_ts`` are its first and last warning.
    """
    rows = log_rows(logs).withColumn(
        "is_out", F.coalesce((F.col("reporter") == config.COLLECTOR) & (F.col("warning_level") == 2), F.lit(False))
    )
    w = Window.partitionBy("log_date").orderBy(
        F.col("time_stamp").asc_nulls_first(), F.col("reporter").asc_nulls_first(),
        F.col("warning_level").asc_nulls_first(), F.col("info").asc_nulls_first(),
    )
    prev_out = F.coalesce(F.lag("is_out").over(w), F.lit(False))
    rows = rows.withColumns({"_start": F.col("is_out") & ~prev_out, "_prev_ts": F.lag("time_stamp").over(w)})
    rows = rows.withColumn(
        "_run", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = rows.where("is_out").groupBy("log_date", "_run").agg(
        F.min("time_stamp").alias("start_ts"),
        F.max("time_stamp").alias("end_ts"),
        F.max(F.when(F.col("_start"), F.col("_prev_ts"))).alias("prev_ts"),
        F.count("*").alias("n_rows"),
    )
    return runs.select("log_date", "start_ts", "end_ts", "prev_ts", "n_rows")


def collection_outages(spark: SparkSession, tables_dir: str, days=None) -> DataFrame:
    return outages(_logs(spark, tables_dir, days))


def event_markers(logs: DataFrame) -> DataFrame:
    """Informational non-poll messages with their decimal hour."""
    rows = log_rows(logs).where(~F.col("is_poll") & (F.col("warning_level") < 2))
    return rows.select(
        "log_date", "time_stamp", "reporter", "warning_level", "info", decimal_hour("time_stamp").alias("decimal_hour")
    )


def collection_event_markers(spark: SparkSession, tables_dir: str, days=None) -> DataFrame:
    return event_markers(_logs(spark, tables_dir, days))


def log_totals(logs: DataFrame) -> DataFrame:
    """Per log day: rows collected, warning rows and event rows."""
    rows = log_rows(logs)
    return rows.groupBy("log_date").agg(
        F.sum(F.when(F.col("is_poll"), F.col("n_new")).otherwise(0)).cast("long").alias("total_rows"),
        F.count_if(~F.col("is_poll") & (F.col("warning_level") >= 2)).alias("warnings"),
        F.count_if(~F.col("is_poll") & (F.col("warning_level") < 2)).alias("n_events"),
    )


def collection_log_totals(spark: SparkSession, tables_dir: str, days=None) -> DataFrame:
    return log_totals(_logs(spark, tables_dir, days))


def daily_summary(funnel: DataFrame, totals: DataFrame, spans: DataFrame) -> DataFrame:
    """Silver funnel, collection totals and outage count per day (full outer on date)."""
    n_out = spans.groupBy("log_date").agg(F.count("*").alias("_n_out"))
    logs = totals.join(n_out, "log_date", "left").select(
        F.col("log_date").alias("day"),
        F.col("total_rows").alias("collected_rows"),
        "warnings",
        F.coalesce("_n_out", F.lit(0)).alias("n_outages"),
    )
    f = funnel.select(F.col("obs_date").alias("day"), "raw_rows", "bad_rows", "final_rows")
    out = f.join(logs, "day", "full_outer")
    return out.select("day", "raw_rows", "bad_rows", "final_rows", "collected_rows", "warnings", "n_outages")


def daily_report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from headway.plans.schedule import route_key
    from headway.plans.silver import quality_funnel

    use_utc(spark)
    t = Tables(spark, tables_dir)
    funnel = quality_funnel(t.position_reports, route_key(t.trips, t.stop_times, t.stops))
    return daily_summary(funnel, log_totals(t.ops_logs), outages(t.ops_logs))
