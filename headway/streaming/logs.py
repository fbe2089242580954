"""Live collection health from the operations log read as a stream.

Per five-minute bucket: rows collected, polls and warnings, with identical log rows
counted once whatever order the log files arrive in. Each micro-batch:

1. drops rows identical to a row of an earlier batch: an anti-join against the stored
   rows of the same log days only (``seen``, partitioned by day and batch);
2. stores its new rows under its own batch partition;
3. writes its per-bucket counts as a delta under its batch id.

The counts are sums, so the table is the sum of the deltas per bucket. Replaying a
batch id rewrites only that batch's partitions; work per batch is bounded by the days
it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import config
from headway.functions import extract_row_count, is_poll_row
from headway.schemas import OPS_LOGS
from headway.streaming.positions import launch, read_stream
from headway.sources.tables import read_stored
from headway.streaming.upsert import store_unseen, write_batch

LOG_COLUMNS = ("time_stamp", "reporter", "warning_level", "info")


def bucket_counts(logs: DataFrame, width: str = config.BUCKET) -> DataFrame:
    """Per bucket of ``time_stamp``: sum of poll counts, polls and non-poll warnings.

    Local wall-clock times are bucketed as UTC instants (the session clock is UTC),
    which keeps the labels' wall-clock digits.
    """
    df = logs.withColumns(
        {"_t": F.col("time_stamp").cast("timestamp"), "_poll": is_poll_row(),
         "_n": F.coalesce(extract_row_count("info"), F.lit(0))}
    )
    g = df.groupBy(F.window("_t", width).alias("w")).agg(
        F.sum(F.when(F.col("_poll"), F.col("_n")).otherwise(0)).cast("long").alias("new_rows"),
        F.count_if(F.col("_poll")).alias("polls"),
        F.count_if(~F.col("_poll") & (F.col("warning_level") >= 2)).alias("warnings"),
    )
    return g.select(F.col("w.start").cast("timestamp_ntz").alias("bucket_start"), "new_rows", "polls", "warnings")


class HealthStore:
    """Stored distinct log rows and per-batch bucket deltas under one folder."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.seen_dir = f"{self.path}/seen"
        self.delta_dir = f"{self.path}/deltas"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of log rows into the store (idempotent per batch id)."""
        row = F.to_json(F.struct(*[F.col(c) for c in LOG_COLUMNS]))
        rows = (
            batch.select(*LOG_COLUMNS)
            .withColumns({"_h": F.sha2(row, 256), "_day": F.to_date("time_stamp")})
            .dropDuplicates(["_day", "time_stamp", "_h"])
        )
        new = store_unseen(rows, self.seen_dir, ["_day", "time_stamp", "_h"], batch_id)
        try:
            write_batch(bucket_counts(new), self.delta_dir, batch_id)
        finally:
            new.unpersist()

    def read(self, spark: SparkSession) -> DataFrame | None:
        """Current counts per bucket: the sum of every batch's delta."""
        deltas = read_stored(spark, self.delta_dir)
        if deltas is None:
            return None
        return deltas.groupBy("bucket_start").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("new_rows", "polls", "warnings")]
        )


def health_table(path: str) -> HealthStore:
    return HealthStore(path)


def run_collection_health(
    spark: SparkSession, logs_path: str, output_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    store = health_table(output_dir)
    stream = read_stream(spark, logs_path, OPS_LOGS, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: store.apply(df, batch_id)).option(
        "checkpointLocation", checkpoint
    )
    return launch(writer, processing_time)


def stream_collection_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the operations log as a stream into the health table and return it."""
    from headway.session import fresh_dir, use_utc
    from headway.sources.tables import table_path

    use_utc(spark)
    root = fresh_dir(spark, "stream-health")
    run_collection_health(spark, table_path(tables_dir, "ops_logs"), f"{root}/table", f"{root}/checkpoint")
    return health_table(f"{root}/table").read(spark)
