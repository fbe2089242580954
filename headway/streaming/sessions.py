"""Vehicle activity sessions maintained from bronze read as a stream.

The result equals the batch job :func:`headway.plans.observed.vehicle_sessions` over the
same rows, whatever the file order, lateness or restarts. Each micro-batch:

1. keeps the clean reports (identical rows removed, then validated) with a vehicle, as
   (vehicle, epoch microseconds, normalised trip, hash of the whole bronze row);
2. drops rows already stored by an earlier batch: an anti-join against the stored rows
   of the same days only (the ``seen`` folder, partitioned by day and batch);
3. stores the new rows under its own batch partition;
4. recomputes the session pieces of every (vehicle, hour) that received a new row, from
   all stored rows of that hour, and upserts them keyed by (vehicle, hour). An hour holds
   at most seven pieces, because pieces are more than ten minutes apart.

Reading the table stitches each vehicle's pieces across hour edges, as the batch job's
second pass does. Work per batch is bounded by the hours it touches, not by history;
replaying a batch id rewrites only that batch's partitions, so a restart after a
failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators.runs import session_pieces, stitch_sessions
from headway.operators.validation import valid_reports
from headway.schemas import BRONZE
from headway.sources.tables import read_partitions
from headway.streaming.upsert import BATCH, UpsertTable, store_unseen

GAP_US = 600 * 1_000_000
BUCKET_US = 3600 * 1_000_000


def session_rows(bronze: DataFrame) -> DataFrame:
    """Clean reports with a vehicle: ``vehicle_id, _us, trip_n, _h`` and their ``_b``, ``_day``.

    ``_h`` identifies the whole bronze row, so identical rows share it; ``_b`` is the hour
    bucket of the report time and ``_day`` that hour's UTC date (the storage partition).
    """
    from headway.functions import normalize_id

    row = F.to_json(F.struct(*[F.col(c) for c in BRONZE.fieldNames()]))
    df = bronze.withColumn("_h", F.sha2(row, 256))
    df = valid_reports(df).where(F.col("vehicle_id").isNotNull())
    df = df.select(
        "vehicle_id", F.unix_micros("dt_colc").alias("_us"), normalize_id("trip_trip_id").alias("trip_n"), "_h"
    ).dropDuplicates(["vehicle_id", "_us", "_h"])
    b = F.floor(F.col("_us") / BUCKET_US)
    return df.withColumn("_b", b).withColumn("_day", F.to_date(F.timestamp_micros(b * BUCKET_US)))


class SessionStore:
    """The stored rows and the (vehicle, hour) piece table under one folder."""

    def __init__(self, path: str, snapshot_every: int = 1000):
        """``snapshot_every``: batches between snapshots of the piece table (see
        :class:`~headway.streaming.upsert.UpsertTable`); a snapshot rewrites every piece
        of history, so it is rare, and reads cover it plus the batches since."""
        self.path = path.rstrip("/")
        self.seen_dir = f"{self.path}/seen"
        self.pieces = UpsertTable(f"{self.path}/pieces", ["vehicle_id", "_b"], snapshot_every=snapshot_every)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of bronze rows into the store (idempotent per batch id)."""
        spark = batch.sparkSession
        new = store_unseen(session_rows(batch), self.seen_dir, ["_day", "vehicle_id", "_us", "_h"], batch_id)
        try:
            days = [r[0] for r in new.select("_day").distinct().collect()]
            if not days:
                return
            touched = new.select("vehicle_id", "_b").distinct()
            stored = read_partitions(spark, self.seen_dir, "_day", days).where(F.col(BATCH) <= batch_id)
            hours = stored.join(touched, ["vehicle_id", "_b"], "left_semi")
            pieces = session_pieces(hours, "vehicle_id", "_us", GAP_US, tags="trip_n", bucket_s=BUCKET_US)
            per_hour = pieces.groupBy("vehicle_id", "_b").agg(
                F.collect_list(F.struct("_first", "_last", "_n", "_tags")).alias("pieces")
            )
            self.pieces.merge(per_hour, batch_id)
        finally:
            new.unpersist()

    def sessions(self, spark: SparkSession) -> DataFrame | None:
        """Current sessions: ``vehicle_id, session_start, session_end, n_reports, n_trips``."""
        current = self.pieces.read(spark)
        if current is None:
            return None
        flat = current.select("vehicle_id", F.explode("pieces").alias("p")).select("vehicle_id", "p.*")
        s = stitch_sessions(flat, "vehicle_id", GAP_US, tags=True)
        return s.select(
            "vehicle_id",
            F.timestamp_micros("first_ts").alias("session_start"),
            F.timestamp_micros("last_ts").alias("session_end"),
            F.col("n_rows").cast("long").alias("n_reports"),
            F.size("tags").cast("long").alias("n_trips"),
        )


def run_session_stream(
    spark: SparkSession, bronze_path: str, store_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Process every bronze file not yet seen by this checkpoint into the session store."""
    from headway.streaming.positions import launch, read_stream

    store = SessionStore(store_dir)
    stream = read_stream(spark, bronze_path, BRONZE, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: store.apply(df, batch_id)).option(
        "checkpointLocation", checkpoint
    )
    return launch(writer, processing_time)


def vehicle_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read bronze as a stream into a fresh session store and return its sessions."""
    from headway.session import fresh_dir, use_utc
    from headway.sources.tables import table_path

    use_utc(spark)
    root = fresh_dir(spark, "vehicle-sessions")
    run_session_stream(spark, table_path(tables_dir, "position_reports"), f"{root}/store", f"{root}/checkpoint")
    return SessionStore(f"{root}/store").sessions(spark)
