"""Streams give the same final result whatever the batch boundaries and restarts."""

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from compare import diff, same
from headway.schemas import BRONZE
from headway.session import use_utc
from headway.sql import ORACLE_SQL
from headway.streaming.logs import health_table, run_collection_health


def split_into_files(spark, src, out, n, order_col, schema):
    """Write a table as ``n`` files, grouped by ``order_col`` ranges, newest first.

    Files arrive in reverse time order, so late data reaches the streams.
    """
    df = spark.read.schema(schema).parquet(src)
    df = df.withColumn("_part", F.ntile(n).over(Window.orderBy(F.col(order_col).desc())))
    paths = []
    for i in range(1, n + 1):
        p = f"{out}/part-{i:02d}"
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def link(paths, folder):
    """Make ``folder`` hold the files of ``paths`` (one copy per file, as new arrivals)."""
    import glob
    import os
    import shutil

    os.makedirs(folder, exist_ok=True)
    for p in paths:
        for f in glob.glob(f"{p}/*.parquet"):
            shutil.copy(f, f"{folder}/{os.path.basename(p)}-{os.path.basename(f)}")


@pytest.fixture(scope="module")
def folder():
    return f"{data_dir()}/sf0.01"


def keys_once(out, landed):
    keyed = out.where(F.col("u_id").isNotNull())
    want = landed.where(F.col("u_id").isNotNull()).select("u_id").distinct().count()
    return keyed.count() == keyed.select("u_id").distinct().count() == want


def duck(folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("position_reports", "ops_logs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(ORACLE_SQL[name]).fetchall()


def test_collection_health_over_several_files(spark, folder, tmp_path):
    from headway.schemas import OPS_LOGS

    use_utc(spark)
    parts = split_into_files(spark, f"{folder}/ops_logs.parquet", str(tmp_path / "parts"), 3, "time_stamp", OPS_LOGS)
    src, table, ckpt = str(tmp_path / "logs"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    link(list(reversed(parts)), src)  # oldest first: the log is written in time order
    run_collection_health(spark, src, table, ckpt, max_files_per_trigger=1)
    got = health_table(table).read(spark).collect()
    want = duck(folder, "stream_collection_health")
    assert same(got, want), diff(got, want)


def test_collection_health_exact_with_late_and_repeated_files(spark, folder, tmp_path):
    from headway.schemas import OPS_LOGS

    use_utc(spark)
    parts = split_into_files(spark, f"{folder}/ops_logs.parquet", str(tmp_path / "parts"), 4, "time_stamp", OPS_LOGS)
    again = str(tmp_path / "again")
    spark.read.schema(OPS_LOGS).parquet(parts[0]).coalesce(1).write.parquet(again)
    src, table, ckpt = str(tmp_path / "logs"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    link(parts[:2], src)  # newest first: days of log arrive after later ones
    run_collection_health(spark, src, table, ckpt, max_files_per_trigger=1)
    link(parts[2:] + [again], src)  # then the oldest, and a copy of the newest
    run_collection_health(spark, src, table, ckpt, max_files_per_trigger=1)
    run_collection_health(spark, src, table, ckpt)  # nothing new: no change
    got = health_table(table).read(spark).collect()
    want = duck(folder, "stream_collection_health")
    assert same(got, want), diff(got, want)


def test_collection_health_replay_of_a_batch_changes_nothing(spark, folder, tmp_path):
    from headway.schemas import OPS_LOGS

    use_utc(spark)
    logs = spark.read.schema(OPS_LOGS).parquet(f"{folder}/ops_logs.parquet")
    first, second = logs.randomSplit([0.5, 0.5], seed=3)
    store = health_table(str(tmp_path / "store"))
    store.apply(first, 0)
    store.apply(second.unionByName(first.limit(50)), 1)  # some rows of batch 0 arrive again
    once = store.read(spark).collect()
    store.apply(second.unionByName(first.limit(50)), 1)  # batch 1 replayed, as after a failure before commit
    assert same(store.read(spark).collect(), once)
    assert same(once, duck(folder, "stream_collection_health"))


def test_vehicle_sessions_stream_equals_batch_with_late_and_repeated_files(spark, folder, tmp_path):
    from headway.plans.observed import vehicle_sessions
    from headway.streaming.sessions import SessionStore, run_session_stream

    use_utc(spark)
    parts = split_into_files(spark, f"{folder}/position_reports.parquet", str(tmp_path / "parts"), 4, "dt_colc", BRONZE)
    # A second copy of one part: identical rows arriving again in a later file.
    again = str(tmp_path / "again")
    spark.read.schema(BRONZE).parquet(parts[1]).coalesce(1).write.parquet(again)
    src, store, ckpt = str(tmp_path / "bronze"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    link(parts[:2], src)
    run_session_stream(spark, src, store, ckpt, max_files_per_trigger=1)
    link(parts[2:] + [again], src)
    run_session_stream(spark, src, store, ckpt, max_files_per_trigger=1)
    run_session_stream(spark, src, store, ckpt, max_files_per_trigger=1)  # nothing new: no change
    got = SessionStore(store).sessions(spark).collect()
    want = vehicle_sessions(spark, folder).collect()
    assert same(got, want), diff(got, want)
    # Some sessions cross an hour edge, so pieces of different hours were stitched.
    assert any(r.session_start.replace(minute=0, second=0, microsecond=0) != r.session_end.replace(
        minute=0, second=0, microsecond=0) for r in want)


def test_session_replay_of_a_batch_changes_nothing(spark, folder, tmp_path):
    from headway.streaming.sessions import SessionStore

    use_utc(spark)
    rows = spark.read.schema(BRONZE).parquet(f"{folder}/position_reports.parquet")
    first, second = rows.randomSplit([0.5, 0.5], seed=7)
    s = SessionStore(str(tmp_path / "store"))
    s.apply(first, 0)
    s.apply(second, 1)
    once = s.sessions(spark).collect()
    s.apply(second, 1)  # the same batch id again, as after a failure before commit
    assert same(s.sessions(spark).collect(), once)
    # With a snapshot at every batch after the first, the sessions are the same.
    snap = SessionStore(str(tmp_path / "snap"), snapshot_every=1)
    snap.apply(first, 0)
    snap.apply(second, 1)
    snap.apply(second, 1)
    assert same(snap.sessions(spark).collect(), once)


def test_collection_health_on_a_processing_time_trigger(spark, folder, tmp_path):
    from headway.schemas import OPS_LOGS

    use_utc(spark)
    parts = split_into_files(spark, f"{folder}/ops_logs.parquet", str(tmp_path / "parts"), 2, "time_stamp", OPS_LOGS)
    src, table, ckpt = str(tmp_path / "logs"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    link(parts, src)
    query = run_collection_health(spark, src, table, ckpt, processing_time="1 second")
    try:
        assert query.isActive
        query.processAllAvailable()
    finally:
        query.stop()
    got = health_table(table).read(spark).collect()
    want = duck(folder, "stream_collection_health")
    assert same(got, want), diff(got, want)
