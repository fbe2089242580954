"""Two-pass sessions and runs equal one window over each entity's whole history."""

import random


def _key(row):
    return tuple((x is None, x) for x in row)

from pyspark.sql import Window
from pyspark.sql import functions as F

from headway.operators.runs import sessions, state_runs


def made_up_reports(spark, n=3000, seed=3):
    # Made-up vehicle reports: clustered times, repeated timestamps, NULL states.
    rnd = random.Random(seed)
    rows = []
    for v in ("v1", "v2", "v3"):
        t = 0
        for _ in range(n // 3):
            t += rnd.choice([0, 5, 20, 60, 200, 301, 700, 3000])
            state = rnd.choice(["s1", "s1", "s2", None])
            rows.append((v, t, state, rnd.choice(["r1", "r2", None]), rnd.randint(0, 9)))
    return spark.createDataFrame(rows, "vid string, ts long, state string, route string, tie int")


def test_sessions_match_single_window(spark):
    df = made_up_reports(spark)
    got = sorted(tuple(r) for r in sessions(df, "vid", "ts", 600, tags="route", bucket_s=1000).select(
        "vid", "first_ts", "last_ts", "n_rows", F.array_sort("tags")).collect())
    w = Window.partitionBy("vid").orderBy("ts")
    one = df.withColumn("_new", F.coalesce(F.col("ts") - F.lag("ts").over(w) > 600, F.lit(True)).cast("int"))
    one = one.withColumn("_s", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want = sorted(tuple(r) for r in one.groupBy("vid", "_s").agg(
        F.min("ts"), F.max("ts"), F.count("*"), F.array_sort(F.collect_set("route"))).drop("_s").collect())
    assert got == want


def test_state_runs_match_single_window(spark):
    df = made_up_reports(spark)
    got = sorted((tuple(r) for r in state_runs(df, "vid", "ts", "state", 300, ["tie", "route"], ["route"], bucket_s=700).collect()), key=_key)
    w = Window.partitionBy("vid").orderBy("ts", "tie", "route")
    one = df.withColumn(
        "_same", F.coalesce(F.col("state").eqNullSafe(F.lag("state").over(w)) & (F.col("ts") - F.lag("ts").over(w) <= 300), F.lit(False))
    )
    one = one.withColumn("_r", F.sum((~F.col("_same")).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.min_by("route", F.struct("ts", "tie", "route"))
    want = sorted((tuple(r) for r in one.groupBy("vid", "_r", "state").agg(
        F.min("ts"), F.max("ts"), F.count("*"), first).drop("_r").collect()), key=_key)
    assert got == want
