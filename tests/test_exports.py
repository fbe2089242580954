"""Bronze exports: CSV round trip, header checks, newest files and unions."""

import os
import time

import pytest
from pyspark.sql import functions as F

from compare import diff, same
from conftest import data_dir
from headway.schemas import BRONZE
from headway.sources.exports import latest_exports, read_bronze_exports, union_exports, write_bronze_export


def _export(df, path, mtime):
    write_bronze_export(df.coalesce(1), path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (mtime, mtime))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_exports_round_trip_and_newest_files(spark, tmp_path, folder):
    rows = spark.read.schema(BRONZE).parquet(f"{data_dir()}/{folder}/position_reports.parquet")
    days = sorted(r[0] for r in rows.select("obs_date").distinct().collect())[:4]
    now = time.time()
    for i, d in enumerate(days):
        _export(rows.where(F.col("obs_date") == d), str(tmp_path / "exports" / f"day={i}"), now - 1000 + i)
    got = read_bronze_exports(spark, [str(tmp_path / "exports" / f"day={i}") for i in range(len(days))])
    want = rows.where(F.col("obs_date").isin(days))
    cols = BRONZE.fieldNames()
    assert same(got.select(*cols).collect(), want.collect()), diff(got.select(*cols).collect(), want.collect())
    newest = latest_exports(got, 2).select(*cols)
    want_newest = rows.where(F.col("obs_date").isin(days[-2:]))
    assert same(newest.collect(), want_newest.collect())


def test_csv_export_with_reordered_header_fails(spark, tmp_path):
    # Made-up export whose columns come in another order than the bronze schema.
    cols = list(reversed(BRONZE.fieldNames()))
    spark.createDataFrame([tuple("1" for _ in cols)], ", ".join(f"{c} string" for c in cols)).coalesce(1).write.option(
        "header", True
    ).csv(str(tmp_path / "bad"))
    with pytest.raises(Exception):
        read_bronze_exports(spark, str(tmp_path / "bad")).collect()


def test_union_exports_fills_missing_columns(spark):
    a = spark.createDataFrame([("u1", "7")], "u_id string, trip_route_id string")
    b = spark.createDataFrame([("u2",)], "u_id string")
    assert sorted(tuple(r) for r in union_exports(a, b).collect()) == [("u1", "7"), ("u2", None)]
