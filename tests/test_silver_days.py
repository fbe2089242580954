"""Silver for chosen local days equals those days of the full run, with a pushed-down range."""

import pytest
from pyspark.sql import functions as F

from compare import diff, same
from conftest import data_dir
from headway.plans.silver import silver_positions


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_days_equal_full_run(spark, folder):
    path = f"{data_dir()}/{folder}"
    full = silver_positions(spark, path)
    days = sorted(r[0] for r in full.select("obs_date").distinct().collect())
    pick = [days[0], days[len(days) // 2], days[-1]]
    got = silver_positions(spark, path, days=pick).collect()
    want = full.where(F.col("obs_date").isin(pick)).collect()
    assert len(want) > 0
    assert same(got, want), diff(got, want)


def test_day_range_reaches_the_scan(spark, capsys):
    import datetime as dt

    silver_positions(spark, f"{data_dir()}/sf0.01", days=[dt.date(2024, 3, 2)]).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(dt_colc" in plan and "LessThan(dt_colc" in plan


@pytest.mark.parametrize(
    "name", ["collection_volume_series", "collection_outages", "collection_event_markers", "collection_log_totals"]
)
def test_log_days_equal_full_run(spark, name):
    from headway.plans import health

    job = getattr(health, name)
    path = f"{data_dir()}/sf0.01"
    full = job(spark, path)
    days = sorted(r[0] for r in full.select("log_date").distinct().collect())
    pick = days[-1:]
    assert job(spark, path, days=[]).count() == 0
    want = full.where(F.col("log_date").isin(pick)).collect()
    got = job(spark, path, days=pick).collect()
    assert len(want) > 0
    assert same(got, want), diff(got, want)


def test_write_silver_counts_rows_and_rerun_replaces_days(spark, tmp_path):
    from headway.plans.silver import write_silver

    path = f"{data_dir()}/sf0.01"
    out = str(tmp_path / "silver")
    full = silver_positions(spark, path)
    n = write_silver(full, out)
    stored = spark.read.parquet(out)
    assert n == full.count() == stored.count()
    days = sorted(r[0] for r in full.select("obs_date").distinct().collect())
    again = write_silver(silver_positions(spark, path, days=days[:1]), out)  # rerun of one day
    assert again == full.where(F.col("obs_date") == days[0]).count()
    assert spark.read.parquet(out).count() == n
