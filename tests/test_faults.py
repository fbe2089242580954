"""Faults in stored files and feeds stop a job or are set aside; they never pass for missing data."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from headway.operators.graphs import earliest_arrivals
from headway.plans import observed, schedule
from headway.sources.gtfs import read_gtfs_text
from headway.sources.tables import read_stored


def test_an_unreadable_store_is_not_an_empty_one(spark, tmp_path):
    assert read_stored(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"made up: no Parquet file")
    with pytest.raises(Exception, match="CANNOT_READ_FILE_FOOTER"):
        read_stored(spark, str(tmp_path / "bad"))


def test_repeated_stops_do_not_repeat_calls(spark):
    calls = spark.createDataFrame([("1", "t", 1, "7", "8:00:00", "8:01:00"), ("1", "t", 2, "08", "8:05:00", "8:05:00")],
                                  "feed_version string, trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string")
    stops = spark.createDataFrame([("1", "007", 1.0, 1.0), ("1", "7", 2.0, 2.0), ("1", "8", 2.0, 2.0), ("1", "8", 2.0, 2.0)],
                                  "feed_version string, stop_id string, stop_lat double, stop_lon double")
    legs = schedule.stop_legs(calls, stops).collect()
    assert len(legs) == 2 and {r.leg_km for r in legs} == {0.0}  # the stop written without zeros counts


def test_adherence_has_one_row_per_arrival(spark):
    rows = observed.schedule_adherence(spark, f"{data_dir()}/odd")
    assert rows.count() == rows.select("obs_date", "vehicle_id", "trip_id", "stop_sequence").distinct().count()


def test_doubled_quotes_stay_in_their_column(spark, tmp_path):
    (tmp_path / "stops.txt").write_text('stop_id,stop_name,stop_lat\n1,"Elm ""A"", north",43.5\n')
    assert [tuple(r) for r in read_gtfs_text(spark, str(tmp_path), "stops").collect()] == [("1", 'Elm "A", north', "43.5")]


def test_arrivals_over_fifty_boardings(spark):
    calls = [(f"t{i}", f"s{i + k}", k, 60 * (i + k), 60 * (i + k)) for i in range(52) for k in (0, 1)]
    calls = spark.createDataFrame(calls, "trip_id string, stop_id string, stop_sequence int, arr_s long, dep_s long")
    reached = earliest_arrivals(calls, spark.createDataFrame([("s0", 0)], "stop_id string, arrival_s long"), 10_000)
    assert reached.agg(F.max("boardings")).first()[0] == 52
