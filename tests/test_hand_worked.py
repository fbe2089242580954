"""Small cases with results worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from headway.plans import health, schedule, silver
from headway.schemas import BRONZE, FEED_INFO, OPS_LOGS, STOP_TIMES, STOPS, TRIPS
from headway.session import use_utc

# Three neighbouring stops 1.111949 km apart; stop 9 is not defined.
LATITUDES = {"1": 43.70, "2": 43.71, "3": 43.72}
CALLS = {
    "101": [("1", "08:00:00", "08:00:00"), ("2", "08:02:00", "08:02:30"), ("3", "08:05:00", "08:05:00")],
    "102": [("1", "24:58:00", "24:58:00"), ("2", "25:02:00", "25:03:00")],
    "103": [("1", "09:00:00", "09:00:00")],
    "104": [("1", "09:00:00", "09:00:00"), ("9", "09:02:00", "09:02:00"), ("3", "09:04:00", "09:04:00")],
    "105": [("1", "10:00:00", "10:00:00"), ("2", "10:03:00", "10:03:00"), ("1", "10:06:00", "10:06:00")],
}


def rows(spark, schema, dicts):
    return spark.createDataFrame([tuple(d.get(c) for c in schema.fieldNames()) for d in dicts], schema)


@pytest.fixture(scope="module")
def timetable(spark):
    use_utc(spark)
    v = {"feed_version": "20240101"}
    stops = rows(spark, STOPS, [{"stop_id": s, "stop_name": s, "stop_lat": y, "stop_lon": -79.70, **v} for s, y in LATITUDES.items()])
    trips = rows(spark, TRIPS, [{"trip_id": t, "route_id": "r", "service_id": "s", **v} for t in CALLS])
    calls = [
        {"trip_id": t, "stop_id": s, "arrival_time": a, "departure_time": d, "stop_sequence": i, **v}
        for t, stops_of in CALLS.items() for i, (s, a, d) in enumerate(stops_of, 1)
    ]
    return trips, rows(spark, STOP_TIMES, calls), stops, rows(spark, FEED_INFO, [v])


def test_trip_speeds(timetable):
    _, stop_times, stops, feed_info = timetable
    got = {r.trip_id: tuple(r)[2:] for r in schedule.trip_speeds(stop_times, stops, feed_info).collect()}
    assert got == {
        "101": (2.22, 30, 270, 300, 26.69, 29.65),
        "102": (1.11, 60, 180, 240, 16.68, 22.24),
        "103": (0.0, 0, 0, 0, None, None),
        "104": (0.0, 0, 240, 240, 0.0, 0.0),
        "105": (2.22, 0, 360, 360, 22.24, 22.24),
    }


def test_silver_and_its_funnel(spark, timetable):
    trips, stop_times, stops, _ = timetable
    t = 1705165200  # noon on Saturday, 13 January 2024, in Toronto
    reports = [
        ("v1", t, "101", "00002", 43.705, 30.0), ("v1", t + 15, "101", "00002", 43.705001, 0.0),
        ("v1", t + 30, "101", "00002", 43.706, 121.0), ("v1", t + 45, "101", "00002", 43.707, None),
        ("v2", t, "105", "1", 43.704, 120.0), ("v3", t, "999", "2", 43.705, 10.0), ("v4", t, "101", "3", 43.72, 0.0),
        ("v5", 1705118400, "101", "2", 43.705, 10.0),  # the 13th in UTC, but still the 12th locally
    ]
    bronze = rows(spark, BRONZE, [
        {"vehicle_id": v, "timestamp": s, "trip_trip_id": trip, "stop_id": stop, "position_latitude": lat, "position_speed": speed,
         "position_longitude": -79.70, "position_bearing": 0.0, "current_status": "2",
         "dt_colc": dt.datetime.fromtimestamp(s, dt.timezone.utc), "obs_date": dt.date(2024, 1, 13)}
        for v, s, trip, stop, lat, speed in reports
    ])
    key = schedule.route_key(trips, stop_times, stops)
    day = dt.date(2024, 1, 13)
    got = silver.silver_from(bronze, key, days=[day]).orderBy("vehicle_id", "stop_sequence")
    got = [(r.vehicle_id, r.stop_sequence, r.km2nxtstp, r.hour_of_day, r.day_of_week, r.is_weekend, r.obs_per_btch_tmstmp) for r in got.collect()]
    assert got == [
        ("v1", 2, 0.55, 12, "Saturday", True, 1), ("v2", 1, 0.44, 12, "Saturday", True, 2), ("v2", 3, 0.44, 12, "Saturday", True, 2),
        ("v3", None, None, 12, "Saturday", True, 1), ("v4", 3, 0.0, 12, "Saturday", True, 1),
    ]
    funnel = silver.quality_funnel(bronze, key).where(F.col("obs_date") == F.lit(day)).collect()
    assert [tuple(r)[1:] for r in funnel] == [(7, 2, 5, 4, 5)]


def test_collection_health(spark):
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    polls = [(at(m), "Data Collector", 1, f"New Data -> {n:04d}") for m, n in ((0, 10), (5, 20), (15, 30), (20, 40), (25, 50), (30, 60))]
    others = [(at(10), "Data Collector", 2, "no answer"), (at(12), "Data Collector", 2, "no answer"), (at(21), "Data Exporter", 1, "exported")]
    logs = health.log_rows(spark.createDataFrame(polls + others, OPS_LOGS))
    series = health.volume_series(logs).orderBy("bucket_start").collect()
    assert [r.new_rows for r in series] == [10, 20, 0, 30, 40, 50, 60]
    assert [r.rolling_avg and round(r.rolling_avg, 3) for r in series] == [None, None, None, 25.0, 33.333, None, None]
    outage, = health.outages(logs).collect()
    assert (outage.prev_ts, outage.start_ts, outage.end_ts) == (at(5), at(10), at(12))
    marker, = health.event_markers(logs).collect()
    assert marker.decimal_hour == 0.35
    totals, = health.log_totals(logs).collect()
    assert (totals.total_rows, totals.warnings, totals.n_events) == (210, 2, 1)
