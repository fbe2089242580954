"""Approximate aggregates stay within their stated error of the exact answer."""

import math

import duckdb

from conftest import data_dir
from headway.plans.observed import approx_distinct_vehicles, approx_speed_quantiles

VALID = """
  position_speed BETWEEN 0 AND 120 AND position_bearing BETWEEN 0 AND 360
  AND round_even(position_latitude * 100000, 0) / 100000 BETWEEN 43.5 AND 44.0
  AND round_even(position_longitude * 100000, 0) / 100000 BETWEEN -80.0 AND -79.4
"""


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW position_reports AS SELECT * FROM read_parquet('{folder}/position_reports.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_vehicles_within_five_percent(spark):
    folder = f"{data_dir()}/sf0.1"
    got = {(r.obs_date, r.route_id): (r.n_reports, r.n_vehicles) for r in approx_distinct_vehicles(spark, folder).collect()}
    exact = duck(folder, f"""
        SELECT CAST(timezone('America/Toronto', dt_colc) AS DATE), regexp_replace(trip_route_id, '^\\s+|\\s+$', '', 'g'),
               count(*), count(DISTINCT vehicle_id)
        FROM position_reports WHERE {VALID} GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for day, route, n, v in exact:
        n_got, v_got = got[(day, route)]
        assert n_got == n
        assert abs(v_got - v) <= 0.05 * v, (day, route, v_got, v)


def test_speed_quantiles_rank_within_one_percent(spark):
    folder = f"{data_dir()}/sf0.01"
    got = {r.route_id: r for r in approx_speed_quantiles(spark, folder).collect()}
    speeds = duck(folder, f"""
        SELECT regexp_replace(trip_route_id, '^\\s+|\\s+$', '', 'g') AS r, list(position_speed ORDER BY position_speed)
        FROM position_reports WHERE {VALID} AND trip_route_id IS NOT NULL GROUP BY 1""")
    assert set(got) == {r for r, _ in speeds}
    for route, values in speeds:
        n = len(values)
        row = got[route]
        assert row.n_reports == n
        for q, value in ((0.5, row.p50_speed), (0.9, row.p90_speed)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == value]
            assert ranks, (route, value)
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (route, q, value)


def test_route_delay_profile_ranks_and_means(spark):
    from collections import defaultdict

    from headway.plans.observed import _silver_and_key, adherence, route_delay_profile
    from headway.functions import calendar_features

    folder = f"{data_dir()}/sf0.01"
    silver, key, t = _silver_and_key(spark, folder)
    rows = adherence(silver, key, t.stop_times, with_route=True)
    hour = calendar_features("observed_ts")["hour_of_day"]
    groups = defaultdict(list)
    for r in rows.select("route_id", hour.alias("h"), "delay_s").collect():
        groups[(r.route_id, r.h)].append(r.delay_s)
    got = {(r.route_id, r.hour_of_day): r for r in route_delay_profile(spark, folder).collect()}
    assert set(got) == set(groups) and len(groups) > 10
    for k, values in groups.items():
        r, n = got[k], len(values)
        assert r.n_arrivals == n
        assert math.isclose(r.avg_delay_s, sum(values) / n, rel_tol=1e-9, abs_tol=1e-9)
        for p, x in ((0.5, r.median_delay_s), (0.9, r.p90_delay_s)):
            below, upto = sum(v < x for v in values), sum(v <= x for v in values)
            assert below - 1 <= p * n <= upto + 1, (k, p, x)
