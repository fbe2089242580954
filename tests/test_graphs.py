"""Graph operators against brute-force versions on small made-up graphs and on the tables."""

import re

import pandas as pd
from pyspark.sql import functions as F

from conftest import data_dir
from headway.operators.graphs import connected_components, earliest_arrivals
from headway.plans.network import busiest_origin, service_calls, stop_network_components
from headway.sources.tables import Tables


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in list(parent)}
    sizes = pd.Series(comp).value_counts().to_dict()
    return {n: (c, sizes[c]) for n, c in comp.items()}


def test_components_of_a_long_chain_and_islands(spark):
    # A chain 0-1-...-59 numbered out of text order, a triangle, a self-loop and a lone node.
    chain = [(f"n{i * 7 % 60:02d}", f"n{(i + 1) * 7 % 60:02d}") for i in range(59)]
    edges = chain + [("t1", "t2"), ("t2", "t3"), ("t3", "t1"), ("s", "s"), ("t1", "t1")]
    nodes = ["alone", "s"] + [a for a, _ in edges]
    e = spark.createDataFrame(edges, "src string, dst string")
    n = spark.createDataFrame([(x,) for x in nodes], "id string")
    got = {r.id: (r.component_id, r.component_size) for r in connected_components(n, e).collect()}
    assert got == union_find(nodes, edges)


def norm(x):
    if x is None:
        return None
    x = re.sub(r"\.0$", "", re.sub(r"^\s+|\s+$", "", x))
    return re.sub(r"^0+(\d+)$", r"\1", x)


def test_stop_network_components_match_union_find(spark):
    folder = f"{data_dir()}/sf0.01"
    st = pd.read_parquet(f"{folder}/stop_times.parquet")
    stops = pd.read_parquet(f"{folder}/stops.parquet")
    v = max(st.feed_version, key=int)
    c = st[st.feed_version == v].assign(sid=lambda d: d.stop_id.map(norm)).sort_values(["trip_id", "stop_sequence"])
    s = stops[stops.feed_version == v].assign(sid=lambda d: d.stop_id.map(norm), par=lambda d: d.parent_station.map(norm))
    edges = []
    for _, g in c.groupby("trip_id"):
        ids = list(g.sid)
        edges += [(a, b) for a, b in zip(ids, ids[1:]) if a is not None and b is not None]
    edges += [(a, b) for a, b in zip(s.sid, s.par) if a is not None and b]
    nodes = [x for x in list(c.sid) + list(s.sid) if x is not None]
    got = {r.stop_id: (r.component_id, r.component_size) for r in stop_network_components(spark, folder).collect()}
    assert got == union_find(nodes, edges)


def brute_arrivals(calls, origin, t0, end):
    """Relax trips round by round in plain Python."""
    best = {origin: (t0, 0)}
    by_trip = {}
    for t, seq, stop, arr, dep in calls:
        by_trip.setdefault(t, []).append((seq, stop, arr, dep))
    k = 0
    while True:
        k += 1
        new = dict(best)
        for rows in by_trip.values():
            boarded = False
            for seq, stop, arr, dep in sorted(rows):
                if boarded and arr <= end and (stop not in new or arr < new[stop][0]):
                    new[stop] = (arr, k)
                if not boarded and stop in best and dep >= best[stop][0]:
                    boarded = True
        if new == best:
            return best
        best = new


def test_earliest_arrivals_on_made_up_timetable(spark):
    # Made-up trips: A->B->C early, B->D needing a transfer, a faster late C, and a loop.
    calls = [
        ("t1", 1, "A", 100, 100), ("t1", 2, "B", 200, 210), ("t1", 3, "C", 400, 400),
        ("t2", 1, "B", 250, 250), ("t2", 2, "D", 300, 300), ("t2", 3, "C", 350, 350),
        ("t3", 1, "A", 90, 95), ("t3", 2, "E", 5000, 5000),
        ("t4", 1, "D", 310, 310), ("t4", 2, "A", 320, 320), ("t4", 3, "D", 330, 330),
    ]
    df = spark.createDataFrame(calls, "trip_id string, stop_sequence int, stop_id string, arr_s long, dep_s long")
    origins = spark.createDataFrame([("A", 100)], "stop_id string, arrival_s long")
    got = {r.stop_id: (r.arrival_s, r.boardings) for r in earliest_arrivals(df, origins, 100 + 3600).collect()}
    want = {s: v for s, v in brute_arrivals(calls, "A", 100, 3700).items() if v[0] <= 3700}
    assert got == want
    assert got["C"] == (350, 2)


def test_reachable_stops_on_tables_match_brute_force(spark):
    folder = f"{data_dir()}/sf0.01"
    t = Tables(spark, folder)
    origin, service = busiest_origin(t.trips, t.stop_times)
    calls = [tuple(r) for r in service_calls(t.trips, t.stop_times, service).select(
        "trip_id", "stop_sequence", "stop_id", "arr_s", "dep_s").collect()]
    t0 = 7 * 3600
    from headway.plans.network import reachable

    got = {r.stop_id: (r.arrival_s, r.boardings) for r in reachable(t.trips, t.stop_times, origin, t0, service).collect()}
    want = {s: v for s, v in brute_arrivals([c for c in calls if c[4] >= t0], origin, t0, t0 + 3600).items()
            if v[0] <= t0 + 3600}
    assert got == want
    assert F is not None
