"""Unzipped GTFS feeds read by header, stamped with their version and loaded once."""
from headway.sources.gtfs import read_gtfs_feeds


def _feed(root, files):
    root.mkdir()
    for name, text in files.items():
        (root / f"{name}.txt").write_text(text)
    return str(root)


# Two made-up feeds. The second orders its columns differently, pads an id with white
# space, leaves out optional columns and has one stop sequence that is not a number.
FEED_A = {
    "feed_info": "feed_publisher_name,feed_lang,feed_start_date,feed_end_date,feed_version\nAgency,en,20240101,20240331,20240101\n",
    "routes": "route_id,agency_id,route_short_name,route_long_name,route_type\n5,A,5,Main,3\n",
    "trips": "route_id,service_id,trip_id,trip_headsign,direction_id,block_id,shape_id\n5,wk,T1,North,0,B1,S1\n",
    "stops": "stop_id,stop_code,stop_name,stop_lat,stop_lon,zone_id,stop_url,parent_station\n007,7,Elm,43.7,-79.4,,,\n",
    "stop_times": "trip_id,arrival_time,departure_time,stop_id,stop_sequence,pickup_type,drop_off_type,timepoint\n"
                  "T1,08:00:00,08:00:30,007,1,0,0,1\nT1,25:10:00,25:10:00,008,2,0,0,1\n",
}
FEED_B = {
    "feed_info": "feed_version,feed_publisher_name,feed_lang,feed_start_date,feed_end_date\n20240301,Agency,en,20240301,20240630\n",
    "routes": "route_type,route_id,route_long_name\n3,5,Main\n",
    "trips": "trip_id,route_id,service_id\n T2\t,5,sa\n",
    "stops": "stop_lat,stop_lon,stop_id,stop_name\n43.8,-79.5,9,Oak\n",
    "stop_times": "stop_sequence,stop_id,trip_id,arrival_time,departure_time\nx,9, T2\t,09:00:00,09:00:00\n",
}


def test_feeds_read_by_header_and_stamped(spark, tmp_path):
    feeds = read_gtfs_feeds(spark, [_feed(tmp_path / "a", FEED_A), _feed(tmp_path / "b", FEED_B)])
    trips = sorted(tuple(r) for r in feeds["trips"].select("trip_id", "route_id", "service_id", "direction_id", "feed_version").collect())
    assert trips == [(" T2\t", "5", "sa", None, "20240301"), ("T1", "5", "wk", 0, "20240101")]
    calls = sorted(tuple(r) for r in feeds["stop_times"].select("trip_id", "stop_sequence", "arrival_time", "feed_version").collect())
    assert calls == [(" T2\t", None, "09:00:00", "20240301"), ("T1", 1, "08:00:00", "20240101"), ("T1", 2, "25:10:00", "20240101")]
    stops = sorted(tuple(r) for r in feeds["stops"].select("stop_id", "stop_name", "stop_lat", "feed_version").collect())
    assert stops == [("007", "Elm", 43.7, "20240101"), ("9", "Oak", 43.8, "20240301")]
