"""Timetable releases: each is loaded once, with what derives from it, and replaces older ones.

All live and archived tables lie in one :class:`~headway.sources.store.Store`, in partitions by
``feed_version``. A release enters, and the versions it replaces leave for the archive, in the
same change, so no row is ever in both places or in neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway.operators.versions import superseded
from headway.plans.schedule import route_key_at_versions, speeds
from headway.plans.timetable import conform
from headway.schemas import ROUTE_KEY, TABLES, TIMETABLE_TABLES, TRIP_SPEEDS
from headway.session import fresh_dir, use_utc
from headway.sources.store import Change, Store
from headway.sources.tables import Tables

# The tables whose superseded versions are archived. The route key keeps every version, since
# past days of silver are matched to the timetable that was in force.
LIVE_TABLES = {**{name: TABLES[name] for name in TIMETABLE_TABLES}, "trip_speeds": TRIP_SPEEDS}

RELEASE_REPORT = (
    "feed_version string, tables array<struct<table_name string, loaded_rows long, archived_rows long, live_rows long>>"
)


def archived(table: str) -> str:
    """The name of a table's archive in the store."""
    return f"archive/{table}"


def archive_superseded(change: Change, tables: dict[str, StructType], keep: int = 1) -> dict[str, int]:
    """Move all but the ``keep`` newest versions of each live table to its archive; returns the rows moved.

    A table that holds one version keeps it, however old.
    """
    moved = {}
    for name, schema in tables.items():
        old = superseded([v for v in change.store.partitions(name, change) if v is not None], keep)
        moved[name] = 0
        if old:
            moved[name] = change.add(archived(name), change.store.read(name, schema, old, change), "feed_version")
            change.remove(name, old)
    return moved


def take_release(incoming: dict[str, DataFrame], store: Store, version: str) -> bool:
    """Load one version of the five tables, build its route key and trip speeds, and archive older versions.

    Rows are kept as given. A table that lacks a required column is an error, and the store
    stays as it was. A version that was taken before changes nothing; returns whether it was new.
    """
    taken = store.state.get("releases", [])
    if version in taken:
        return False
    change = store.change()
    loaded = {
        name: change.add(name, conform(incoming[name], name).where(F.col("feed_version") == version), "feed_version")
        for name in TIMETABLE_TABLES
    }
    new = {name: store.read(name, TABLES[name], [version], change) for name in TIMETABLE_TABLES}
    change.add("route_key", route_key_at_versions(new["trips"], new["stop_times"], new["stops"]), "feed_version")
    loaded["trip_speeds"] = change.add("trip_speeds", speeds(new["stop_times"], new["stops"]), "feed_version")
    moved = archive_superseded(change, LIVE_TABLES)
    left = {name: store.read(name, schema, change=change).count() for name, schema in LIVE_TABLES.items()}
    tables = [{"table_name": n, "loaded_rows": loaded[n], "archived_rows": moved[n], "live_rows": left[n]} for n in LIVE_TABLES]
    change.commit({"feed_version": version, "tables": tables}, releases=[*taken, version])
    return True


def take_releases(incoming: dict[str, DataFrame], store: Store) -> None:
    """Take every version that ``feed_info`` lists and the store does not know, oldest first."""
    listed = incoming["feed_info"].select("feed_version").where(F.col("feed_version").isNotNull()).distinct()
    for version in superseded([r.feed_version for r in listed.collect()], keep=0):
        take_release(incoming, store, version)


def stored_route_key(store: Store, version: str) -> DataFrame:
    """The route key of one version, as it was built when that release was taken."""
    return store.read("route_key", ROUTE_KEY, [version])


def refresh_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take all releases into a new store; per release and live table, the rows that came, left and stayed."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    store = Store(spark, fresh_dir(spark, "timetable-releases"))
    take_releases({name: getattr(t, name) for name in TIMETABLE_TABLES}, store)
    runs = store.history(RELEASE_REPORT)
    return runs.select("feed_version", F.explode("tables").alias("t")).select("feed_version", "t.*")
