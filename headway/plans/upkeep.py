"""Upkeep of stored tables: archived versions leave the live tables, small files are merged.

Both jobs change a :class:`~headway.sources.store.Store` in one step and delete nothing: folders
that no reader opens any more are listed by :meth:`~headway.sources.store.Store.unread`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway.plans.releases import archived
from headway.sources.store import Store

FILE_ROWS = 1_000_000


# ---------------------------------------------------------------------------------------
# Archived versions


def differing_versions(live: DataFrame, copy: DataFrame) -> list[str]:
    """The versions of which two tables don't hold the same rows equally often."""
    rows = live.withColumn("_n", F.lit(1)).unionByName(copy.withColumn("_n", F.lit(-1)))
    uneven = rows.groupBy(*live.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return [r.feed_version for r in uneven.select("feed_version").distinct().collect()]


def drop_archived(store: Store, tables: dict[str, StructType]) -> dict[str, list[str]]:
    """Take each version out of a live table if its archive holds exactly the version's rows.

    A version whose archived copy lacks rows, or has others, stays live. Returns the versions
    that left each table; a second run finds none.
    """
    change, gone = store.change(), {}
    for name, schema in tables.items():
        both = sorted((set(store.partitions(name)) & set(store.partitions(archived(name)))) - {None})
        differ = differing_versions(store.read(name, schema, both), store.read(archived(name), schema, both)) if both else []
        gone[name] = [v for v in both if v not in differ]
        change.remove(name, gone[name])
    if any(gone.values()):
        change.commit({"left_live": [{"table_name": n, "feed_versions": v} for n, v in gone.items()]})
    return gone


def version_places(store: Store, tables: dict[str, StructType]) -> DataFrame:
    """Per table and version: the rows that readers of the live table and of the archive find."""
    found = None
    for name, schema in tables.items():
        for place, stored in (("live_rows", name), ("archived_rows", archived(name))):
            rows = store.read(stored, schema).select(F.lit(name).alias("table_name"), "feed_version", F.lit(place).alias("place"))
            found = rows if found is None else found.unionByName(rows)
    counts = [F.count_if(F.col("place") == p).alias(p) for p in ("live_rows", "archived_rows")]
    return found.groupBy("table_name", "feed_version").agg(*counts)


# ---------------------------------------------------------------------------------------
# Small files


def file_sizes(store: Store, table: str, schema: StructType, by: str) -> DataFrame:
    """Per value of the partition column ``by``: n_rows, n_files and the rows of the largest file."""
    files = store.read(table, schema).groupBy(by, F.input_file_name().alias("_file")).agg(F.count("*").alias("n"))
    return files.groupBy(by).agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_files"), F.max("n").alias("largest"))


def compact(store: Store, table: str, schema: StructType, by: str, file_rows: int = FILE_ROWS) -> list:
    """Merge the files of each partition into files of at most ``file_rows`` rows; returns the partitions rewritten.

    A partition gets at most twice as many files as its rows need; one that has no more than
    that, none of them too large, stays as it is. Rows go to files by their old place, not by
    their values, so repeated rows spread like others.
    """
    need = F.ceil(F.col("n_rows") / file_rows)
    sizes = file_sizes(store, table, schema, by).withColumn("need", need)
    due = {r[by]: r for r in sizes.where((F.col("n_files") > 2 * F.col("need")) | (F.col("largest") > file_rows)).collect()}
    if not due:
        return []
    change = store.change()
    needed = store.spark.createDataFrame([(v, r.need) for v, r in due.items()], StructType([schema[by]]).add("_need", "long"))
    needed = needed.withColumnRenamed(by, "_value")
    # Which file a row goes to must not change if its task runs again.
    rows = store.read(table, schema, due).select("*", F.xxhash64(F.input_file_name(), F.monotonically_increasing_id()).alias("_place"))
    rows = rows.join(F.broadcast(needed), F.col(by).eqNullSafe(F.col("_value")))  # a row per day at most
    rows = rows.withColumn("_part", F.pmod("_place", "_need")).repartition(by, "_part")
    written = change.replace(table, rows.select(*schema.names), by, due, file_rows)
    if written != sum(r.n_rows for r in due.values()):
        raise ValueError(f"{table}: {written} rows were written for {sum(r.n_rows for r in due.values())}; the store is unchanged")
    change.commit({"compacted": [str(v) for v in due]})
    return list(due)
