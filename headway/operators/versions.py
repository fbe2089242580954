"""Timetable versions: newest version, version in force per day, superseded versions.

Versions are ``YYYYMMDD`` text and order numerically. Maxima are scalar subqueries
(``DataFrame.scalar()``), so a filter on the newest version stays lazy and is planned
by Catalyst like ``WHERE feed_version = (SELECT max(...))``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions import parse_yyyymmdd, version_number
from headway.operators.joins import broadcast_if_small


def max_version_col(df: DataFrame, col: str = "feed_version") -> DataFrame:
    """One-row frame ``v``: the numerically largest version of ``df`` (as text)."""
    return df.select(F.max_by(F.col(col), version_number(col)).alias("v"))


def max_version(df: DataFrame, col: str = "feed_version") -> Column:
    """Scalar subquery: the numerically largest version of ``df``."""
    return max_version_col(df, col).scalar()


def max_version_of(*dfs: DataFrame, col: str = "feed_version") -> Column:
    """Scalar subquery: the largest version over several tables (UNION ALL of maxima)."""
    parts = [max_version_col(d, col) for d in dfs]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.select(F.max_by("v", version_number("v"))).scalar()


def newest_versions(**tables: DataFrame) -> dict[str, str | None]:
    """The newest version of each named table, read in one small job.

    One row per table comes back to the driver. Filters on the returned literals prune
    ``feed_version`` partitions when the query is planned, instead of running one
    scalar subquery per table each time a plan that uses them executes.
    """
    parts = [max_version_col(df).select(F.lit(name).alias("_table"), "v") for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["_table"]: r["v"] for r in union.collect()}


def newest_of(versions) -> str | None:
    """The numerically largest of some version texts (non-numbers ignored), or None."""
    numeric = [v for v in versions if v is not None and v.strip().lstrip("+-").isdigit()]
    return max(numeric, key=lambda v: int(v)) if numeric else None


def at_version(df: DataFrame, version: Column, col: str = "feed_version") -> DataFrame:
    return df.where(F.col(col) == version)


def at_latest(df: DataFrame, col: str = "feed_version") -> DataFrame:
    """Rows at the table's own newest version."""
    return at_version(df, max_version(df, col), col)


def version_calendar(feed_info: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Which version is in force on a day.

    The version in force on day ``d`` is the numerically largest version whose start date
    is on or before ``d``. Returns ``(calendar, last_start, last_version)``: ``calendar``
    has one row per day from the earliest start to the latest start, with ``feed_version``;
    any later day uses ``last_version``. The calendar is bounded by the feed history, not
    by the facts, so an equi-join on ``day`` replaces a range join.
    """
    fi = feed_info.select(
        "feed_version", parse_yyyymmdd("feed_start_date").alias("start_date")
    ).where(F.col("start_date").isNotNull())
    last_start = fi.select(F.max("start_date")).scalar()
    cal = (
        fi.select("feed_version", F.explode(F.sequence("start_date", last_start)).alias("day"))
        .groupBy("day")
        .agg(F.max_by("feed_version", version_number("feed_version")).alias("feed_version"))
    )
    last_version = fi.select(F.max_by("feed_version", version_number("feed_version"))).scalar()
    return cal, last_start, last_version


def with_version_in_force(df: DataFrame, feed_info: DataFrame, day_col: str = "day") -> DataFrame:
    """Add ``feed_version`` in force on ``day_col`` (NULL before the first feed starts)."""
    cal, last_start, last_version = version_calendar(feed_info)
    cal = cal.withColumnRenamed("day", "_cal_day").withColumnRenamed("feed_version", "_cal_version")
    out = df.join(broadcast_if_small(cal), F.col(day_col) == F.col("_cal_day"), "left")
    return out.withColumn(
        "feed_version",
        F.coalesce(F.col("_cal_version"), F.when(F.col(day_col) > last_start, last_version)),
    ).drop("_cal_day", "_cal_version")


def superseded(versions: Iterable[str], keep: int = 1) -> list[str]:
    """The versions that newer ones replace: all but the ``keep`` newest, in numeric order.

    Text that is no number ranks below all numbers.
    """
    def rank(version: str) -> tuple[int, str]:
        return (int(version) if version.strip().isdigit() else -1, version)

    return sorted(versions, key=rank)[: -keep or None]
