"""Unzipped GTFS feeds: ``<feed>/<table>.txt`` files read into the declared tables.

Each file is read by its own header, as text, and feeds are combined by column name:
Spark binds the columns of every further file by position, and feeds may order their
columns differently. Every table of a feed is stamped with the version named in that
feed's ``feed_info``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.schemas import TIMETABLE_TABLES
from headway.sources.exports import CSV_VERBATIM, union_exports


def read_gtfs_text(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    """One member file of one feed, every column as text, named by the file's header."""
    return spark.read.options(**CSV_VERBATIM).option("inferSchema", False).csv(f"{feed_dir.rstrip('/')}/{table}.txt")


def read_gtfs_feed(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    """The five timetable tables of one feed, each stamped with the feed's version."""
    from headway.plans.timetable import conform
    from headway.operators.versions import max_version

    info = read_gtfs_text(spark, feed_dir, "feed_info")
    version = max_version(info)
    out = {}
    for name in TIMETABLE_TABLES:
        df = info if name == "feed_info" else read_gtfs_text(spark, feed_dir, name)
        if name != "feed_info":
            df = df.withColumn("feed_version", version)
        out[name] = conform(df, name)
    return out


def read_gtfs_feeds(spark: SparkSession, feed_dirs: list[str]) -> dict[str, DataFrame]:
    """The timetable tables of several feeds, combined by column name."""
    feeds = [read_gtfs_feed(spark, d) for d in feed_dirs]
    return {name: union_exports(*[f[name] for f in feeds]) for name in TIMETABLE_TABLES}
