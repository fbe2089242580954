"""Readers for the stored tables.

A tables folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``; the
dataset may be a single file or a partitioned directory. Schemas are declared.

Fact tables stored as a few large row groups would be scanned by a few tasks, and all
the narrow work after the scan (id clean-up, validation, map-side aggregation) would run
there. When a fact table yields fewer input partitions than the cluster has cores, it
is rebalanced to one partition per core; a table of many files is left as it is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from headway.schemas import TABLES
from headway.sources.store import Files

# Tables that grow with the data; the others are timetable-sized.
FACT_TABLES = ("position_reports", "run_reports", "feed_payloads", "ops_logs")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
    return spread(df) if name in FACT_TABLES else df


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None while nothing has been written there.

    Only a missing or empty folder counts as nothing; any other fault stops the job, since
    taking an unreadable store for an empty one would store its rows again.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_partitions(spark: SparkSession, path: str, column: str, values: Iterable) -> DataFrame | None:
    """Some partitions of the Parquet dataset at ``path``, or None if it has none of them.

    Only their folders are listed, however many others the dataset has.
    """
    files = Files(spark, path)
    folders = [f for f in (f"{path.rstrip('/')}/{column}={v}" for v in values) if files.exists(f)]
    return spark.read.option("basePath", path).parquet(*folders) if folders else None


def spread(df: DataFrame) -> DataFrame:
    """Rebalance a scan that would use fewer tasks than the cluster has cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).trips``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.dir, name)
