"""Bronze exports: daily files of collected rows, read back as one table.

Exports are CSV files with a header (or Parquet) holding the bronze columns. They are
read with the declared schema; for CSV the header of every file is checked against it,
so a file whose columns come in another order fails instead of binding values to the
wrong columns. Which files are the newest is decided from the files' metadata, not from
a driver-side listing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.schemas import BRONZE


# Spark's CSV writer trims white space around text by default; ids such as " 19939\t"
# must come back as written, so exports keep it. Quotes inside quoted text are doubled, as in GTFS.
CSV_VERBATIM = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_bronze_export(df: DataFrame, path: str) -> None:
    """Write bronze rows as one CSV export folder, text kept verbatim."""
    df.select(*BRONZE.fieldNames()).write.options(**CSV_VERBATIM).csv(path)


def read_bronze_exports(spark: SparkSession, paths: str | list[str], fmt: str = "csv") -> DataFrame:
    """Bronze rows of every export under ``paths``, with ``_file`` and ``_modified`` per row.

    ``trip_route_id`` and the other ids stay text, whatever their digits look like.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.schema(BRONZE)
    if fmt == "csv":
        reader = reader.options(**CSV_VERBATIM).option("enforceSchema", False)
        df = reader.csv(paths)
    else:
        df = reader.parquet(*paths)
    return df.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_modification_time").alias("_modified")
    )


def union_exports(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of exports aligned by column name; a column absent from one is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def latest_exports(exports: DataFrame, n: int = 3) -> DataFrame:
    """Rows of the ``n`` most recently written export files (ties by path, descending).

    ``exports`` carries ``_file`` and ``_modified`` as :func:`read_bronze_exports` adds
    them. The newest files are a top-``n`` over the distinct files, so only ``n`` file
    names are broadcast to the semi-join that keeps their rows.
    """
    files = exports.select("_file", "_modified").distinct()
    newest = files.orderBy(F.col("_modified").desc(), F.col("_file").desc()).limit(n).select("_file")
    return exports.join(F.broadcast(newest), "_file", "left_semi")


def latest_bronze_exports(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Bronze rows of the ``n`` newest files of the stored position reports."""
    from headway.session import use_utc
    from headway.sources.tables import table_path

    use_utc(spark)
    rows = latest_exports(read_bronze_exports(spark, table_path(tables_dir, "position_reports"), fmt="parquet"), n)
    return rows.drop("_file", "_modified")
