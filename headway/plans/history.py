"""Years of nightly CSV exports moved into the bronze store.

An export holds the reports of one day and is named after the day that follows, such as
``BUS_LOC_DB_02-03-2024_01_50_00.csv``. Its values come back as they were collected: ids keep
their white space, zeros and ``.0``, and only empty fields are NULL. A value that its column
can't hold stops the job instead of becoming NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from headway import config
from headway.functions import local_date
from headway.schemas import BRONZE
from headway.sources.csv_records import csv_records
from headway.sources.exports import CSV_VERBATIM
from headway.sources.store import Files, Store

EXPORT_NAME = r"^BUS_LOC_DB_(\d{2}-\d{2}-\d{4})_\d{2}_\d{2}_\d{2}\.csv$"
EXPORTED = StructType([f for f in BRONZE.fields if f.name != "obs_date"])
IMPORTED = StructType([StructField("export_date", DateType(), True), *BRONZE.fields])


def read_nightly_exports(spark: SparkSession, paths: list[str], tz: str = config.TIME_ZONE) -> DataFrame:
    """The records of nightly exports, with ``export_date`` from the file's name.

    Many tasks share a file, however large a night's reports are.
    """
    text = ", ".join(f"`{n}` string" for n in EXPORTED.names)
    options = {k: str(v).lower() if isinstance(v, bool) else v for k, v in CSV_VERBATIM.items() if k != "header"}
    record = F.from_csv("record", text, {**options, "multiLine": "true", "lineSep": "\n"})
    rows = csv_records(spark, paths, EXPORTED.names).select("path", record.alias("r")).select("path", "r.*")
    values = [F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in EXPORTED.fields]
    day = F.to_date(F.regexp_extract(F.element_at(F.split("path", "/"), -1), EXPORT_NAME, 1), "dd-MM-yyyy")
    return rows.select(day.alias("export_date"), *values).withColumn("obs_date", local_date("dt_colc", tz))


def import_exports(store: Store, folder: str, table: str = "bronze", tz: str = config.TIME_ZONE) -> list[str]:
    """Append the records of every export in ``folder`` that the store has not taken yet; returns their names.

    Rows and the names of their files enter the store together, so a run that breaks off can
    be repeated, and a file is never taken twice.
    """
    taken = store.state.get("exports", [])
    new = sorted(n for n in set(Files(store.spark, folder).names(folder)) - set(taken) if re.match(EXPORT_NAME, n))
    if new:
        change = store.change()
        change.add(table, read_nightly_exports(store.spark, [f"{folder}/{n}" for n in new], tz), "obs_date")
        change.commit(exports=[*taken, *new])
    return new
