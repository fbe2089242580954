"""Archived versions leave live tables only when safe, files merge within limits, exports import once."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from headway.plans.upkeep import  version_places
from headway.schemas import ROUTES
from headway.sources.csv_records import csv_records


def routes(spark, *rows):
    return spark.createDataFrame([(r, None, "Main", v) for r, v in rows], ROUTES)


def places(store):
    return {r.feed_version: (r.live_rows, r.archived_rows) for r in version_places(store, {"routes": ROUTES}).collect()}


def test_tasks_share_a_csv_file(spark, tmp_path):
    # Made-up text whose line breaks, quotes and blank lines fall on every edge between the parts of the file.
    values = ["plain", "two\nlines", '"', '\n"\n', "a,b", "", 'x""\n\n"y', "é\r\n", "last"] * 4
    quoted = ['"' + v.replace('"', '""') + '"' if set(v) & set(',"\r\n') else v for v in values]
    path = tmp_path / "a night.csv"
    path.write_bytes(("id,text\n" + "\n".join(f"{i},{v}" + "\n" * (i % 5 == 0) for i, v in enumerate(quoted))).encode())
    for range_bytes in (1, 7, 40, 1 << 20):
        records = csv_records(spark, [str(path)], ["id", "text"], range_bytes)
        assert sorted((r.record.rstrip("\n") for r in records.collect()), key=lambda r: int(r.split(",")[0])) == [f"{i},{v}" for i, v in enumerate(quoted)]
    parts = csv_records(spark, [str(path)], ["id", "text"], 40).select(F.spark_partition_id()).distinct().count()
    assert parts > 3
    with pytest.raises(PythonException, match="has the columns"):
        csv_records(spark, [str(path)], ["text", "id"]).collect()
