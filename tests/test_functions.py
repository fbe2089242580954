"""Column helpers on odd values: padded, spaced, NULL and malformed input."""

import math

import pytest
from pyspark.sql import functions as F

from headway.functions import (
    gtfs_time_seconds,
    haversine_km,
    int_or_null,
    is_valid_gtfs_time,
    normalize_id,
    parse_yyyymmdd,
    round_half_even,
    strip_leading_zeros,
    truncate_2,
)


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize(
    "raw, want",
    [("412", "412"), ("00412", "412"), ("412.0", "412"), (" 412\t", "412"), ("000", "0"), ("00A1", "00A1"),
     ("12.00", "12.00"), ("", ""), (None, None), ("0412.0 ", "412")],
)
def test_normalize_id(spark, raw, want):
    assert one(spark, normalize_id, raw) == want


def test_strip_leading_zeros(spark):
    assert one(spark, strip_leading_zeros, "00A1") == "A1"
    assert one(spark, strip_leading_zeros, "0") == ""


@pytest.mark.parametrize(
    "raw, want",
    [("8:05:00", 29100), ("08:05:00", 29100), ("25:10:00", 90600), (" 7:00:01 ", 25201), ("", None),
     ("7:60:00", None), ("7:5:00", None), (None, None), ("ab:cd:ef", None)],
)
def test_gtfs_time_seconds(spark, raw, want):
    assert one(spark, gtfs_time_seconds, raw) == want
    assert one(spark, is_valid_gtfs_time, raw) == (want is not None)


@pytest.mark.parametrize("raw, want", [("1709350207", 1709350207), (" -5 ", -5), ("1.5", None), ("abc", None), (None, None)])
def test_int_or_null(spark, raw, want):
    assert one(spark, int_or_null, raw) == want


def test_parse_yyyymmdd(spark):
    import datetime as dt

    assert one(spark, parse_yyyymmdd, "20240311") == dt.date(2024, 3, 11)
    assert one(spark, parse_yyyymmdd, "20240231") is None
    assert one(spark, parse_yyyymmdd, "2024-03-11") is None


def test_rounding_and_truncation(spark):
    assert one(spark, lambda c: round_half_even(c, 2), 1.015, "x double") == 1.01
    assert one(spark, lambda c: round_half_even(c, 2), 0.125, "x double") == 0.12
    assert one(spark, truncate_2, 0.29, "x double") == 0.29
    assert one(spark, truncate_2, 1.999, "x double") == 1.99


def test_haversine(spark):
    df = spark.createDataFrame([(43.65, -79.38, 43.70, -79.42), (43.65, -79.38, None, -79.42)], "a double, b double, c double, d double")
    got = [r.k for r in df.select(haversine_km("a", "b", "c", "d").alias("k")).collect()]
    p1, p2 = math.radians(43.65), math.radians(43.70)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(-0.04) / 2) ** 2
    assert got[0] == pytest.approx(2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(1 - h)))
    assert got[1] is None


def test_newest_versions_agree_with_spark_ordering(spark):
    from pyspark.sql import functions as F

    from headway.operators.versions import max_version, newest_of, newest_versions

    # Made-up version texts: padded, signed, not numbers, NULL.
    texts = ["20240101", " 20240301", "9", "+20231201", "draft", None, "2024.0"]
    df = spark.createDataFrame([(t,) for t in texts], "feed_version string")
    got = newest_versions(a=df, b=df.where(F.col("feed_version") == "9"))
    assert got == {"a": " 20240301", "b": "9"}
    assert spark.range(1).select(max_version(df)).first()[0] == got["a"]
    assert newest_of(texts) == " 20240301"
    assert newest_of(["draft", None]) is None
