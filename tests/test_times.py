from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flightfold.functions.times import local_cutoff, observation_stamp, parse_count, parse_wall_time, whole_minutes
from flightfold.schemas import WITH_CARRIER_RULES

from tables import utc

CASES = {
    "2026-03-04 10:00": dt.datetime(2026, 3, 4, 10, 0),
    "2026-03-04": dt.datetime(2026, 3, 4),
    "2026/03/04 10:00": dt.datetime(2026, 3, 4, 10, 0),
    "2026-03-04T10:00": dt.datetime(2026, 3, 4, 10, 0),
    "2026-03-04 10:00:05": dt.datetime(2026, 3, 4, 10, 0, 5),
    "2026-03-04 10:00:05.123456": dt.datetime(2026, 3, 4, 10, 0, 5, 123456),
    "2024-03-31 01:30": dt.datetime(2024, 3, 31, 1, 30),  # no such London time: kept as written
    "TBA": None, "": None, "NA": None, "0000-00-00": None, "--:--": None,
    "2026-02-30 10:00": None, " 2026-03-04 10:00": None, "2026-3-4 10:00": None,
    "2026-03-04 10": None, "2026-03-04 24:00": None,
}


def test_parse_wall_time_value_by_value(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "t string")
    got = {r.t: r.p for r in df.select("t", parse_wall_time("t").alias("p")).collect()}
    assert got == CASES


def test_cutoff_and_stamp_follow_london_clock(spark):
    df = spark.createDataFrame(
        [(utc("2026-03-29 00:59:59.5"),), (utc("2026-03-29 01:00:00"),), (utc("2026-05-01 12:34:56.789"),)],
        "polled_at timestamp",
    )
    rows = df.select(
        local_cutoff("polled_at", WITH_CARRIER_RULES).alias("as_of"),
        observation_stamp("polled_at", WITH_CARRIER_RULES).alias("stamp"),
    ).collect()
    assert [r.as_of for r in rows] == [
        dt.datetime(2026, 3, 29, 0, 59), dt.datetime(2026, 3, 29, 2, 0), dt.datetime(2026, 5, 1, 13, 34),
    ]
    assert rows[2].stamp == dt.datetime(2026, 5, 1, 13, 34, 56, 789000)


def test_cutoff_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(utc("2026-05-01 12:34:56"),)], "polled_at timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = df.select(local_cutoff("polled_at", WITH_CARRIER_RULES).alias("a")).first().a
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2026, 5, 1, 13, 34)


def test_whole_minutes(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 10, 0), dt.datetime(2026, 1, 1, 9, 45))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(whole_minutes("a", "b").alias("m")).first().m == -15
    assert df.select(whole_minutes(F.col("b"), F.col("a")).alias("m")).first().m == 15


def test_a_trailing_line_break_is_not_a_time_or_a_count(spark):
    df = spark.createDataFrame([("2026-03-04 10:00\n", "5\n"), ("2026-03-04 10:00", "5")], "t string, n string")
    assert [tuple(r) for r in df.select(parse_wall_time("t").isNull(), parse_count("n")).collect()] == [(True, None), (False, 5)]
