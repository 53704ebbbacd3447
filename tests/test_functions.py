"""Column expressions: hash split, CSV fields, numbers, names and dates."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from propensity.functions.csvtext import as_int32, as_int64, normalize_name, split_fields
from propensity.functions.splitting import is_train, split_bucket
from propensity.functions.timeparts import seconds_between, utc_date


def python_bucket(user_id: int) -> int:
    return int(hashlib.md5(f"5043:{user_id}".encode()).hexdigest()[:8], 16) % 10000


def test_split_bucket_matches_md5_rule(spark):
    ids = [0, 1, 15566689, 10000000001, 20000012608, 9223372036854775807, -42]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    got = {r.user_id: (r.b, r.t) for r in df.select("user_id", split_bucket(F.col("user_id")).alias("b"),
                                                    is_train(F.col("user_id")).alias("t")).collect()}
    for i in ids:
        assert got[i] == (python_bucket(i), python_bucket(i) < 7000)


def test_split_fields_handles_quotes_and_empty_fields(spark):
    lines = [
        ('1,"Male",30,40000', ["1", "Male", "30", "40000"]),
        ('2,"Doe, Jane",,5', ["2", "Doe, Jane", "", "5"]),
        ('3,"say ""hi""",1,', ["3", 'say "hi"', "1", ""]),
        ('4,"Male"x,1', ["4", '"Male"x', "1"]),
        (",,", ["", "", ""]),
        ("one", ["one"]),
    ]
    df = spark.createDataFrame([(text,) for text, _ in lines], "line string")
    got = [r.f for r in df.select(split_fields(F.col("line")).alias("f")).collect()]
    assert got == [expected for _, expected in lines]


def test_integer_checks_are_strict_and_bounded(spark):
    values = ["42", "-5", "+7", "2147483647", "2147483648", "9223372036854775807", "9223372036854775808",
              "35.5", "4O", " 38", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(as_int32(F.col("v")).alias("i"), as_int64(F.col("v")).alias("l")).collect()
    assert [r.i for r in rows] == [42, -5, 7, 2147483647, None, None, None, None, None, None, None, None]
    assert [r.l for r in rows] == [42, -5, 7, 2147483647, 2147483648, 9223372036854775807, None, None, None,
                                   None, None, None]


def test_header_names_normalise(spark):
    names = ["User ID", " Gender ", "EstimatedSalary", "user-id", "A  B"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.x for r in df.select(normalize_name(F.col("n")).alias("x")).collect()]
    assert got == ["user_id", "gender", "estimatedsalary", "user_id", "a_b"]


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, ts + dt.timedelta(seconds=90.5))], "a timestamp, b timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_date(F.col("a")).alias("d"), seconds_between(F.col("b"), F.col("a")).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == dt.date(2025, 3, 1)
    assert row.s == 90.5
