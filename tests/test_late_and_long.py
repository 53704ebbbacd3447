"""Rows count however late they arrive, and fields load however long they are. All input is made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from propensity.functions.csvtext import split_fields
from propensity.sources import uploads
from propensity.streaming import jobs


def test_long_quoted_field(spark):
    long = "x" * 100_000
    line = spark.createDataFrame([(f'1,"{long}, ""y""",,2',)], "line string")
    assert line.select(split_fields(F.col("line")).alias("f")).first().f == ["1", f'{long}, "y"', "", "2"]


def test_request_five_days_late_is_reported(spark, tmp_path):
    day = datetime(2025, 3, 1, 12)
    rows = [(day, day + timedelta(seconds=5)), (day + timedelta(days=9),) * 2, (day, day + timedelta(days=5))]
    for i, row in enumerate(rows):  # the late request comes in a file of its own, after newer ones
        frame = spark.createDataFrame([row], "requested_at timestamp, received_at timestamp")
        frame.coalesce(1).write.mode("append").parquet(f"{tmp_path}/requests")
    found = jobs.stream_late_arrival_report(spark, "", f"{tmp_path}/requests").orderBy("request_date").collect()
    assert [(r.rows, r.late_rows, r.max_delay_seconds) for r in found] == [(2, 1, 5 * 86400), (1, 0, 0)]


def test_repeated_header_counts_as_repeated_line(spark):
    name, header = "inbox/2025-03-04/DLR007/leads-1.csv", "User ID,Gender,Age,EstimatedSalary,Purchased"
    texts = [header, "1,Male,30,40000,0", header, "1,Male,30,40000,0"]
    rows = [(name, i + 1, t, datetime(2025, 3, 4)) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string, loaded_at timestamp")
    found = uploads.load_summary(lines, uploads.classify_lines(lines)).first()
    assert (found.data_lines, found.repeated_lines, found.loaded_rows, found.malformed_lines) == (3, 2, 2, 1)
