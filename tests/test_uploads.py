"""CSV uploads: made-up dealer files with every kind of malformed line."""

from __future__ import annotations

import datetime as dt

from propensity.sources import uploads

LOADED_AT = dt.datetime(2025, 3, 4, 5, 6, 7)

# Invented upload files for the test; names follow the inbox layout.
FILES = {
    "inbox/2025-03-04/DLR007/leads-0000001.csv": [
        "﻿User ID, Gender, Age, EstimatedSalary, Purchased\r",
        "20000000001,Male,30,40000,1\r",
        '20000000002,"Female",41,,0',
        "20000000003,F,35.5,50000,0",
        "20000000004,Male,33,56000000000000000,1",
        "20000000005,Male,33,56000",
        "20000000006,Male,33,56000,1,extra",
        "",
        "# junk line, not data",
        "20000000001,Male,30,40000,1",
        ",Male,30,40000,1",
        "20000000007, Male ,,,",
    ],
    "inbox/2025-03-04/DLR007/score-0000002.csv": [
        "User_ID,Gender,Age,EstimatedSalary",
        "20000000008,,44,61000",
        "20000000009,Male,4O,61000",
        "20000000010,Male,44,61000,1",
    ],
    "inbox/2025-03-04/DLR008/leads-0000003.csv": [
        "User ID;Gender;Age;EstimatedSalary;Purchased",
        "20000000011;Male;30;40000;1",
        "",
    ],
    "inbox/2025-03-04/DLR009/score-0000004.csv": [
        "User ID,Gender,Age,Salary",
        "20000000012,Male,30,40000",
    ],
}


def lines_frame(spark):
    rows = [(name, i + 1, line, LOADED_AT) for name, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, loaded_at timestamp")


def test_headers_are_normalised_and_checked(spark):
    got = {r.file_name.split("/")[-1]: (r.kind, r.column_names, r.valid) for r in uploads.headers(lines_frame(spark)).collect()}
    assert got["leads-0000001.csv"] == ("leads", ["user_id", "gender", "age", "estimatedsalary", "purchased"], True)
    assert got["score-0000002.csv"] == ("score", ["user_id", "gender", "age", "estimatedsalary"], True)
    assert got["leads-0000003.csv"][2] is False
    assert got["score-0000004.csv"][2] is False


def test_lines_load_or_are_quarantined_with_a_reason(spark):
    classified = uploads.classify_lines(lines_frame(spark)).cache()
    leads = {r.line_no: r for r in uploads.loaded_rows(classified, "leads").collect() if "0000001" in r.file_name}
    assert sorted(leads) == [2, 3, 10, 12]
    assert (leads[2].user_id, leads[2].gender, leads[2].age, leads[2].estimated_salary, leads[2].purchased) == (
        20000000001, "Male", 30, 40000, 1)
    assert (leads[3].gender, leads[3].estimated_salary) == ("Female", None)
    assert (leads[12].gender, leads[12].age, leads[12].purchased) == (" Male ", None, None)
    score = {r.line_no: r for r in uploads.loaded_rows(classified, "score").collect()}
    assert sorted(score) == [2]
    assert score[2].gender is None
    reasons = {(r.file_name.split("/")[-1], r.line_no): r.reason for r in uploads.quarantined(classified).collect()}
    assert reasons == {
        ("leads-0000001.csv", 4): "bad_number",
        ("leads-0000001.csv", 5): "bad_number",
        ("leads-0000001.csv", 6): "field_count",
        ("leads-0000001.csv", 7): "field_count",
        ("leads-0000001.csv", 9): "field_count",
        ("leads-0000001.csv", 11): "bad_number",
        ("score-0000002.csv", 3): "bad_number",
        ("score-0000002.csv", 4): "field_count",
        ("leads-0000003.csv", 2): "bad_header",
        ("score-0000004.csv", 2): "bad_header",
    }
    summary = {r.file_name.split("/")[-1]: r for r in uploads.load_summary(lines_frame(spark), classified).collect()}
    first = summary["leads-0000001.csv"]
    assert (first.data_lines, first.blank_lines, first.loaded_rows, first.malformed_lines, first.repeated_lines) == (
        11, 1, 4, 6, 1)
    for r in summary.values():
        assert r.blank_lines + r.loaded_rows + r.malformed_lines == r.data_lines


def test_types_are_inferred_from_fitting_lines(spark):
    got = {(r.file_name.split("/")[-1], r.position): (r.column_name, r.inferred_type)
           for r in uploads.infer_types(lines_frame(spark)).collect()}
    assert got[("leads-0000001.csv", 1)] == ("User ID", "bigint")
    assert got[("leads-0000001.csv", 2)] == ("Gender", "string")
    assert got[("leads-0000001.csv", 3)] == ("Age", "double")
    assert got[("leads-0000001.csv", 4)] == ("EstimatedSalary", "bigint")
    assert got[("score-0000002.csv", 3)] == ("Age", "string")
    assert got[("leads-0000003.csv", 1)] == ("User ID;Gender;Age;EstimatedSalary;Purchased", "string")
