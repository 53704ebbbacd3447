"""Jobs that go on where an earlier call with the same folder stopped. All input is made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from propensity.plans import deployed, leads, outcomes, publishing, uploads
from propensity.streaming import jobs
from propensity.streaming.landing import UploadLanding

T0 = datetime(2025, 6, 1)
REQUESTS = (
    "request_id long, batch_id long, user_id long, gender string, age int, estimated_salary int, "
    "dealer_code string, channel string, requested_at timestamp, received_at timestamp"
)
LEADS = (
    "user_id long, gender string, age int, estimated_salary int, purchased int, dealer_code string, "
    "source string, captured_at timestamp, notes string"
)
OUTCOMES = "outcome_id long, user_id long, purchased int, price_paid double, source string, recorded_at timestamp"
LINES = "file_name string, line_no int, line string, loaded_at timestamp"


def add(spark, folder, name, rows, schema):
    """Lets ``rows`` arrive as one more file of a table."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def request(rid, batch, age, minute):
    return (rid, batch, 7, "Male", age, 50000, "DLR001", "web", T0, T0 + timedelta(minutes=minute))


@pytest.fixture()
def data(spark, small_dir, tmp_path):
    for name in ("model_weights", "category_codes"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/data/{name}.parquet")
    return f"{tmp_path}/data"


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_incremental_scoring_equals_batch_scoring(spark, data, tmp_path):
    state = f"{tmp_path}/state"
    add(spark, data, "score_requests", [request(1, 0, 30, 1), request(2, 0, 40, 1), request(3, 0, None, 1)], REQUESTS)
    publishing.score_new_batches_incremental(spark, data, state_dir=state)
    # Request 1 comes again without its age, request 3 with it, and request 2 in an older delivery.
    later = [request(1, 1, None, 5), request(3, 1, 50, 5), request(2, 2, 20, 0), request(4, 3, 60, 9)]
    add(spark, data, "score_requests", later, REQUESTS)
    partly = publishing.score_new_batches_incremental(spark, data, state_dir=state, max_batches=1)
    assert rows(partly.select("request_id")) == [(2,), (3,)]
    found = publishing.score_new_batches_incremental(spark, data, state_dir=state)
    assert rows(found.select("request_id", "batch_id")) == [(2, 0), (3, 1), (4, 3)]
    assert rows(found) == rows(deployed.score_batch_saved_logistic(spark, data))


def test_unfinished_write_is_not_seen(spark, data, tmp_path):
    add(spark, data, "score_requests", [request(1, 0, 30, 1)], REQUESTS)
    scorer = publishing.IncrementalScorer(spark, f"{tmp_path}/state", "lr_2class_v2", data)
    partial = scorer._score(scorer.requests)
    unmarked = "mapreduce.fileoutputcommitter.marksuccessfuljobs"  # files without the mark, as a stopped write leaves them
    partial.write.option(unmarked, "false").parquet(f"{scorer.log.rows}/commit=000000000000/try=t0")
    assert rows(scorer.table()) == []
    assert scorer.run() == 1 and scorer.run() == 0
    assert scorer.table().count() == 1


def test_batches_are_rewritten_alone_and_have_few_files(spark, tmp_path):
    path = f"{tmp_path}/batches"
    many = spark.range(4000, numPartitions=16).select("id", (F.col("id") % 50).alias("batch_id"))
    publishing.write_batches(many, path)
    publishing.write_batches(many.where("batch_id = 3"), path)
    stored = spark.read.parquet(path)
    assert stored.count() == 4000 and stored.select("id").distinct().count() == 4000
    assert len(stored.inputFiles()) == 50


def test_streams_take_only_new_files(spark, data, tmp_path):
    state = f"{tmp_path}/state"
    add(spark, data, "score_requests", [request(1, 0, 30, 1), request(2, 0, 40, 1)], REQUESTS)
    assert jobs.stream_score_requests_saved(spark, data, state_dir=state).count() == 2
    add(spark, data, "score_requests", [request(1, 1, None, 2), request(3, 1, 40, 2)], REQUESTS)
    for _ in range(2):
        found = jobs.stream_score_requests_saved(spark, data, state_dir=state)
        assert rows(found.select("request_id")) == [(2,), (3,)]
        counts = jobs.stream_late_arrival_report(spark, data, state_dir=f"{tmp_path}/late")
        assert counts.first().rows == 4


def test_customers_and_labels_are_merged_across_calls(spark, tmp_path):
    data, state = f"{tmp_path}/data", f"{tmp_path}/state"
    add(spark, data, "leads", [(1, "Male", 30, 4, 0, "D", "event", T0, None)] * 2, LEADS)
    add(spark, data, "outcomes", [(1, 2, 1, 9.0, "survey", T0)], OUTCOMES)
    assert rows(leads.upsert_latest_leads(spark, data, f"{state}/a").select("user_id", "age", "versions")) == [(1, 30, 1)]
    first = outcomes.merge_outcomes_into_labels(spark, data, f"{state}/b")
    assert rows(first.select("user_id", "label")) == [(1, 0), (2, 1)]
    add(spark, data, "leads", [(1, "Male", 31, 4, 0, "D", "event", T0 + timedelta(1), None)], LEADS)
    add(spark, data, "outcomes", [(2, 1, 1, 9.0, "survey", T0)], OUTCOMES)
    for _ in range(2):
        found = leads.upsert_latest_leads(spark, data, f"{state}/a")
        assert rows(found.select("user_id", "age", "versions")) == [(1, 31, 2)]
        labels = outcomes.merge_outcomes_into_labels(spark, data, f"{state}/b")
        assert rows(labels.select("user_id", "label", "label_changed")) == [(1, 1, True), (2, 1, False)]


def test_upload_whose_lines_span_files_loads_fully(spark, tmp_path):
    data, state = f"{tmp_path}/data", f"{tmp_path}/state"
    name = "inbox/2025-03-04/DLR007/leads-1.csv"
    header = (name, 1, "User ID,Gender,Age,EstimatedSalary,Purchased", T0)
    lines = [(name, i, f"{i},Male,30,40000,0", T0) for i in (2, 3, 4)]
    add(spark, data, "csv_lines", lines[:1], LINES)  # comes before its header
    assert uploads.ingest_labelled_csv(spark, data, state).count() == 0
    add(spark, data, "csv_lines", [header, lines[1]], LINES)
    assert rows(uploads.ingest_labelled_csv(spark, data, state).select("line_no")) == [(2,), (3,)]
    add(spark, data, "csv_lines", [lines[2], (name, 5, "x", T0)], LINES)
    for _ in range(2):
        assert rows(uploads.ingest_labelled_csv(spark, data, state).select("line_no", "user_id")) == [(2, 2), (3, 3), (4, 4)]
    streamed = jobs.stream_ingest_csv_files(spark, data, max_files=1)
    assert rows(streamed.select("line_no")) == [(2,), (3,), (4,)]


def test_lines_are_quarantined_until_their_header_comes(spark, tmp_path):
    data, state = f"{tmp_path}/data", f"{tmp_path}/state"
    one, other = "in/leads-1.csv", "in/leads-2.csv"
    add(spark, data, "csv_lines", [(one, 2, "2,Male,30,40000,0", T0), (one, 3, "", T0), (other, 2, "x", T0)], LINES)
    landing = UploadLanding(spark, state, ("leads",))
    for _ in range(2):
        assert uploads.ingest_labelled_csv(spark, data, state).count() == 0
        assert rows(landing.quarantined()) == [(one, 2, "2,Male,30,40000,0", "bad_header"), (other, 2, "x", "bad_header")]
    add(spark, data, "csv_lines", [(one, 1, "User ID,Gender,Age,EstimatedSalary,Purchased", T0), (one, 4, "y", T0)], LINES)
    assert rows(uploads.ingest_labelled_csv(spark, data, state).select("line_no")) == [(2,)]
    assert rows(landing.quarantined()) == [(one, 4, "y", "field_count"), (other, 2, "x", "bad_header")]
    assert landing.waiting.read().count() == 1


def test_each_group_of_batches_is_a_commit(spark, data, tmp_path, monkeypatch):
    monkeypatch.setattr(publishing, "BATCHES_PER_COMMIT", 2)
    add(spark, data, "score_requests", [request(i, i, 30, 1) for i in range(5)], REQUESTS)
    scorer = publishing.IncrementalScorer(spark, f"{tmp_path}/state", "lr_2class_v2", data)
    assert scorer.run(max_batches=1) == 1 and scorer.run() == 4
    assert scorer.log.next_commit() == 3 and scorer.table().count() == 5
