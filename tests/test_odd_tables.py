"""Invariants of the jobs on tables full of nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from propensity.plans import deployed, leads, reconciliation, uploads


@pytest.fixture(scope="module")
def odd_dir() -> str:
    return str(data_root() / "odd")


def test_rejected_and_usable_rows_partition_leads(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/leads.parquet")
    rejected = leads.reject_incomplete_rows(spark, odd_dir, write=False).count()
    usable = table.where("age IS NOT NULL AND estimated_salary IS NOT NULL AND purchased IS NOT NULL").count()
    assert rejected + usable == table.count()


def test_one_prediction_per_scorable_request(spark, odd_dir):
    predictions = deployed.score_batch_saved_logistic(spark, odd_dir)
    assert predictions.count() == predictions.select("request_id").distinct().count()
    requests = spark.read.parquet(f"{odd_dir}/score_requests.parquet")
    assert predictions.count() <= requests.select("request_id").distinct().count()


def test_cohorts_partition_the_reconciled_rows(spark, odd_dir):
    rows = reconciliation.reconcile_saved_predictions(spark, odd_dir)
    buyers = reconciliation.cohort_buyers(spark, odd_dir).count()
    non_buyers = reconciliation.cohort_non_buyers(spark, odd_dir).count()
    unknown = rows.where(F.col("purchased").isNull()).count()
    assert buyers + non_buyers + unknown == rows.count() == rows.distinct().count()


def test_pairs_multiply_repeated_keys(spark, odd_dir):
    paired = reconciliation.join_predictions_labels(spark, odd_dir)
    predictions = deployed.score_batch_saved_logistic(spark, odd_dir)
    lead_counts = spark.read.parquet(f"{odd_dir}/leads.parquet").groupBy("user_id").agg(F.count("*").alias("a"))
    request_counts = predictions.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count("*").alias("r"))
    expected = lead_counts.join(request_counts, "user_id").agg(F.sum(F.col("a") * F.col("r"))).first()[0] or 0
    assert paired.count() == expected


def test_latest_lead_is_one_row_per_user(spark, odd_dir):
    table = leads.upsert_latest_leads(spark, odd_dir)
    users = spark.read.parquet(f"{odd_dir}/leads.parquet").select("user_id").distinct().count()
    assert table.count() == table.select("user_id").distinct().count() == users


def test_every_upload_line_is_counted_once(spark, odd_dir):
    summary = uploads.csv_file_load_summary(spark, odd_dir).collect()
    for r in summary:
        assert r.blank_lines + r.loaded_rows + r.malformed_lines == r.data_lines
    quarantined = uploads.quarantine_malformed_lines(spark, odd_dir).count()
    assert quarantined == sum(r.malformed_lines for r in summary)
