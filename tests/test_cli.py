"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from propensity.__main__ import available_jobs, main


def test_runner_lists_jobs_and_writes_a_result(spark, small_dir, tmp_path):
    jobs = available_jobs()
    for name in ("profile_leads", "reconcile_saved_predictions", "stream_score_requests_saved", "lead_drift_by_dealer"):
        assert name in jobs
    assert "latest_leads" not in jobs and "train_logistic" not in jobs
    out = tmp_path / "profile"
    assert main(["profile_leads", small_dir, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 5
