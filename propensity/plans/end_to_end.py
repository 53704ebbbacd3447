"""The whole purchase-prediction run, from dealer uploads to cohorts.

1. Ingest dealer CSV uploads into typed landing tables, quarantining bad lines.
2. Train and evaluate the logistic model and the forest on leads.
3. Score every request with both trained models (dictionary reused).
4. Reconcile each model's predictions with lead labels and write the cohorts.
5. Write column profiles of the leads, the predictions and the reconciled rows.

Returns one row per step output with its row count and location.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity.models import training as ml
from propensity.operators.profile import column_profile
from propensity.operators.reconcile import RECONCILED_COLUMNS, reconcile
from propensity.plans.common import REQUEST_COLUMNS, run_dir, write_and_read, written_requests
from propensity.plans.reconciliation import write_cohorts
from propensity.plans.training import (
    holdout_quality,
    score_batch_forest,
    score_batch_logistic,
    train_forest,
    train_logistic,
)
from propensity.sources import tables, uploads

LEAD_PROFILE = ["user_id", "gender", "age", "estimated_salary", "purchased"]
PREDICTION_PROFILE = ["user_id", "gender", "age", "estimated_salary", "predicted"]


def purchase_prediction_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run, uploads to cohorts; one row per written output with its size."""
    out = run_dir(spark, "end_to_end")
    results: list[tuple[str, int, str]] = []

    def record(step: str, df: DataFrame, path: str) -> DataFrame:
        written = write_and_read(df, path)
        results.append((step, written.count(), path))
        return written

    classified = uploads.classify_lines(tables.csv_lines(spark, data_dir))
    classified = record("classified_upload_lines", classified, f"{out}/uploads/classified")
    for kind in uploads.KINDS:
        record(f"landing_{kind}", uploads.loaded_rows(classified, kind), f"{out}/uploads/landing_{kind}")
    record("quarantine", uploads.quarantined(classified), f"{out}/uploads/quarantine")

    logistic = train_logistic(spark, data_dir)
    forest = train_forest(spark, data_dir)
    for name, trained in (("logistic", logistic), ("forest", forest)):
        record(f"holdout_quality_{name}", holdout_quality(trained), f"{out}/quality/{name}")

    leads = tables.leads(spark, data_dir)
    record("profile_leads", column_profile(leads, LEAD_PROFILE, ["gender"]), f"{out}/profiles/leads")
    requests, not_scored = written_requests(spark, data_dir, f"{out}/predictions")
    record("requests_not_scored", not_scored, f"{out}/predictions/not_scored")
    for name, trained in (("logistic", logistic), ("forest", forest)):
        scored = ml.score(trained.model, requests).select(*REQUEST_COLUMNS, "prob_buy", "predicted")
        scored = record(f"predictions_{name}", scored, f"{out}/predictions/{name}")
        profile = column_profile(scored, PREDICTION_PROFILE, ["gender"])
        record(f"profile_predictions_{name}", profile, f"{out}/profiles/predictions_{name}")

        reconciled = record(f"reconciled_{name}", reconcile(leads, scored), f"{out}/reconciled/{name}")
        for side, path in write_cohorts(reconciled, f"{out}/cohorts/{name}").items():
            results.append((f"cohort_{side}_{name}", spark.read.parquet(path).count(), path))
        profile = column_profile(reconciled, RECONCILED_COLUMNS, ["gender"])
        record(f"profile_reconciled_{name}", profile, f"{out}/profiles/reconciled_{name}")

    schema = T.StructType(
        [
            T.StructField("step", T.StringType()),
            T.StructField("rows", T.LongType()),
            T.StructField("path", T.StringType()),
        ]
    )
    return spark.createDataFrame(results, schema)


def profile_whole_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profiles of the leads, and of both trained models' predictions and reconciled rows."""
    leads = tables.leads(spark, data_dir)

    def profile(stage: str, model: str, rows: DataFrame, columns: list[str]) -> DataFrame:
        return column_profile(rows, columns, ["gender"]).select(F.lit(stage).alias("stage"), F.lit(model).alias("model"), "*")

    profiles = [profile("input", "none", leads, LEAD_PROFILE)]
    for name, score in (("logistic", score_batch_logistic), ("forest", score_batch_forest)):
        predictions = score(spark, data_dir)
        profiles.append(profile("predictions", name, predictions, PREDICTION_PROFILE))
        profiles.append(profile("reconciled", name, reconcile(leads, predictions), RECONCILED_COLUMNS))
    return reduce(DataFrame.unionByName, profiles)
