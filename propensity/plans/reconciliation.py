"""Reconcile deployed-model predictions with lead labels, and what follows.

The reconciled table (distinct customer rows with label and prediction) is
the project's final table. It is written once, and the cohorts, profiles and
conflict report are derived from the written rows, so they all describe the
same rows and none of them recomputes the scoring and the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators.profile import column_profile
from propensity.operators.reconcile import RECONCILED_COLUMNS, cohort, pair_predictions, reconcile
from propensity.operators.joins import skew_safe_join, tasks_for
from propensity.plans import common
from propensity.plans.common import DEFAULT_LOGISTIC, run_dir, write_and_read
from propensity.sources import tables

PREDICTIONS_VIEW = "Scored_Requests"


def reconciled_rows(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Distinct (user, attributes, label, prediction) rows, not yet written."""
    predictions = common.saved_logistic_predictions(spark, data_dir, model_id)
    return reconcile(tables.leads(spark, data_dir), predictions)


def write_cohorts(reconciled: DataFrame, folder: str) -> dict[str, str]:
    """Write buyers (purchased = 1) and non-buyers (purchased = 0) to their own folders."""
    paths = {"buyers": f"{folder}/buyers", "non_buyers": f"{folder}/non_buyers"}
    cohort(reconciled, "purchased", 1).write.mode("overwrite").parquet(paths["buyers"])
    cohort(reconciled, "purchased", 0).write.mode("overwrite").parquet(paths["non_buyers"])
    return paths


def reconcile_saved_predictions(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """The final table, written, with both cohorts written from the same rows."""
    out = run_dir(spark, "reconciled")
    written = write_and_read(reconciled_rows(spark, data_dir, model_id), f"{out}/reconciled")
    write_cohorts(written, f"{out}/cohorts")
    return written


def _cohort_query(spark: SparkSession, data_dir: str, model_id: str, name: str) -> DataFrame:
    out = run_dir(spark, "cohorts")
    written = write_and_read(reconciled_rows(spark, data_dir, model_id), f"{out}/reconciled")
    paths = write_cohorts(written, out)
    return spark.read.parquet(paths[name]).select(*RECONCILED_COLUMNS)


def cohort_buyers(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Reconciled customers who bought, whatever the model predicted (written)."""
    return _cohort_query(spark, data_dir, model_id, "buyers")


def cohort_non_buyers(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Reconciled customers who did not buy, whatever the model predicted (written)."""
    return _cohort_query(spark, data_dir, model_id, "non_buyers")


def cohort_predicted_buyers(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Reconciled customers the model predicts will buy, with their known outcome."""
    return cohort(reconciled_rows(spark, data_dir, model_id), "predicted", 1)


def export_cohorts(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Write both cohorts to their own folders and report their sizes, read back."""
    out = run_dir(spark, "export_cohorts")
    written = write_and_read(reconciled_rows(spark, data_dir, model_id), f"{out}/reconciled")
    paths = write_cohorts(written, f"{out}/cohorts")
    sizes = [
        spark.read.parquet(path).agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col("predicted") == 1, 1).otherwise(0)).cast("long").alias("predicted_buyers"),
        ).select(F.lit(name).alias("cohort"), "rows", F.coalesce("predicted_buyers", F.lit(0)).alias("predicted_buyers"))
        for name, path in paths.items()
    ]
    return sizes[0].unionByName(sizes[1])


def join_predictions_labels(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Every lead row paired with every predicted request of its customer."""
    predictions = common.saved_logistic_predictions(spark, data_dir, model_id)
    hot = common.hot_request_users(spark, data_dir)
    return pair_predictions(tables.leads(spark, data_dir), predictions, hot=hot)


def conflicting_predictions(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Customers with more than one reconciled row, and why."""
    rows = reconciled_rows(spark, data_dir, model_id)
    per_user = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("predicted").alias("distinct_predictions"),
        F.countDistinct("purchased").alias("distinct_labels"),
    )
    return per_user.where(F.col("rows") > 1)


def unmatched_requests(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Per batch: scored requests with no customer key, or no lead row."""
    predictions = common.saved_logistic_predictions(spark, data_dir, model_id).select(
        "request_id", "batch_id", "user_id"
    )
    leads = tables.leads(spark, data_dir)
    tasks = tasks_for(tables.score_requests(spark, data_dir), leads)
    known = leads.select("user_id").repartition(tasks, "user_id").distinct().withColumn("_known", F.lit(True))
    flagged = skew_safe_join(
        predictions, known, "user_id", how="left", keys=common.hot_request_users(spark, data_dir),
        salt_by=["request_id"], tasks=tasks
    )
    per_batch = flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.sum(F.when(F.col("user_id").isNull(), 1).otherwise(0)).cast("long").alias("null_user"),
        F.sum(F.when(F.col("user_id").isNotNull() & F.col("_known").isNull(), 1).otherwise(0))
        .cast("long")
        .alias("unknown_user"),
    )
    return per_batch.withColumn("matched", F.col("scored") - F.col("null_user") - F.col("unknown_user"))


def project_predictions_view(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Register predictions as a view and select from it by SQL.

    View names resolve case-insensitively, so the lower-case name in the
    query finds the mixed-case view.
    """
    common.saved_logistic_predictions(spark, data_dir, model_id).createOrReplaceTempView(PREDICTIONS_VIEW)
    return spark.sql(
        f"SELECT request_id, user_id, gender, age, estimated_salary, predicted FROM {PREDICTIONS_VIEW.lower()}"
    )


def profile_saved_predictions(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Profile of the request predictions; the mean of predicted is the buyer share."""
    predictions = common.saved_logistic_predictions(spark, data_dir, model_id)
    return column_profile(
        predictions, ["user_id", "gender", "age", "estimated_salary", "predicted"], text_columns=["gender"]
    )


def profile_reconciled(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Profile of the reconciled customer rows."""
    return column_profile(reconciled_rows(spark, data_dir, model_id), RECONCILED_COLUMNS, text_columns=["gender"])
