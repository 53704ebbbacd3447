"""Jobs that apply the deployed models stored as tables.

Models are compiled into column expressions (see ``models.deployed``), so
scoring any number of rows is a projection with no shuffle. Predictions that
must survive the job are written under the shared folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.functions.splitting import is_train
from propensity.models.deployed import logistic_columns
from propensity.models.features import has_features
from propensity.operators.joins import join_small, skew_safe_join
from propensity.operators.metrics import binary_quality
from propensity.operators.requests import SCORING_COLUMNS, chosen_requests, scorable
from propensity.plans import common
from propensity.plans.common import (
    DEFAULT_FOREST,
    DEFAULT_LOGISTIC,
    SAVED_PREDICTION_COLUMNS,
    apply_forest,
    apply_logistic,
    load_forest,
    load_logistic,
    run_dir,
    write_and_read,
)
from propensity.plans.outcomes import latest_outcomes
from propensity.plans.requests import batch_dictionaries
from propensity.sources import tables
from propensity.storage import checkpoint

QUALITY_COLUMNS = ["n", "true_neg", "false_pos", "false_neg", "true_pos", "accuracy", "weighted_f1"]


def score_batch_saved_logistic(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Score every request with a deployed logistic model and write the table.

    Requests not scored for a missing age or salary are written beside it.
    """
    out = run_dir(spark, "saved_logistic_predictions")
    requests, not_scored = common.written_requests(spark, data_dir, out)
    not_scored.write.parquet(f"{out}/not_scored")
    predictions = apply_logistic(requests, load_logistic(spark, data_dir, model_id)).select(*SAVED_PREDICTION_COLUMNS)
    return write_and_read(predictions, f"{out}/predictions")


def score_batch_saved_forest(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_FOREST) -> DataFrame:
    """Score every request with the deployed forest and write the table."""
    predictions = common.saved_forest_predictions(spark, data_dir, model_id).select(
        "request_id", "batch_id", "user_id", "votes", "prob_buy", "predicted_class", "predicted"
    )
    return write_and_read(predictions, f"{run_dir(spark, 'saved_forest_predictions')}/predictions")


def _usable_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    leads = tables.leads(spark, data_dir)
    return leads.where(has_features(leads))


def score_leads_saved_logistic(spark: SparkSession, data_dir: str, model_id: str = "lr_3class_v1") -> DataFrame:
    """Class probabilities of a deployed logistic model for every usable lead row."""
    scored = apply_logistic(_usable_leads(spark, data_dir), load_logistic(spark, data_dir, model_id))
    return scored.select("user_id", "captured_at", "purchased", "gender_code", "probability", "predicted_class")


def score_leads_saved_forest(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_FOREST) -> DataFrame:
    """Summed tree votes of the deployed forest for every usable lead row."""
    scored = apply_forest(_usable_leads(spark, data_dir), load_forest(spark, data_dir, model_id))
    return scored.select("user_id", "captured_at", "purchased", "votes", "predicted_class")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout leads scored by every deployed model, with the true class.

    The true class is each model's class code of the purchased value.
    """
    leads = tables.leads(spark, data_dir)
    holdout = leads.where(
        has_features(leads) & F.col("purchased").isNotNull() & ~is_train(F.col("user_id"))
    ).select("user_id", "gender", "age", "estimated_salary", "purchased", "dealer_code")
    return common.all_deployed_predictions(spark, data_dir, holdout)


def classification_metrics_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy and weighted F1 of each deployed model on holdout."""
    quality = binary_quality(holdout_predictions(spark, data_dir), "true_class", "predicted_class", ["model_id"])
    return quality.select("model_id", *QUALITY_COLUMNS)


def confusion_matrix_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows per model, true class and predicted class."""
    return (
        holdout_predictions(spark, data_dir)
        .groupBy("model_id", "true_class", "predicted_class")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def metrics_by_dealer_saved(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Accuracy and weighted F1 of one deployed model per dealer region."""
    leads = tables.leads(spark, data_dir)
    holdout = leads.where(has_features(leads) & F.col("purchased").isNotNull() & ~is_train(F.col("user_id")))
    scored = apply_logistic(holdout, load_logistic(spark, data_dir, model_id))
    dealers = tables.dealers(spark, data_dir).select("dealer_code", "region")
    with_region = join_small(scored, dealers, "dealer_code", how="left")
    quality = binary_quality(with_region, "true_class", "predicted_class", ["region"])
    return quality.select("region", "n", "buyers", "accuracy", "weighted_f1")


def request_predictions_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen scorable requests scored by every deployed model."""
    requests = scorable(chosen_requests(tables.score_requests(spark, data_dir), SCORING_COLUMNS)).select(
        "request_id", "batch_id", "user_id", "gender", "age", "estimated_salary"
    )
    return common.all_deployed_predictions(spark, data_dir, requests)


def predicted_positive_rate_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scored requests each deployed model predicts as buyers."""
    scored = request_predictions_all_models(spark, data_dir)
    return scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.sum(F.when(F.col("predicted") == 1, 1).otherwise(0)).cast("long").alias("predicted_buyers"),
        (F.sum(F.when(F.col("predicted") == 1, 1).otherwise(0)) / F.count(F.lit(1))).alias("rate"),
        F.avg("prob_buy").alias("mean_prob_buy"),
    )


def prediction_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deployed model's request predictions against the latest known outcome.

    Requests are joined to one outcome row per customer, once, and then scored by
    every model; the walk-in placeholder and other hot customers go through the salted path.
    """
    requests = scorable(chosen_requests(tables.score_requests(spark, data_dir), SCORING_COLUMNS)).select(
        "request_id", "user_id", "gender", "age", "estimated_salary"
    )
    latest = latest_outcomes(tables.outcomes(spark, data_dir)).select("user_id", F.col("purchased").alias("bought"))
    joined = skew_safe_join(
        requests.where(F.col("user_id").isNotNull()), latest, "user_id", how="inner",
        keys=common.hot_request_users(spark, data_dir), salt_by=["request_id"],
    )
    known = checkpoint(joined.select("gender", "age", "estimated_salary", "bought"))
    quality = binary_quality(common.all_deployed_predictions(spark, data_dir, known), "bought", "predicted", ["model_id"])
    return quality.select("model_id", *QUALITY_COLUMNS)


def evaluate_dictionary_swap(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """How codes and predictions change if gender were re-coded per batch.

    The per-batch dictionary is ranked inside each batch by a window
    partitioned by batch_id, so it stays distributed however many batches
    there are; rows meet it through a join on (batch_id, gender).
    """
    model = load_logistic(spark, data_dir, model_id)
    requests = tables.score_requests(spark, data_dir)
    reused = apply_logistic(scorable(chosen_requests(requests, SCORING_COLUMNS)), model)
    batch_dict = batch_dictionaries(requests).select(
        "batch_id", "gender", F.col("batch_code").alias("_refit_code")
    )
    sizes = batch_dict.groupBy("batch_id").agg(F.count(F.lit(1)).cast("double").alias("_refit_k"))
    refit = reused.join(batch_dict, ["batch_id", "gender"], "left").join(sizes, "batch_id", "left")
    refit = refit.withColumn("_refit", F.coalesce("_refit_code", "_refit_k", F.lit(0.0)))
    refit_class = logistic_columns(model, F.col("age"), F.col("estimated_salary"), F.col("_refit"))
    again = refit.withColumn("_refit_class", refit_class["predicted_class"])
    return again.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.sum(F.when(F.col("gender_code") != F.col("_refit"), 1).otherwise(0)).cast("long").alias("changed_code"),
        F.sum(F.when(~F.col("predicted_class").eqNullSafe(F.col("_refit_class")), 1).otherwise(0))
        .cast("long")
        .alias("changed_prediction"),
    )

