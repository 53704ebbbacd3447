"""Train, evaluate, save and reuse the purchase classifiers on leads.

Training rows are usable leads on the training side of the hash split; the
holdout is the rest. The gender dictionary is learned on training rows only
and kept inside the fitted pipeline, so scoring never re-learns it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity.models import training as ml
from propensity.models.features import holdout_side, rows_left_out, training_side, usable_leads, with_label
from propensity.operators.indexing import CategoryDictionary, fit_dictionary
from propensity.operators.metrics import binary_quality
from propensity.operators.profile import column_profile
from propensity.operators.reconcile import RECONCILED_COLUMNS, reconcile
from propensity.operators.requests import SCORING_COLUMNS, chosen_requests, scorable
from propensity.plans.common import REQUEST_COLUMNS, run_dir, write_and_read, written_requests
from propensity.plans.reconciliation import write_cohorts
from propensity.sources import tables

HOLDOUT_COLUMNS = ["train_rows", "holdout_rows", "holdout_buyers", "weighted_f1", "accuracy"]


@dataclass
class TrainedModel:
    """A fitted pipeline, the rows behind it and where it was saved."""

    model: PipelineModel
    dictionary: CategoryDictionary
    train: DataFrame
    holdout: DataFrame
    left_out: int
    path: str | None = None


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, int]:
    leads = tables.leads(spark, data_dir)
    usable = with_label(usable_leads(leads)).select(
        "user_id", "gender", "age", "estimated_salary", "purchased", "label"
    )
    left_out = rows_left_out(leads).count()
    return training_side(usable), holdout_side(usable), left_out


def keep_model(spark: SparkSession, trained: TrainedModel, job: str) -> None:
    """Save the pipeline (dictionary included) and a one-row training summary."""
    folder = run_dir(spark, job)
    trained.path = f"{folder}/model"
    trained.model.write().overwrite().save(trained.path)
    summary = T.StructType(
        [
            T.StructField("rows_left_out_for_nulls", T.LongType()),
            T.StructField("dictionary_size", T.LongType()),
            T.StructField("model_path", T.StringType()),
        ]
    )
    spark.createDataFrame([(trained.left_out, trained.dictionary.size, trained.path)], summary).write.mode(
        "overwrite"
    ).parquet(f"{folder}/training_summary")


def train_logistic(spark: SparkSession, data_dir: str, save: bool = True) -> TrainedModel:
    """Fit the logistic pipeline and keep it (with its dictionary) for scoring."""
    train, holdout, left_out = _split(spark, data_dir)
    dictionary = fit_dictionary(train, "gender")
    trained = TrainedModel(ml.fit_logistic(train, dictionary), dictionary, train, holdout, left_out)
    if save:
        keep_model(spark, trained, "logistic_model")
    return trained


def train_forest(spark: SparkSession, data_dir: str, save: bool = True) -> TrainedModel:
    """Fit the forest pipeline and keep it (with its dictionary) for scoring."""
    train, holdout, left_out = _split(spark, data_dir)
    dictionary = fit_dictionary(train, "gender")
    trained = TrainedModel(ml.fit_forest(train, dictionary), dictionary, train, holdout, left_out)
    if save:
        keep_model(spark, trained, "forest_model")
    return trained


def holdout_quality(trained: TrainedModel) -> DataFrame:
    """One row: train_rows, holdout_rows, holdout_buyers, weighted_f1, accuracy."""
    scored = ml.score(trained.model, trained.holdout)
    quality = binary_quality(scored, "purchased", "predicted")
    train_rows = trained.train.count()
    return quality.select(
        F.lit(train_rows).cast("long").alias("train_rows"),
        F.col("n").alias("holdout_rows"),
        F.col("buyers").alias("holdout_buyers"),
        "weighted_f1",
        "accuracy",
        "true_neg",
        "false_pos",
        "false_neg",
        "true_pos",
    )


def train_evaluate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the elastic-net logistic model and report holdout quality."""
    return holdout_quality(train_logistic(spark, data_dir)).select(*HOLDOUT_COLUMNS)


def train_evaluate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 20-tree forest and report holdout quality."""
    return holdout_quality(train_forest(spark, data_dir)).select(*HOLDOUT_COLUMNS)


def compare_models_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both classifiers on the same split, side by side."""
    parts = []
    for name, trained in (("logistic", train_logistic(spark, data_dir)), ("forest", train_forest(spark, data_dir))):
        parts.append(
            holdout_quality(trained).select(
                F.lit(name).alias("model"),
                "holdout_rows",
                "true_neg",
                "false_pos",
                "false_neg",
                "true_pos",
                "weighted_f1",
                "accuracy",
            )
        )
    return parts[0].unionByName(parts[1])


def fit_logistic_two_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the two-class logistic model, one row per term."""
    trained = train_logistic(spark, data_dir)
    return ml.logistic_terms(spark, trained.model).select("term", "weight")


def fit_logistic_three_class_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-class logistic model: frequency-ordered label codes plus a class for null labels.

    The label is indexed as text by frequency with an extra class for null
    labels (three classes whatever their counts), the gender dictionary is
    learned on all leads, and the model is multinomial.
    """
    leads = tables.leads(spark, data_dir)
    with_numbers = leads.where(F.col("age").isNotNull() & F.col("estimated_salary").isNotNull())
    train = training_side(with_numbers).withColumn("purchased_text", F.col("purchased").cast("string"))
    dictionary = fit_dictionary(leads, "gender")
    label_indexer = StringIndexer(
        inputCol="purchased_text", outputCol="label3", handleInvalid="keep", stringOrderType="frequencyDesc"
    ).fit(train)
    labelled = label_indexer.transform(train)
    model = ml.fit_logistic(labelled, dictionary, family="multinomial", label_col="label3")
    return ml.logistic_terms(spark, model)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of each of the 20 fitted trees; the forest is saved for scoring."""
    return ml.forest_shape(spark, train_forest(spark, data_dir).model)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each input drives the trained forest (impurity decrease, summing to 1)."""
    return ml.forest_importance(spark, train_forest(spark, data_dir).model)


def _score_requests(spark: SparkSession, data_dir: str, trained: TrainedModel, job: str) -> DataFrame:
    out = run_dir(spark, job)
    requests, not_scored = written_requests(spark, data_dir, out)
    not_scored.write.parquet(f"{out}/not_scored")
    scored = ml.score(trained.model, requests).select(*REQUEST_COLUMNS, "prob_buy", "predicted")
    return write_and_read(scored, f"{out}/predictions")


def score_batch_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the trained logistic model and write the table."""
    return _score_requests(spark, data_dir, train_logistic(spark, data_dir), "logistic_predictions")


def score_batch_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the trained forest and write the table."""
    return _score_requests(spark, data_dir, train_forest(spark, data_dir), "forest_predictions")


def _reconcile(spark: SparkSession, data_dir: str, predictions: DataFrame, job: str) -> DataFrame:
    """Write the reconciled rows, and from them both cohorts and the column profile."""
    out = run_dir(spark, job)
    written = write_and_read(reconcile(tables.leads(spark, data_dir), predictions), f"{out}/reconciled")
    write_cohorts(written, f"{out}/cohorts")
    column_profile(written, RECONCILED_COLUMNS, text_columns=["gender"]).write.parquet(f"{out}/profile")
    return written


def reconcile_predictions_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the trained logistic model's predictions with lead labels; cohorts and profile are written."""
    return _reconcile(spark, data_dir, score_batch_logistic(spark, data_dir), "logistic_reconciled")


def reconcile_predictions_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the trained forest's predictions with lead labels; cohorts and profile are written."""
    return _reconcile(spark, data_dir, score_batch_forest(spark, data_dir), "forest_reconciled")


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with the trained model and with its saved-and-reloaded copy."""
    trained = train_logistic(spark, data_dir)
    reloaded = PipelineModel.load(trained.path)
    requests = scorable(chosen_requests(tables.score_requests(spark, data_dir), SCORING_COLUMNS)).select(
        *REQUEST_COLUMNS
    )
    before = ml.score(trained.model, requests).select(
        "request_id", F.col("prob_buy").alias("prob_before"), F.col("predicted").alias("predicted_before")
    )
    after = ml.score(reloaded, requests).select(
        "request_id", F.col("prob_buy").alias("prob_after"), F.col("predicted").alias("predicted_after")
    )
    return before.join(after, "request_id").select(
        "request_id", "prob_before", "prob_after", "predicted_before", "predicted_after"
    )
