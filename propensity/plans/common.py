"""Building blocks shared by the jobs: deployed-model predictions and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.models import deployed
from propensity.operators.joins import hot_keys
from propensity.operators.requests import SCORING_COLUMNS, chosen_requests, not_scorable, scorable
from propensity.sources import tables
from propensity.storage import new_run_dir

DEFAULT_LOGISTIC = "lr_2class_v2"
DEFAULT_FOREST = "rf_3class_v1"
DEPLOYED_LOGISTIC_MODELS = ("lr_3class_v1", "lr_2class_v2", "lr_2class_v3")
DEPLOYED_MODELS = DEPLOYED_LOGISTIC_MODELS + (DEFAULT_FOREST,)

REQUEST_COLUMNS = ["request_id", "batch_id", "user_id", "gender", "age", "estimated_salary"]
SAVED_PREDICTION_COLUMNS = [
    "request_id",
    "batch_id",
    "user_id",
    "model_id",
    "gender_code",
    "prob_buy",
    "predicted_class",
    "predicted",
]


def _with_true_class(df: DataFrame, model) -> DataFrame:
    """Add true_class, the model's class code of purchased, when df has labels."""
    if "purchased" not in df.columns:
        return df
    return df.withColumn("true_class", deployed.class_index_of(F.col("purchased"), model.class_values))


def apply_logistic(df: DataFrame, model: deployed.DeployedLogistic) -> DataFrame:
    """``df`` plus model_id, gender_code, probability, prob_buy, predicted_class, predicted.

    Labelled rows also get true_class, the model's code of their purchased value.
    """
    scored = _with_true_class(df, model).withColumn("model_id", F.lit(model.model_id)).withColumn(
        "gender_code", deployed.gender_code(model, F.col("gender"))
    )
    cols = deployed.logistic_columns(model, F.col("age"), F.col("estimated_salary"), F.col("gender_code"))
    return scored.withColumns(cols)


def apply_forest(df: DataFrame, model: deployed.DeployedForest) -> DataFrame:
    """``df`` plus model_id, gender_code, votes, prob_buy, predicted_class, predicted."""
    coded = _with_true_class(df, model).withColumn("model_id", F.lit(model.model_id)).withColumn(
        "gender_code", deployed.gender_code(model, F.col("gender"))
    )
    with_votes = coded.withColumn(
        "votes", deployed.forest_votes(model, F.col("age"), F.col("estimated_salary"), F.col("gender_code"))
    )
    return with_votes.withColumns(deployed.forest_columns(F.col("votes"), model))


def load_logistic(spark: SparkSession, data_dir: str, model_id: str) -> deployed.DeployedLogistic:
    return deployed.load_logistic(
        tables.model_weights(spark, data_dir), tables.category_codes(spark, data_dir), model_id
    )


def load_forest(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_FOREST) -> deployed.DeployedForest:
    return deployed.load_forest(
        tables.forest_nodes(spark, data_dir), tables.category_codes(spark, data_dir), model_id
    )


def saved_logistic_predictions(
    spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC
) -> DataFrame:
    """Chosen, scorable requests scored by a deployed logistic model (all columns)."""
    model = load_logistic(spark, data_dir, model_id)
    return apply_logistic(scorable(chosen_requests(tables.score_requests(spark, data_dir), SCORING_COLUMNS)), model)


def saved_forest_predictions(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_FOREST) -> DataFrame:
    model = load_forest(spark, data_dir, model_id)
    return apply_forest(scorable(chosen_requests(tables.score_requests(spark, data_dir), SCORING_COLUMNS)), model)


def all_deployed_predictions(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    """``df`` scored by every deployed model, one row per input row and model.

    Columns of ``df`` plus model_id, prob_buy, predicted_class and predicted.
    """
    keep = df.columns + ["model_id", "prob_buy", "predicted_class", "predicted"]
    if "purchased" in df.columns:
        keep.append("true_class")
    parts = [apply_logistic(df, load_logistic(spark, data_dir, m)).select(*keep) for m in DEPLOYED_LOGISTIC_MODELS]
    parts.append(apply_forest(df, load_forest(spark, data_dir)).select(*keep))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hot_users(spark: SparkSession, table: DataFrame) -> dict:
    """Customers holding a large share of a table's rows (such as walk-ins).

    Found from a sample of the table's files, reading the key column only;
    the estimated rows per customer are scaled up to the whole table.
    """
    sample = tables.sample_files(spark, table).select("user_id")
    total, sampled = table.count(), sample.count()
    return hot_keys(sample, "user_id", sample_fraction=1.0, scale=total / max(sampled, 1))


def hot_request_users(spark: SparkSession, data_dir: str) -> dict:
    """Customers holding a large share of scoring requests."""
    return hot_users(spark, tables.score_requests(spark, data_dir))


def written_requests(spark: SparkSession, data_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The latest delivery of every request: those that can be scored, and those that lack age or salary.

    They are chosen and written once; both results read what was written.
    """
    chosen = chosen_requests(tables.score_requests(spark, data_dir), SCORING_COLUMNS)
    chosen = write_and_read(chosen, f"{folder}/requests")
    return scorable(chosen), not_scorable(chosen)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_dir(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)
