"""Reports over scoring requests: per-batch inputs, drift and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators.indexing import rank_within_groups
from propensity.operators.joins import join_small
from propensity.plans.common import DEFAULT_LOGISTIC, load_logistic
from propensity.plans.leads import training_dictionary
from propensity.sources import tables

# The placeholder customer key used for anonymous walk-ins.
WALK_IN_USER = 10000000001


def approx_distinct_users_per_dealer(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Requests and approximate distinct customers per dealer (HyperLogLog++).

    The sketches merge map-side, so a dealer with most of the requests costs
    one small sketch per task.
    """
    requests = tables.score_requests(spark, data_dir)
    return requests.groupBy("dealer_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("distinct_users"),
    )


def batch_feature_summary(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Per batch: rows, distinct requests, nulls, means, unknown genders, walk-ins."""
    requests = tables.score_requests(spark, data_dir)
    known = load_logistic(spark, data_dir, model_id).gender.labels
    listed = F.col("gender").isin(list(known)) if known else F.lit(False)
    unknown = F.when(F.col("gender").isNull() | ~listed, 1).otherwise(0)
    return requests.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("request_id").alias("distinct_requests"),
        F.sum(F.when(F.col("age").isNull(), 1).otherwise(0)).cast("long").alias("null_age"),
        F.sum(F.when(F.col("estimated_salary").isNull(), 1).otherwise(0)).cast("long").alias("null_salary"),
        F.avg("age").alias("mean_age"),
        F.avg("estimated_salary").alias("mean_salary"),
        F.sum(unknown).cast("long").alias("unknown_gender"),
        F.sum(F.when(F.col("user_id") == WALK_IN_USER, 1).otherwise(0)).cast("long").alias("walk_in_rows"),
    )


def batch_dictionaries(requests: DataFrame) -> DataFrame:
    """Gender dictionary of each batch: (batch_id, gender, rows, batch_code)."""
    counts = (
        requests.where(F.col("gender").isNotNull())
        .groupBy("batch_id", "gender")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return rank_within_groups(counts, ["batch_id"], "gender", "batch_code").drop("batch_code_k")


def refit_index_on_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and gender value: training code, batch code, and whether they differ."""
    dictionary = training_dictionary(tables.leads(spark, data_dir))
    train = dictionary.to_frame(spark, "gender").select("gender", F.col("code").alias("train_code"))
    per_batch = batch_dictionaries(tables.score_requests(spark, data_dir))
    joined = join_small(per_batch, train, "gender", how="left")
    train_code = F.coalesce(F.col("train_code"), F.lit(float(dictionary.size)))
    return joined.select(
        "batch_id",
        "gender",
        train_code.alias("train_code"),
        "batch_code",
        (train_code != F.col("batch_code")).alias("changed"),
    )
