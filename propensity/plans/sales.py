"""What predictions are for: whom dealers should call, and what they can expect to sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.functions.timeparts import utc_date
from propensity.models.features import has_features
from propensity.operators.asof import asof_join
from propensity.operators.dedupe import latest_per_key
from propensity.operators.ranking import top_per_group
from propensity.plans.common import DEFAULT_LOGISTIC, apply_logistic, hot_users, load_logistic
from propensity.plans.leads import latest_leads
from propensity.plans.outcomes import latest_outcomes, merge_labels
from propensity.plans.requests import WALK_IN_USER
from propensity.sources import tables

#: Which of a customer's requests is the latest, by these columns in turn.
REQUEST_ORDER = ["requested_at", "received_at", "request_id", "batch_id"]
FEATURES = ["age", "estimated_salary", "gender"]


def _named_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of customers known by name that can be scored."""
    requests = tables.score_requests(spark, data_dir)
    return requests.where(has_features(requests) & (F.col("user_id") != WALK_IN_USER)).select(
        "user_id", "dealer_code", *REQUEST_ORDER, *FEATURES
    )


def prospects_to_call(spark: SparkSession, data_dir: str, n: int = 100, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """The ``n`` likeliest buyers of every dealer who are not known to have bought, best first.

    A customer is on the list of the dealer who asked for a score last.
    """
    prospects = latest_per_key(_named_prospects(spark, data_dir), ["user_id"], [*REQUEST_ORDER, "dealer_code", *FEATURES])
    labels = merge_labels(latest_leads(tables.leads(spark, data_dir)), latest_outcomes(tables.outcomes(spark, data_dir)))
    open_prospects = prospects.join(labels.where("label = 1").select("user_id"), "user_id", "left_anti")
    scored = apply_logistic(open_prospects, load_logistic(spark, data_dir, model_id)).select(
        "dealer_code", "user_id", "request_id", "gender", "age", "estimated_salary", "prob_buy"
    )
    best_first = [F.desc(F.round("prob_buy", 9)), F.asc("user_id")]
    ranked = top_per_group(scored, "dealer_code", best_first, n)
    return ranked.select("dealer_code", "rank", "user_id", "request_id", "gender", "age", "estimated_salary", "prob_buy")


def sales_forecast_by_dealer(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Per dealer and month: buyers that the model led to expect, buyers that followed, and what they paid.

    Expected and actual buyers are counted over the same prospects, those with a later outcome.
    """
    month = F.trunc(utc_date(F.col("requested_at")), "month")
    requests = _named_prospects(spark, data_dir).withColumn("month", month)
    prospects = latest_per_key(requests, ["dealer_code", "month", "user_id"], [*REQUEST_ORDER, *FEATURES])
    scored = apply_logistic(prospects, load_logistic(spark, data_dir, model_id)).select(
        "dealer_code", "month", "user_id", "requested_at", "prob_buy"
    )
    outcomes = tables.outcomes(spark, data_dir)
    followed = asof_join(
        scored,
        outcomes.where("purchased IS NOT NULL").select("user_id", "recorded_at", "outcome_id", "purchased", "price_paid"),
        key="user_id",
        row_time="requested_at",
        event_time="recorded_at",
        picks={"outcome": F.lit(True), "sale": F.col("purchased") == 1},
        ties=["outcome_id"],
        hot=hot_users(spark, outcomes),
    )
    known = F.col("outcome").isNotNull()
    return followed.groupBy("dealer_code", "month").agg(
        F.count(F.lit(1)).alias("prospects"),
        F.count_if(known).alias("known"),
        F.sum(F.when(known, F.col("prob_buy")).otherwise(0.0)).alias("expected_buyers"),
        F.count("sale").alias("actual_buyers"),
        F.sum(F.coalesce("sale.price_paid", F.lit(0.0))).alias("sales"),
    )
