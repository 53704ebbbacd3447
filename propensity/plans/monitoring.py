"""Monitoring: do the prospects sent for scoring still look like the training leads?

For each dealer and month of request time, the population stability index
(PSI) compares the distribution of each model input over the chosen, scorable
requests with its distribution over the training leads: age and salary by
training deciles, gender by the training dictionary's codes. PSI sums
(p - q) ln(p / q) over buckets, with p the request share and q the training
share, both floored at 1e-4; above 0.2 is commonly read as a real shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity.functions.timeparts import utc_date
from propensity.models.features import training_side, usable_leads
from propensity.operators.indexing import encode
from propensity.operators.requests import SCORING_COLUMNS, chosen_requests, scorable
from propensity.plans.leads import training_dictionary
from propensity.sources import tables

FLOOR = 1e-4
DRIFT = 0.2
# What chance alone seldom adds to the PSI, times the number of requests: mean plus two
# standard deviations of a chi-square variable with nine degrees of freedom.
CHANCE = 17.5
DECILES = [0.1 * i for i in range(1, 10)]


def _bucket(value: Column, edges: list[float]) -> Column:
    """Index of the decile a value falls in: the number of edges below it."""
    out = F.lit(0)
    for e in edges:
        out = out + F.when(value > F.lit(float(e)), 1).otherwise(0)
    return out


def _bucketed(df: DataFrame, age_edges, salary_edges, dictionary) -> DataFrame:
    buckets = F.array(
        F.struct(F.lit("age").alias("feature"), _bucket(F.col("age"), age_edges).alias("bucket")),
        F.struct(
            F.lit("estimated_salary").alias("feature"), _bucket(F.col("estimated_salary"), salary_edges).alias("bucket")
        ),
        F.struct(F.lit("gender").alias("feature"), encode(F.col("gender"), dictionary).cast("int").alias("bucket")),
    )
    return df.withColumn("_b", F.explode(buckets)).select("*", "_b.feature", "_b.bucket").drop("_b")


def decile_edges(train: DataFrame) -> tuple[list[float], list[float]]:
    """Approximate decile edges of age and salary over training rows (nine each)."""
    edges = train.agg(
        F.percentile_approx(F.col("age").cast("double"), DECILES, 10_000).alias("age"),
        F.percentile_approx(F.col("estimated_salary").cast("double"), DECILES, 10_000).alias("salary"),
    ).first()
    return list(edges["age"] or []), list(edges["salary"] or [])


def lead_drift_by_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of age, salary and gender per dealer and month against training leads.

    ``drifted`` flags dealer-months whose largest PSI exceeds 0.2 by more than
    chance explains for their number of requests.
    """
    leads = tables.leads(spark, data_dir)
    train = training_side(usable_leads(leads))
    dictionary = training_dictionary(leads)
    age_edges, salary_edges = decile_edges(train)

    reference = (
        _bucketed(train, age_edges, salary_edges, dictionary)
        .groupBy("feature", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    reference = reference.withColumn(
        "q", F.greatest(F.col("n") / F.sum("n").over(Window.partitionBy("feature")), F.lit(FLOOR))
    )
    # Sum over all training buckets of the PSI term of a bucket a group never hits (p at the floor).
    missing_term = (F.col("q") - FLOOR) * F.log(F.col("q") / FLOOR)
    unseen = reference.groupBy("feature").agg(F.sum(missing_term).alias("unseen"))

    columns = SCORING_COLUMNS + ["dealer_code", "requested_at"]
    requests = scorable(chosen_requests(tables.score_requests(spark, data_dir), columns))
    monthly = requests.withColumn("month", F.trunc(utc_date(F.col("requested_at")), "month"))
    counts = (
        _bucketed(monthly, age_edges, salary_edges, dictionary)
        .groupBy("dealer_code", "month", "feature", "bucket")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    group = ["dealer_code", "month", "feature"]
    shares = counts.withColumn("p", F.greatest(F.col("m") / F.sum("m").over(Window.partitionBy(*group)), F.lit(FLOOR)))
    # Reference tables hold at most a few dozen rows (buckets x three features).
    with_q = shares.join(F.broadcast(reference.select("feature", "bucket", "q")), ["feature", "bucket"], "left")
    q = F.coalesce(F.col("q"), F.lit(FLOOR))
    seen_in_reference = F.col("q").isNotNull()
    term = (F.col("p") - q) * F.log(F.col("p") / q) - F.when(
        seen_in_reference, (q - FLOOR) * F.log(q / FLOOR)
    ).otherwise(0.0)
    psi = (
        with_q.groupBy(*group)
        .agg(F.sum(term).alias("partial"), F.sum("m").alias("requests"))
        .join(F.broadcast(unseen), "feature")
        .withColumn("psi", F.col("partial") + F.col("unseen"))
    )
    wide = psi.groupBy("dealer_code", "month").agg(
        F.max("requests").cast("long").alias("requests"),
        F.max(F.when(F.col("feature") == "age", F.col("psi"))).alias("psi_age"),
        F.max(F.when(F.col("feature") == "estimated_salary", F.col("psi"))).alias("psi_salary"),
        F.max(F.when(F.col("feature") == "gender", F.col("psi"))).alias("psi_gender"),
    )
    worst = F.greatest("psi_age", "psi_salary", "psi_gender")
    return wide.withColumn("drifted", worst > DRIFT + CHANCE / F.col("requests"))
