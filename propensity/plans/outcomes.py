"""Purchase outcomes learned after scoring, and the label table they update."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators.dedupe import latest_per_key
from propensity.operators.keyed import COMMIT, CommitLog
from propensity.plans.common import run_dir
from propensity.plans.leads import LEAD_COLUMNS, latest_leads
from propensity.sources import tables
from propensity.streaming.runner import append_new_files

OUTCOME_COLUMNS = ["user_id", "outcome_id", "purchased", "price_paid", "source", "recorded_at"]


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row per customer: the latest known outcome and how many were seen.

    Latest is the greatest recorded_at, ties to the greater outcome_id; exact
    repeats of a row change nothing. Unknown (null) outcomes are ignored.
    """
    known = outcomes.where(F.col("purchased").isNotNull()).select(*OUTCOME_COLUMNS)
    latest = latest_per_key(
        known,
        ["user_id"],
        ["recorded_at", "outcome_id"],
        extra_aggs=[F.countDistinct("outcome_id").alias("outcomes_seen")],
    )
    return latest.select(*OUTCOME_COLUMNS, F.col("outcomes_seen").cast("long"))


def latest_outcome_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent known purchase outcome of every customer."""
    return latest_outcomes(tables.outcomes(spark, data_dir))


def merge_labels(latest_lead_rows: DataFrame, latest_outcome_rows: DataFrame) -> DataFrame:
    """Current label per customer: the latest outcome if any, else the lead's."""
    lead = latest_lead_rows.select(
        "user_id", "gender", "age", "estimated_salary", F.col("purchased").alias("_lead_label")
    ).withColumn("_has_lead", F.lit(True))
    outcome = latest_outcome_rows.select("user_id", F.col("purchased").alias("_outcome_label")).withColumn(
        "_has_outcome", F.lit(True)
    )
    both = lead.join(outcome, "user_id", "full_outer")
    has_outcome = F.col("_has_outcome").isNotNull()
    changed = (
        F.col("_has_lead").isNotNull()
        & has_outcome
        & F.col("_lead_label").isNotNull()
        & F.col("_outcome_label").isNotNull()
        & (F.col("_lead_label") != F.col("_outcome_label"))
    )
    return both.select(
        "user_id",
        "gender",
        "age",
        "estimated_salary",
        F.when(has_outcome, F.col("_outcome_label")).otherwise(F.col("_lead_label")).alias("label"),
        F.when(has_outcome, F.lit("outcome")).otherwise(F.lit("lead")).alias("label_source"),
        F.coalesce(changed, F.lit(False)).alias("label_changed"),
    )


def merge_outcomes_into_labels(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Upsert the latest outcomes into the keyed customer label table.

    Lead versions and outcomes that arrived since the last call with the same
    ``state_dir`` are appended to their logs; the label table is rebuilt per key from
    both, so matched users are updated and new users inserted, whatever order they
    arrived in. Each call writes the table as a new commit and returns it.
    """
    folder = state_dir or run_dir(spark, "label_table")
    leads = append_new_files(spark, tables.table_path(data_dir, tables.LEADS), f"{folder}/leads", LEAD_COLUMNS)
    outcomes = append_new_files(
        spark, tables.table_path(data_dir, tables.OUTCOMES), f"{folder}/outcomes", OUTCOME_COLUMNS
    )
    labels = CommitLog(spark, f"{folder}/labels")
    version = labels.next_commit()
    labels.append(merge_labels(latest_leads(leads), latest_outcomes(outcomes)), version)
    return labels.read(with_commit=True).where(F.col(COMMIT) == version).drop(COMMIT)
