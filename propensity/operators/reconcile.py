"""Pair predictions with known labels, the project's final table.

The reconciled table is the set of distinct (customer, attributes, label,
prediction) rows obtained by joining lead rows to predicted requests on the
customer key. Since the join of two duplicate-free sides yields no duplicate
rows, both sides are made distinct *before* the join: a hot customer (the
walk-in placeholder holds a large share of requests) collapses to at most a
few rows per map task instead of multiplying through the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.operators.joins import skew_safe_join

LEAD_ATTRIBUTES = ["user_id", "gender", "age", "estimated_salary", "purchased"]
RECONCILED_COLUMNS = LEAD_ATTRIBUTES + ["predicted"]


def reconcile(leads: DataFrame, predictions: DataFrame) -> DataFrame:
    """Distinct rows of leads joined to predictions on user_id (nulls never match)."""
    lead_rows = leads.select(*LEAD_ATTRIBUTES).where(F.col("user_id").isNotNull()).distinct()
    predicted = predictions.select("user_id", "predicted").where(F.col("user_id").isNotNull()).distinct()
    return lead_rows.join(predicted, on="user_id", how="inner").select(*RECONCILED_COLUMNS)


def pair_predictions(leads: DataFrame, predictions: DataFrame, hot: list | None = None) -> DataFrame:
    """Every lead row with every predicted request of the same customer.

    The output legitimately holds a x r rows for a customer with a lead rows
    and r requests, so hot customers (``hot``, or found from a sample of the
    predictions) are spread over salted tasks.
    """
    lead_rows = leads.select(*LEAD_ATTRIBUTES).where(F.col("user_id").isNotNull())
    predicted = predictions.select("user_id", "request_id", "predicted").where(F.col("user_id").isNotNull())
    paired = skew_safe_join(predicted, lead_rows, "user_id", how="inner", keys=hot, salt_by=["request_id"])
    return paired.select(*LEAD_ATTRIBUTES, "request_id", "predicted")


def cohort(reconciled: DataFrame, column: str, value: int) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (nulls belong to no cohort)."""
    return reconciled.where(F.col(column) == value)
