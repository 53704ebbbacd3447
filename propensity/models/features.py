"""Which lead rows feed a model, and how they become features.

A row can train only when age, estimated_salary and purchased are all known.
Features are age, estimated salary and a gender code, in that order; gender
is coded by a dictionary learned on training rows (see ``operators.indexing``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.functions.splitting import SPLIT_SEED, is_train

FEATURE_COLUMNS = ["age", "estimated_salary", "gender_code"]
LABEL = "label"


def has_features(df: DataFrame) -> Column:
    return F.col("age").isNotNull() & F.col("estimated_salary").isNotNull()


def usable_leads(leads: DataFrame) -> DataFrame:
    """Rows with both numeric features and a known label."""
    return leads.where(has_features(leads) & F.col("purchased").isNotNull())


def rows_left_out(leads: DataFrame) -> DataFrame:
    """Rows that cannot train: a numeric feature or the label is null."""
    return leads.where(~(has_features(leads) & F.col("purchased").isNotNull()))


def training_side(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return df.where(is_train(F.col("user_id"), seed))


def holdout_side(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return df.where(~is_train(F.col("user_id"), seed))


def with_label(df: DataFrame) -> DataFrame:
    """The binary label: purchased as a double, 0.0 or 1.0 by value."""
    return df.withColumn(LABEL, F.col("purchased").cast("double"))
