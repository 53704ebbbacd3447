"""Classification quality from (true class, predicted class) rows.

Everything is conditional counting in one aggregation per group, so the
metrics of any number of models or regions cost one pass. For the two real
classes c in {0, 1}: F1_c = 2 TP_c / (n_c + p_c), where n_c counts rows whose
true class is c and p_c rows predicted c. A prediction of any other class
(such as an empty third class) is wrong for both. Weighted F1 weights F1_c by
n_c / n; a class with no rows contributes 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _count_if(cond: Column, rows: Column) -> Column:
    return F.sum(F.when(cond, rows).otherwise(0)).cast("long")


def _f1(tp: Column, n_c: Column, p_c: Column) -> Column:
    denom = n_c + p_c
    return F.when(denom > 0, 2.0 * tp / denom).otherwise(F.lit(0.0))


def binary_quality(
    df: DataFrame,
    label: str,
    prediction: str,
    groups: Sequence[str] = (),
    rows: str | None = None,
) -> DataFrame:
    """n, confusion counts, accuracy and weighted F1 per group of ``groups``.

    ``rows`` names a column that says how many rows each row stands for.
    """
    y, p = F.col(label), F.col(prediction)
    each = F.col(rows) if rows else F.lit(1)
    counts = df.groupBy(*groups).agg(
        F.coalesce(F.sum(each), F.lit(0)).cast("long").alias("n"),
        _count_if((y == 0) & (p == 0), each).alias("true_neg"),
        _count_if((y == 0) & (p == 1), each).alias("false_pos"),
        _count_if((y == 1) & (p == 0), each).alias("false_neg"),
        _count_if((y == 1) & (p == 1), each).alias("true_pos"),
        _count_if(y == 0, each).alias("_n0"),
        _count_if(y == 1, each).alias("_n1"),
        _count_if(p == 0, each).alias("_p0"),
        _count_if(p == 1, each).alias("_p1"),
    )
    n = F.col("n")
    accuracy = F.when(n > 0, (F.col("true_neg") + F.col("true_pos")) / n)
    weighted = F.when(
        n > 0,
        (
            F.col("_n0") * _f1(F.col("true_neg"), F.col("_n0"), F.col("_p0"))
            + F.col("_n1") * _f1(F.col("true_pos"), F.col("_n1"), F.col("_p1"))
        )
        / n,
    )
    return counts.select(
        *groups,
        "n",
        "true_neg",
        "false_pos",
        "false_neg",
        "true_pos",
        accuracy.cast("double").alias("accuracy"),
        weighted.cast("double").alias("weighted_f1"),
        F.col("_n1").alias("buyers"),
    )


def majority_weighted_f1(n0: int, n1: int) -> float:
    """Weighted F1 of always predicting the more frequent of classes 0 and 1."""
    n = n0 + n1
    if n == 0:
        return 0.0
    m = max(n0, n1)
    return (m / n) * (2.0 * m / (n + m))
