"""Typed column profiles: count, mean, sample deviation, min and max.

All columns are profiled in a single aggregation (one pass, partial
aggregation on every executor), then the one result row is unpivoted with
``stack`` into one row per column. Text columns get code-point min and max and
no mean; numbers get their extremes as doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["column_name", "value_count", "mean", "stddev", "min_num", "max_num", "min_text", "max_text"]


def column_profile(df: DataFrame, columns: Sequence[str], text_columns: Sequence[str] = ()) -> DataFrame:
    """One row per column in ``columns``; those in ``text_columns`` are text."""
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs.append(F.count(col).alias(f"n{i}"))
        if c in text_columns:
            aggs += [F.min(col).alias(f"lo{i}"), F.max(col).alias(f"hi{i}")]
        else:
            num = col.cast("double")
            aggs += [
                F.avg(num).alias(f"mean{i}"),
                F.stddev_samp(num).alias(f"sd{i}"),
                F.min(num).alias(f"lo{i}"),
                F.max(num).alias(f"hi{i}"),
            ]
    one = df.agg(*aggs)
    parts = []
    for i, c in enumerate(columns):
        name = "'" + c.replace("'", "\\'") + "'"
        if c in text_columns:
            parts.append(
                f"{name}, n{i}, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), "
                f"CAST(NULL AS DOUBLE), CAST(lo{i} AS STRING), CAST(hi{i} AS STRING)"
            )
        else:
            parts.append(
                f"{name}, n{i}, mean{i}, sd{i}, lo{i}, hi{i}, CAST(NULL AS STRING), CAST(NULL AS STRING)"
            )
    stacked = f"stack({len(columns)}, {', '.join(parts)}) AS ({', '.join(PROFILE_COLUMNS)})"
    return one.select(F.expr(stacked)).select(
        F.col("column_name").cast("string"),
        F.col("value_count").cast("long"),
        *[F.col(c).cast("double") for c in ("mean", "stddev", "min_num", "max_num")],
        F.col("min_text").cast("string"),
        F.col("max_text").cast("string"),
    )
