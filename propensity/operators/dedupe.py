"""Keep one row per key: the latest version by a list of ordering columns.

Two plans, same result:

* ``aggregate`` (default, for keys that can be hot): ``max(struct(order...,
  rest...))`` per key. Partial aggregation collapses repeated keys before the
  shuffle, so a key holding a third of all rows costs one small row per map
  task, not a third of the data in one reducer.
* ``window`` (for keys that are nearly unique, such as request ids): one
  shuffle by key and ``row_number`` over a reduce-side sort. There is nothing
  to combine map-side, so this skips the map-side sort the struct aggregate
  needs, and unused columns are pruned from the scan.

Both order nulls lowest and break exact ties on the remaining columns, so the
chosen row is deterministic and a retried task picks the same one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_aggs: Sequence[Column] = (),
    strategy: str = "aggregate",
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Columns keep their names and order. ``extra_aggs`` are further aggregates
    over the same groups (for example a count of versions), appended at the
    end; they need the ``aggregate`` strategy.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    if strategy == "window":
        if extra_aggs:
            raise ValueError("extra aggregates need the aggregate strategy")
        ranking = [F.col(c).desc_nulls_last() for c in order + rest]
        w = Window.partitionBy(*keys).orderBy(*ranking)
        return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_latest")
    grouped = df.groupBy(*keys).agg(F.max(packed).alias("_latest"), *extra_aggs)
    extra_names = [c for c in grouped.columns if c not in keys and c != "_latest"]
    return grouped.select(
        *[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in df.columns],
        *[F.col(c) for c in extra_names],
    )
