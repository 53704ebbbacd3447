"""As-of joins: each row's nearest earlier or later event of the same key.

Rows and events of a key are put in order of time together, and one running
pass carries the last event seen along. That takes one shuffle and no pairs,
however many events a key has. A key with very many events is split: each task
takes a share of them, all of the key's rows see every share, and the nearest of
the events found counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.operators.joins import salts_for

_NULL_KEY_TASKS = 1000


def asof_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    picks: Mapping[str, Column],
    ties: Sequence[str] = (),
    forward: bool = True,
    hot: Mapping | None = None,
) -> DataFrame:
    """``rows`` plus one struct column per pick: the nearest event for which the condition holds.

    ``picks`` maps each new column to its condition on ``events``. An event counts
    if it is strictly later than the row (strictly earlier unless ``forward``). Among
    events of the same time, the one with the smallest ``ties`` columns is taken (the
    greatest unless ``forward``). The column is null where no event counts, as for rows
    without a key or a time. Every row comes back once, repeats included.
    ``hot`` maps keys with very many events to their estimated number.
    """
    salts = {value: salts_for(n) for value, n in (hot or {}).items()}
    n_salts = F.lit(1)
    if salts:
        n_salts = F.coalesce(F.create_map(*[F.lit(x) for pair in salts.items() for x in pair])[F.col(key)], n_salts)
    packed = F.struct(*rows.columns)
    each_salt = F.sequence(F.lit(0), n_salts - 1)
    any_salt = F.array(F.pmod(F.xxhash64(packed), F.lit(_NULL_KEY_TASKS)).cast("int"))
    first = [event_time, *ties]
    event = F.struct(*first, *[c for c in events.columns if c not in first and c != key])
    left = rows.select(
        key,
        F.col(row_time).alias("_time"),
        packed.alias("_row"),
        F.explode(F.when(F.col(key).isNull(), any_salt).otherwise(each_salt)).alias("_salt"),
    )
    right = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        key,
        F.col(event_time).alias("_time"),
        F.pmod(F.xxhash64(*first), n_salts).cast("int").alias("_salt"),
        F.struct(*ties).alias("_ties") if ties else F.lit(0).alias("_ties"),
        *[F.when(condition, event).alias(name) for name, condition in picks.items()],
    )
    both = left.unionByName(right, allowMissingColumns=True)
    is_event = F.col("_row").isNull()  # rows come first, so that events of the same time don't count
    order = [F.desc("_time"), is_event, F.desc("_ties")] if forward else [F.asc("_time"), is_event, F.asc("_ties")]
    so_far = Window.partitionBy(key, "_salt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    carried = [F.last(name, ignorenulls=True).over(so_far).alias(name) for name in picks]
    timed = F.col("_time").isNotNull()
    found = both.select(key, "_row", *carried, timed.alias("_timed")).where("_row IS NOT NULL")
    found = found.withColumns({name: F.when(F.col("_timed"), F.col(name)) for name in picks})
    if salts:
        is_hot = F.coalesce(F.col(key).isin(list(salts)), F.lit(False))
        nearest = F.min if forward else F.max
        merged = found.where(is_hot).groupBy(key, "_row").agg(
            *[nearest(name).alias(name) for name in picks], F.count(F.lit(1)).alias("_seen")
        )
        repeats = F.explode(F.sequence(F.lit(1), (F.col("_seen") / n_salts).cast("int")))
        merged = merged.select("_row", *picks, repeats.alias("_repeat")).drop("_repeat")
        found = found.where(~is_hot).select("_row", *picks).unionByName(merged)
    return found.select("_row.*", *picks)
