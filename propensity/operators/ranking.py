"""Ranks of rows, overall and within groups, without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.storage import checkpoint

#: Parts into which each group is split for the first round.
PARTS = 200


def top_per_group(df: DataFrame, group: str, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in the given order, numbered from 1 in column ``rank``.

    Each group is dealt into parts by a hash of its rows. The first ``n`` rows of every part are all that
    the second round has to sort, so a group with most of the rows is no burden to any task.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(PARTS))
    for keys in ([F.col(group), part], [F.col(group)]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        df = df.withColumn(rank, place).where(F.col(rank) <= n)
    return df


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with each row's place in the given order, counted from 0 in column ``name``.

    Ranges of the order are sorted on their own; what lies before each range gives its first number. The
    sorted rows are checkpointed, since ranges are drawn from a sample and may differ from one run to the next.
    """
    in_range = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = checkpoint(rows.select("*", F.spark_partition_id().alias("_range"), in_range.alias("_at")))
    ranges = rows.groupBy("_range").count()
    before = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    starts = ranges.select("_range", before.alias("_before"))  # one row per partition
    return rows.join(F.broadcast(starts), "_range").select(*df.columns, (F.col("_before") + F.col("_at")).alias(name))
