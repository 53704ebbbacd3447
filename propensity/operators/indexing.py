"""Category dictionaries: value -> code, most frequent value first.

A dictionary is learned from counts computed on the executors; only the
distinct values and their counts come back to the driver, exactly as MLlib's
``StringIndexer`` does.
Ties in frequency are broken by code-point order of the value, which is also
Spark's string order. Values outside the dictionary, null included, take the
code ``k``, the number of listed values.

Per-group dictionaries (one per scoring batch) stay distributed: a window
partitioned by the group ranks the values of each group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class CategoryDictionary:
    """Listed values in code order, with the row count behind each code."""

    labels: tuple[str, ...]
    counts: tuple[int, ...]

    @property
    def size(self) -> int:
        return len(self.labels)

    def code_of(self, value: str | None) -> float:
        try:
            return float(self.labels.index(value)) if value is not None else float(self.size)
        except ValueError:
            return float(self.size)

    def to_frame(self, spark: SparkSession, value_col: str) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField(value_col, T.StringType()),
                T.StructField("rows", T.LongType()),
                T.StructField("code", T.DoubleType()),
            ]
        )
        rows = [(v, int(n), float(i)) for i, (v, n) in enumerate(zip(self.labels, self.counts))]
        return spark.createDataFrame(rows, schema)


def value_counts(df: DataFrame, col: str, rows: str | None = None) -> DataFrame:
    """Rows per non-null value of ``col``; column ``rows``, if given, says how many each row stands for."""
    each = F.col(rows) if rows else F.lit(1)
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.sum(each).cast("long").alias("rows"))


def fit_dictionary(df: DataFrame, col: str, rows: str | None = None) -> CategoryDictionary:
    """Learn a frequency-ordered dictionary of the non-null values of ``col``."""
    counts = value_counts(df, col, rows).collect()
    ordered = sorted(((r[0], r[1]) for r in counts), key=lambda vc: (-vc[1], vc[0]))
    return CategoryDictionary(tuple(v for v, _ in ordered), tuple(n for _, n in ordered))


def dictionary_from_codes(pairs: Sequence[tuple[str, float]]) -> CategoryDictionary:
    """A dictionary given as (value, code) pairs with codes 0..k-1."""
    ordered = sorted(pairs, key=lambda p: p[1])
    codes = [int(c) for _, c in ordered]
    if codes != list(range(len(codes))):
        raise ValueError("dictionary codes must be 0..k-1 without gaps")
    return CategoryDictionary(tuple(v for v, _ in ordered), tuple(0 for _ in ordered))


def encode(value: Column, dictionary: CategoryDictionary) -> Column:
    """Code of ``value`` under ``dictionary``; unlisted and null values get k."""
    k = F.lit(float(dictionary.size))
    if dictionary.size == 0:
        return k
    mapping = F.create_map(*[x for i, v in enumerate(dictionary.labels) for x in (F.lit(v), F.lit(float(i)))])
    return F.coalesce(F.when(value.isNotNull(), mapping[value]), k)


def rank_within_groups(counts: DataFrame, groups: Sequence[str], value_col: str, code_col: str) -> DataFrame:
    """Code per value inside each group: most rows first, ties by value."""
    w = Window.partitionBy(*groups).orderBy(F.desc("rows"), F.asc(value_col))
    sized = Window.partitionBy(*groups)
    return counts.withColumn(code_col, (F.row_number().over(w) - 1).cast("double")).withColumn(
        f"{code_col}_k", F.count(F.lit(1)).over(sized).cast("double")
    )


def label_index(df: DataFrame, col: str) -> DataFrame:
    """Codes of a label's values, by frequency (ties as text) and by value.

    The input to the ranking is one row per distinct label value, so the
    global window below sorts a handful of rows.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("value", F.col(col).cast("string"))
    by_freq = Window.orderBy(F.desc("rows"), F.asc("value"))
    by_value = Window.orderBy(F.asc(col))
    return counts.select(
        "value",
        "rows",
        (F.row_number().over(by_freq) - 1).cast("double").alias("code_by_frequency"),
        (F.row_number().over(by_value) - 1).cast("double").alias("code_by_value"),
    )
