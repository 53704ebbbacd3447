"""Joins that stay safe when one side is small or one key is hot.

``join_small`` broadcasts the small side only after counting it, and falls back
to a shuffle join beyond the bound. ``skew_safe_join`` finds hot keys on the
large side from a sample, joins their rows through a salted join that spreads
one key over many tasks, and joins all other keys normally. Neither drops,
caps or samples result rows: sampling only decides which path a key takes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join will broadcast after counting it.
BROADCAST_MAX_ROWS = 1_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join with ``small`` broadcast when it has at most ``max_rows`` rows."""
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)


# Rows one salted task should receive, and the most salts one key may get.
ROWS_PER_TASK = 2_000_000
MAX_SALTS = 10_000
# Rows of both sides that a task sorts in a join whose number of tasks is set.
SORTED_ROWS_PER_TASK = 500_000


def hot_keys(
    df: DataFrame,
    key: str,
    min_share: float = 0.01,
    sample_fraction: float = 0.05,
    seed: int = 17,
    scale: float = 1.0,
) -> dict:
    """Keys holding at least ``min_share`` of the rows of ``df``, with estimated rows.

    Pass the cheapest frame that has the key's distribution, ideally the raw
    key column of a table (or a sample of its files, with ``scale`` the
    inverse of the fraction of rows it holds): its row count then comes from
    Parquet metadata and the scan reads one column. At most ``1 / min_share``
    keys can qualify, so the collected result is bounded.
    """
    total = df.count()
    if total == 0:
        return {}
    threshold = max(2.0, min_share * total * sample_fraction)
    sample = df.select(key).where(F.col(key).isNotNull())
    if sample_fraction < 1.0:
        sample = sample.sample(fraction=sample_fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= threshold)
    rows = counts.orderBy(F.desc("rows")).limit(int(1 / min_share)).collect()
    return {r[0]: r[1] * scale / sample_fraction for r in rows}


def salts_for(estimated_rows: float, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Number of salted tasks a key of ``estimated_rows`` rows is spread over."""
    return int(min(MAX_SALTS, max(2, math.ceil(estimated_rows / rows_per_task))))


def tasks_for(*tables: DataFrame, rows_per_task: int = SORTED_ROWS_PER_TASK) -> int:
    """Tasks for a join of these tables, so that each gets about ``rows_per_task`` rows however large they are.

    Left to itself, Spark merges tasks by their compressed bytes, and narrow rows compress to very few.
    """
    rows = sum(table.count() for table in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def skew_safe_join(
    large: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    min_share: float = 0.01,
    keys: dict | list | None = None,
    salt_by: Sequence[str] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    tasks: int | None = None,
) -> DataFrame:
    """``large`` joined to ``other`` on ``key`` with hot keys of ``large`` salted.

    ``how`` is 'inner' or 'left' (rows of ``large`` kept). ``keys`` maps hot
    keys to their estimated rows (a list means 32 salts each); by default hot
    keys are found from a sample of ``large``. Each hot key's rows are spread
    over enough salts that a task receives about ``rows_per_task`` rows, by a
    hash of ``salt_by`` (default: the whole row), which is stable under task
    retries; the matching rows of ``other`` are copied to every salt of their
    key. Rows of ``large`` without a key match nothing and are spread likewise.
    All other keys join normally, in ``tasks`` tasks if given (see ``tasks_for``).
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports 'inner' and 'left'")
    hot = hot_keys(large, key, min_share=min_share) if keys is None else keys
    dealt = (lambda df: df.repartition(tasks, key)) if tasks else (lambda df: df)
    if not hot:
        return dealt(large).join(other, on=key, how=how)
    if not isinstance(hot, dict):
        hot = {k: 32 * rows_per_task for k in hot}
    salts = {k: salts_for(n, rows_per_task) for k, n in hot.items()}
    is_hot = F.col(key).isin(list(salts))
    count_of = F.create_map(*[x for k, n in salts.items() for x in (F.lit(k), F.lit(n))])[F.col(key)]
    cold = dealt(large.where(~is_hot)).join(other.where(~is_hot), on=key, how=how)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in (salt_by or large.columns)]), F.coalesce(count_of, F.lit(MAX_SALTS))).cast("int")
    large_hot = large.where(is_hot | F.col(key).isNull()).withColumn("_salt", salt)
    other_hot = other.where(is_hot).withColumn("_salt", F.explode(F.sequence(F.lit(0), count_of - 1)))
    warm = large_hot.join(other_hot, on=[key, "_salt"], how=how).drop("_salt")
    return cold.unionByName(warm)
