"""Keyed tables kept as a commit log, merged on read, with snapshots.

A merge appends its rows as one numbered commit. Every try at a commit has a
folder of its own, and readers take the last one that was finished. So a write
that stops midway is never seen, and a retried batch or a replayed stream epoch
never doubles rows. Readers reduce the log to one row per key with an aggregation
(see ``dedupe.latest_per_key``), which combines map-side. Appends cost only
the size of the new batch, however large the table grows.

So that reads do not grow with the number of commits, ``compact`` writes the
reduced table as a snapshot that covers every commit up to the newest one;
later reads take the newest snapshot plus only the commits after it. Nothing is
ever deleted or overwritten: older commits and snapshots stay until an
operator's retention policy removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity.storage import finished_writes

COMMIT = "commit"


class CommitLog:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows = f"{self.path}/rows"
        self.snapshots = f"{self.path}/snapshots"
        self.schema = schema

    def append(self, rows: DataFrame, commit: int) -> None:
        """Write ``rows`` as commit number ``commit``; they take the place of an earlier try."""
        rows.write.parquet(f"{self.rows}/{COMMIT}={commit:012d}/try=t{uuid.uuid4().hex}")

    def _finished(self, folder: str) -> dict[int, str]:
        """The finished writes below ``folder`` by commit number; of several tries the last one."""
        found = finished_writes(self.spark, f"{folder}/{COMMIT}=*/try=*")
        return {int(path.rsplit(f"/{COMMIT}=", 1)[1].split("/")[0]): path for path in found}

    def next_commit(self) -> int:
        """The number after the largest one in use."""
        return max(self._finished(self.rows), default=-1) + 1

    def read(self, with_commit: bool = False) -> DataFrame:
        """All committed rows (and the commit number when asked)."""
        snapshots = self._finished(self.snapshots)
        upto = max(snapshots, default=-1)
        newer = [path for commit, path in self._finished(self.rows).items() if commit > upto]
        parts = [self.spark.read.parquet(snapshots[upto])] if snapshots else []
        if newer:
            rows = self.spark.read.option("basePath", self.rows).parquet(*newer)
            parts.append(rows.withColumn(COMMIT, F.col(COMMIT).cast("long")).drop("try"))
        if not parts:
            if self.schema is None:
                raise FileNotFoundError(self.path)
            parts = [self.spark.createDataFrame([], self.schema).withColumn(COMMIT, F.lit(0).cast("long"))]
        df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return df if with_commit else df.drop(COMMIT)

    def compact(self, reduce: Callable[[DataFrame], DataFrame]) -> int | None:
        """Snapshot ``reduce`` of the rows (with their commit numbers) so far.

        ``reduce`` must keep the ``commit`` column and be idempotent, such as
        keeping the latest row per key. Returns the commit the snapshot covers.
        """
        upto = self.next_commit() - 1
        if upto < 0:
            return None
        reduced = reduce(self.read(with_commit=True))
        reduced.write.parquet(f"{self.snapshots}/{COMMIT}={upto:012d}/try=t{uuid.uuid4().hex}")
        return upto
