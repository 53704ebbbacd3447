"""Landing tables of dealer uploads that arrive as raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators.keyed import COMMIT, CommitLog
from propensity.sources import uploads


class UploadLanding:
    """Typed rows per kind of upload, and the lines that don't load with their reasons.

    An upload's lines may come in several batches and in any order. The headers seen so
    far are kept, and lines that come before their file's header wait for it. Those that
    still wait when a run ends count as quarantined until their header arrives.
    """

    def __init__(self, spark: SparkSession, folder: str, kinds: tuple[str, ...] = tuple(uploads.KINDS)):
        self.spark = spark
        self.landing = {kind: CommitLog(spark, f"{folder}/landing_{kind}") for kind in kinds}
        self.quarantine = CommitLog(spark, f"{folder}/quarantine")
        self.headers = CommitLog(spark, f"{folder}/headers")
        self.waiting = CommitLog(spark, f"{folder}/waiting")
        self.headless = CommitLog(spark, f"{folder}/quarantine_without_header")

    def on_batch(self, lines: DataFrame, epoch: int) -> None:
        lines = lines.where(uploads.file_kind(F.col("file_name")).isin(list(self.landing)))
        self.headers.append(uploads.headers(lines), epoch)
        first = F.min(F.struct(COMMIT, "kind", "valid")).alias("first")
        known = self.headers.read(with_commit=True).groupBy("file_name").agg(first).select("file_name", "first.*")

        ready = lines.where(F.col("line_no") > 1)
        early = ready.join(known, "file_name", "left_anti")
        if not early.select("file_name").isEmpty():
            self.waiting.append(early, epoch)
            ready = ready.join(known, "file_name", "left_semi")
        if self.waiting.next_commit():
            earlier = self.waiting.read(with_commit=True).where(F.col(COMMIT) < epoch).drop(COMMIT)
            ready = ready.unionByName(earlier.join(known.where(F.col(COMMIT) == epoch), "file_name", "left_semi"))

        classified = uploads.classify_lines(ready, known).persist()
        for kind, log in self.landing.items():
            log.append(uploads.loaded_rows(classified, kind), epoch)
        self.quarantine.append(uploads.quarantined(classified), epoch)
        classified.unpersist()

    def end_run(self) -> None:
        """Lists the lines without a header as quarantined, and lets go of those that have waited long enough."""
        if not self.waiting.next_commit():
            return
        known = self.headers.read()
        self.waiting.compact(lambda lines: lines.join(known, "file_name", "left_anti"))
        left = uploads.classify_lines(self.waiting.read(), known)
        self.headless.append(uploads.quarantined(left), self.headless.next_commit())

    def quarantined(self) -> DataFrame:
        """All lines that didn't load, each with its reason."""
        last = self.headless.next_commit() - 1
        if last < 0:
            return self.quarantine.read()
        headless = self.headless.read(with_commit=True).where(F.col(COMMIT) == last).drop(COMMIT)
        return self.quarantine.read().unionByName(headless)

    def read(self, kind: str) -> DataFrame:
        return self.landing[kind].read()
