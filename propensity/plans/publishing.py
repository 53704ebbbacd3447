"""Publish predictions as tables that re-runs can safely rewrite.

A table partitioned by batch_id is written with dynamic partition overwrite, so a run
replaces exactly the batches it wrote. Incremental scoring appends to a commit log,
which shows a run's batches only when all of them are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.models.features import has_features
from propensity.operators.dedupe import latest_per_key
from propensity.operators.joins import join_small
from propensity.operators.keyed import CommitLog
from propensity.operators.requests import ARRIVAL_ORDER, REQUEST_KEY, SCORING_COLUMNS
from propensity.plans import common
from propensity.plans.common import DEFAULT_LOGISTIC, SAVED_PREDICTION_COLUMNS, apply_logistic, load_logistic, run_dir
from propensity.sources import tables
from propensity.storage import checkpoint


def write_batches(predictions: DataFrame, path: str) -> None:
    """Write predictions partitioned by batch_id, replacing only those batches.

    Rows are gathered by batch first: a small batch gets one file, a large one is split.
    """
    (
        predictions.hint("rebalance", F.col("batch_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def write_predictions_partitioned(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Write deployed-model predictions by batch and report the rows of each, read back."""
    path = f"{run_dir(spark, 'predictions_by_batch')}/predictions"
    predictions = common.saved_logistic_predictions(spark, data_dir, model_id).select(*SAVED_PREDICTION_COLUMNS)
    write_batches(predictions, path)
    stored = spark.read.schema(predictions.schema).parquet(path)
    return stored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))


#: Batches that one commit scores at most.
BATCHES_PER_COMMIT = 1000


class IncrementalScorer:
    """Scores request batches that the predictions table doesn't hold yet.

    The table is a commit log with, per batch, the latest delivery of each request and
    its prediction. Deliveries without age or salary are kept unscored, as they replace
    earlier ones, too. Batches are committed ``BATCHES_PER_COMMIT`` at a time: a run that
    stops midway keeps what it committed and leaves nothing else that readers would see.
    """

    def __init__(self, spark: SparkSession, folder: str, model_id: str, data_dir: str):
        self.requests = tables.score_requests(spark, data_dir).select(*SCORING_COLUMNS)
        self.model = load_logistic(spark, data_dir, model_id)
        scored = self._score(self.requests)
        self.log = CommitLog(spark, f"{folder}/predictions", scored.schema)

    def _score(self, rows: DataFrame) -> DataFrame:
        scored = apply_logistic(rows, self.model).withColumn("scorable", has_features(rows))
        return scored.select(*SAVED_PREDICTION_COLUMNS, "received_at", "scorable")

    def run(self, max_batches: int | None = None) -> int:
        """Score the batches that are missing (at most ``max_batches`` of them); returns how many."""
        done = 0
        while max_batches is None or done < max_batches:
            most = BATCHES_PER_COMMIT if max_batches is None else min(BATCHES_PER_COMMIT, max_batches - done)
            scored = self._commit_next(most)
            done += scored
            if scored < most:
                break
        return done

    def _commit_next(self, most: int) -> int:
        """Score and commit up to ``most`` missing batches.

        Their ids are checkpointed, so that the scoring doesn't see another set than the count.
        """
        pending = self.requests.select("batch_id").distinct()
        pending = pending.join(self.log.read().select("batch_id").distinct(), "batch_id", "left_anti")
        pending = checkpoint(pending.orderBy("batch_id").limit(most))
        count = pending.count()
        if count:
            rows = join_small(self.requests, pending, "batch_id", how="left_semi")
            latest = latest_per_key(rows, REQUEST_KEY + ["batch_id"], ["received_at"], strategy="window")
            self.log.append(self._score(latest), self.log.next_commit())
        return count

    def table(self) -> DataFrame:
        """Per request the prediction of the delivery received last, unless that can't be scored."""
        latest = latest_per_key(self.log.read(), REQUEST_KEY, ARRIVAL_ORDER, strategy="window")
        return latest.where("scorable").select(*SAVED_PREDICTION_COLUMNS)


def score_new_batches_incremental(
    spark: SparkSession,
    data_dir: str,
    model_id: str = DEFAULT_LOGISTIC,
    state_dir: str | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Score the batches that the table in ``state_dir`` lacks and return the table.

    Without ``state_dir`` the table begins empty. ``max_batches`` limits what one call scores.
    """
    scorer = IncrementalScorer(spark, state_dir or run_dir(spark, "incremental_scoring"), model_id, data_dir)
    scorer.run(max_batches)
    return scorer.table()
