"""Streaming jobs over scoring requests, outcomes and CSV uploads.

Every job reads its table as a file stream (``source``: the folder or glob
where the table's files land, by default the table itself), keeps its output in commit logs
(one commit per epoch, replaced if the epoch is replayed) and derives keyed
tables from the logs on read. A call takes in all that has arrived and returns the
result so far. Called again with the same ``state_dir``, a job goes on where it
stopped; without one, it begins anew. ``max_files`` limits the files of a micro-batch.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.functions.timeparts import seconds_between, utc_date
from propensity.models.features import has_features
from propensity.models.training import score
from propensity.operators.dedupe import latest_per_key
from propensity.operators.keyed import COMMIT, CommitLog
from propensity.operators.requests import ARRIVAL_ORDER, REQUEST_KEY
from propensity.plans.common import (
    DEFAULT_LOGISTIC,
    REQUEST_COLUMNS,
    SAVED_PREDICTION_COLUMNS,
    apply_logistic,
    load_logistic,
    run_dir,
)
from propensity.plans.outcomes import latest_outcomes
from propensity.plans.training import train_logistic
from propensity.sources import tables
from propensity.streaming.landing import UploadLanding
from propensity.streaming.runner import parquet_stream, run_until_caught_up

# Event-time lateness the request streams tolerate (requests arrive at most
# 36 hours after they were made).
REQUEST_LATENESS = "37 hours"
# Snapshot each commit log every this many epochs, so reads stay bounded.
COMPACT_EVERY = 50


def maybe_compact(log: CommitLog, epoch: int, reduce) -> None:
    if epoch > 0 and epoch % COMPACT_EVERY == 0:
        log.compact(reduce)


def _latest_request(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, REQUEST_KEY, ARRIVAL_ORDER, strategy="window")


def _run(
    spark: SparkSession, source: str, on_batch, folder: str, max_files: int | None, transform=None, mode: str = "append"
) -> None:
    stream = parquet_stream(spark, source, max_files)
    run_until_caught_up(transform(stream) if transform else stream, on_batch, f"{folder}/checkpoint", mode)


class ScoredRequestLog:
    """Latest delivery of every request with its deployed-model prediction.

    Each epoch appends its requests' latest deliveries, scored when age and
    salary are known; the table keeps, per request, the delivery received last
    (then the larger batch), so late re-deliveries replace earlier ones.
    """

    def __init__(self, spark: SparkSession, folder: str, model_id: str, data_dir: str):
        self.spark = spark
        self.model = load_logistic(spark, data_dir, model_id)
        self.log = CommitLog(spark, f"{folder}/scored")
        self.not_scored = CommitLog(spark, f"{folder}/not_scored")

    def on_batch(self, rows: DataFrame, epoch: int) -> None:
        chosen = latest_per_key(rows, REQUEST_KEY, ARRIVAL_ORDER, strategy="window")
        scored = apply_logistic(chosen, self.model).withColumn("scorable", has_features(chosen))
        for c in ("gender_code", "prob_buy", "predicted_class", "predicted"):
            scored = scored.withColumn(c, F.when(F.col("scorable"), F.col(c)))
        self.log.append(scored.drop("probability"), epoch)
        self.not_scored.append(chosen.where(~has_features(chosen)), epoch)
        maybe_compact(self.log, epoch, _latest_request)

    def table(self) -> DataFrame:
        latest = latest_per_key(self.log.read(), REQUEST_KEY, ARRIVAL_ORDER, strategy="window")
        return latest.where(F.col("scorable"))


def stream_score_requests_saved(
    spark: SparkSession,
    data_dir: str,
    model_id: str = DEFAULT_LOGISTIC,
    source: str | None = None,
    state_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Score requests as they arrive; one prediction per request across restarts."""
    folder = state_dir or run_dir(spark, "stream_scoring")
    log = ScoredRequestLog(spark, folder, model_id, data_dir)
    requests = source or tables.table_path(data_dir, tables.SCORE_REQUESTS)
    _run(spark, requests, log.on_batch, folder, max_files)
    return log.table().select(*SAVED_PREDICTION_COLUMNS)


def stream_batch_positive_rate(
    spark: SparkSession,
    data_dir: str,
    model_id: str = DEFAULT_LOGISTIC,
    source: str | None = None,
    state_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Per batch of the chosen deliveries: scored requests and buyer share."""
    folder = state_dir or run_dir(spark, "stream_batch_rate")
    log = ScoredRequestLog(spark, folder, model_id, data_dir)
    requests = source or tables.table_path(data_dir, tables.SCORE_REQUESTS)
    _run(spark, requests, log.on_batch, folder, max_files)
    buyers = F.sum(F.when(F.col("predicted") == 1, 1).otherwise(0)).cast("long")
    return (
        log.table()
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("scored"), buyers.alias("predicted_buyers"))
        .withColumn("rate", F.col("predicted_buyers") / F.col("scored"))
    )


def _latest_commit(log: CommitLog, keys: list[str]) -> DataFrame:
    """Rows of the latest commit that wrote each key (update-mode results)."""
    rows = log.read(with_commit=True)
    return latest_per_key(rows, keys, [COMMIT]).drop(COMMIT)


def stream_hourly_scoring_counts(
    spark: SparkSession,
    data_dir: str,
    model_id: str = DEFAULT_LOGISTIC,
    source: str | None = None,
    state_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Per hour of request time and dealer: requests, scored and predicted buyers.

    The stream keeps, per hourly window, dealer and request, the latest
    delivery with its prediction, in state bounded by a 37-hour event-time
    watermark; updated keys go to a commit log and the hourly counts are
    aggregated from it.
    """
    folder = state_dir or run_dir(spark, "stream_hourly")
    model = load_logistic(spark, data_dir, model_id)
    log = CommitLog(spark, f"{folder}/requests")

    def per_request(stream: DataFrame) -> DataFrame:
        scored = apply_logistic(stream, model).withColumn(
            "predicted", F.when(has_features(stream), F.col("predicted"))
        )
        latest = F.max(
            F.struct(
                "received_at", "batch_id", "user_id", "gender", "age", "estimated_salary", "predicted",
                has_features(stream).alias("scored"),
            )
        )
        return (
            scored.withWatermark("requested_at", REQUEST_LATENESS)
            .groupBy(F.window("requested_at", "1 hour"), "dealer_code", "request_id")
            .agg(latest.alias("latest"))
        )

    keys = ["window_start", "dealer_code", "request_id"]

    def on_batch(rows: DataFrame, epoch: int) -> None:
        log.append(
            rows.select(
                F.col("window.start").alias("window_start"),
                "dealer_code",
                "request_id",
                F.col("latest.scored").alias("scored"),
                F.col("latest.predicted").alias("predicted"),
            ),
            epoch,
        )
        maybe_compact(log, epoch, lambda r: latest_per_key(r, keys, [COMMIT]))

    requests = source or tables.table_path(data_dir, tables.SCORE_REQUESTS)
    _run(spark, requests, on_batch, folder, max_files, per_request, "update")
    per_key = _latest_commit(log, keys)
    return per_key.groupBy("window_start", "dealer_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("scored"), 1).otherwise(0)).cast("long").alias("scored"),
        F.sum(F.when(F.col("predicted") == 1, 1).otherwise(0)).cast("long").alias("predicted_buyers"),
    )


def stream_late_arrival_report(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    state_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Per UTC day of request time: rows, rows later than 10 minutes, worst delay.

    Each epoch appends its own counts per day, which are combined on read, so a
    row counts however late it arrives.
    """
    folder = state_dir or run_dir(spark, "stream_lateness")
    log = CommitLog(spark, f"{folder}/days")

    def combine(parts: DataFrame, *more: Column) -> DataFrame:
        return parts.groupBy("request_date").agg(
            F.sum("rows").alias("rows"),
            F.sum("late_rows").alias("late_rows"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
            *more,
        )

    def on_batch(rows: DataFrame, epoch: int) -> None:
        delay = seconds_between(F.col("received_at"), F.col("requested_at"))
        parts = rows.select(
            utc_date(F.col("requested_at")).alias("request_date"),
            F.lit(1).cast("long").alias("rows"),
            F.when(delay > 600, 1).otherwise(0).cast("long").alias("late_rows"),
            delay.alias("max_delay_seconds"),
        )
        log.append(combine(parts), epoch)
        maybe_compact(log, epoch, lambda r: combine(r, F.max(COMMIT).alias(COMMIT)).select(*r.columns))

    requests = source or tables.table_path(data_dir, tables.SCORE_REQUESTS)
    _run(spark, requests, on_batch, folder, max_files)
    return combine(log.read())


def stream_upsert_outcomes(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    state_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Merge the outcome stream into a keyed latest-outcome table."""
    folder = state_dir or run_dir(spark, "stream_outcomes")
    log = CommitLog(spark, f"{folder}/outcomes")

    def on_batch(rows: DataFrame, epoch: int) -> None:
        log.append(rows.where(F.col("purchased").isNotNull()).dropDuplicates(), epoch)
        maybe_compact(log, epoch, lambda r: r.dropDuplicates([c for c in r.columns if c != COMMIT]))

    _run(spark, source or tables.table_path(data_dir, tables.OUTCOMES), on_batch, folder, max_files)
    return latest_outcomes(log.read())


def stream_ingest_csv_files(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    state_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Load arriving CSV uploads into landing tables per kind, with quarantine."""
    folder = state_dir or run_dir(spark, "stream_uploads")
    landing = UploadLanding(spark, folder)
    _run(spark, source or tables.table_path(data_dir, tables.CSV_LINES), landing.on_batch, folder, max_files)
    landing.end_run()
    leads = landing.read("leads").withColumn("kind", F.lit("leads"))
    score = landing.read("score").withColumn("kind", F.lit("score")).withColumn("purchased", F.lit(None).cast("int"))
    cols = ["kind", "file_name", "line_no", "user_id", "gender", "age", "estimated_salary", "purchased"]
    return leads.select(*cols).unionByName(score.select(*cols))


def score_stream_trained_model(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    state_dir: str | None = None,
    max_files: int | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score the request stream with the trained logistic model, loaded from disk.

    ``model_path`` names a saved model; without it, one is trained on leads and saved
    with its gender dictionary. The stream job loads that folder, scores each epoch's latest deliveries and
    appends them to a commit log, from which the latest delivery per request
    is read.
    """
    model = PipelineModel.load(model_path or train_logistic(spark, data_dir).path)
    folder = state_dir or run_dir(spark, "stream_trained_scoring")
    log = CommitLog(spark, f"{folder}/scored")

    def on_batch(rows: DataFrame, epoch: int) -> None:
        chosen = latest_per_key(rows, REQUEST_KEY, ARRIVAL_ORDER, strategy="window").select(*REQUEST_COLUMNS, *ARRIVAL_ORDER[:1])
        usable = has_features(chosen)
        scored = score(model, chosen.where(usable)).select(*REQUEST_COLUMNS, "received_at", "prob_buy", "predicted")
        unscored = chosen.where(~usable).withColumn("prob_buy", F.lit(None).cast("double")).withColumn(
            "predicted", F.lit(None).cast("int")
        )
        log.append(scored.withColumn("scorable", F.lit(True)).unionByName(
            unscored.withColumn("scorable", F.lit(False))), epoch)
        maybe_compact(log, epoch, _latest_request)

    requests = source or tables.table_path(data_dir, tables.SCORE_REQUESTS)
    _run(spark, requests, on_batch, folder, max_files)
    latest = latest_per_key(log.read(), REQUEST_KEY, ARRIVAL_ORDER, strategy="window")
    return latest.where(F.col("scorable")).select("request_id", "batch_id", "user_id", "prob_buy", "predicted")
