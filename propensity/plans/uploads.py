"""Jobs over dealer CSV uploads: ingest, quarantine, header checks, schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.models.features import has_features
from propensity.plans.common import DEFAULT_LOGISTIC, apply_logistic, load_logistic, run_dir, write_and_read
from propensity.sources import tables, uploads
from propensity.streaming.landing import UploadLanding
from propensity.streaming.runner import parquet_stream, run_until_caught_up


def _ingest(spark: SparkSession, data_dir: str, kind: str, state_dir: str | None) -> DataFrame:
    """Append the good lines of one kind of upload to its landing table and quarantine the bad ones.

    A later call with the same ``state_dir`` loads only files that arrived since.
    """
    folder = state_dir or run_dir(spark, f"ingest_{kind}")
    landing = UploadLanding(spark, folder, (kind,))
    lines = parquet_stream(spark, tables.table_path(data_dir, tables.CSV_LINES))
    run_until_caught_up(lines, landing.on_batch, f"{folder}/checkpoint")
    landing.end_run()
    return landing.read(kind)


def ingest_labelled_csv(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Typed lead rows from uploaded leads files; bad lines go to quarantine."""
    return _ingest(spark, data_dir, "leads", state_dir)


def ingest_unlabelled_csv(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Typed rows from uploaded scoring files; bad lines go to quarantine."""
    return _ingest(spark, data_dir, "score", state_dir)


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank data line that does not load, with its reason (written)."""
    bad = uploads.quarantined(uploads.classify_lines(tables.csv_lines(spark, data_dir)))
    return write_and_read(bad, f"{run_dir(spark, 'quarantine')}/quarantine")


def csv_file_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: data, blank, loaded, malformed and repeated lines."""
    lines = tables.csv_lines(spark, data_dir)
    return uploads.load_summary(lines, uploads.classify_lines(lines))


def normalize_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's header, normalised, and whether it matches its kind."""
    return uploads.headers(tables.csv_lines(spark, data_dir))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """A type for every column of every uploaded file, from its values."""
    return uploads.infer_types(tables.csv_lines(spark, data_dir))


def score_uploaded_files(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_LOGISTIC) -> DataFrame:
    """Every data line of the uploaded scoring files with its prediction and a status.

    A line is ``scored``, ``incomplete`` (it has no age or no salary) or ``malformed``. The result is
    written in order of file and line, so that ``scored_file`` reads little more than the file asked for.
    """
    lines = tables.csv_lines(spark, data_dir)
    lines = uploads.classify_lines(lines.where(uploads.file_kind(F.col("file_name")) == "score"))
    lines = lines.where(F.col("status") != uploads.BLANK)
    status = (
        F.when(F.col("status") != uploads.LOADED, F.lit("malformed"))
        .when(~has_features(lines), F.lit("incomplete"))
        .otherwise(F.lit("scored"))
    )
    scored = apply_logistic(lines.withColumn("status", status).drop("purchased"), load_logistic(spark, data_dir, model_id))
    is_scored = F.col("status") == "scored"
    results = scored.select(
        "file_name",
        "line_no",
        "status",
        "user_id",
        F.when(is_scored, F.col("prob_buy")).alias("prob_buy"),
        F.when(is_scored, F.col("predicted")).alias("predicted"),
    )
    in_order = results.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    return write_and_read(in_order, f"{run_dir(spark, 'scored_uploads')}/lines")


def scored_file(results: DataFrame, file_name: str) -> DataFrame:
    """The results of one uploaded file, in the order of its lines."""
    return results.where(F.col("file_name") == file_name).drop("file_name").orderBy("line_no")
