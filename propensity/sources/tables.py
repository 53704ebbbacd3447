"""Readers for the project's Parquet tables.

Every table lives in one folder as ``<name>.parquet`` (a file or a folder of
part files). Reads are lazy, so Catalyst prunes columns and pushes filters into
the Parquet scan of whatever query uses them.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

LEADS = "leads"
SCORE_REQUESTS = "score_requests"
OUTCOMES = "outcomes"
CSV_LINES = "csv_lines"
DEALERS = "dealers"
MODEL_WEIGHTS = "model_weights"
CATEGORY_CODES = "category_codes"
FOREST_NODES = "forest_nodes"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sample_files(spark: SparkSession, df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """``df``'s table read from a seeded sample of its files (at least one).

    For cheap statistics such as hot-key detection: unlike a row sample,
    which still reads every row, this reads only the sampled files.
    """
    files = sorted(df.inputFiles())
    if len(files) <= 1:
        return df
    rng = random.Random(seed)
    chosen = [f for f in files if rng.random() < fraction] or [files[rng.randrange(len(files))]]
    return spark.read.schema(df.schema).parquet(*chosen)


def leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEADS)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORE_REQUESTS)


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OUTCOMES)


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_LINES)


def dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEALERS)


def model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_WEIGHTS)


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATEGORY_CODES)


def forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FOREST_NODES)
