"""Readers for CSV files on shared storage.

``read_csv_native`` is Spark's CSV reader in its simplest use: the first line
of each file names the columns, types are inferred from the values, and
malformed records are dropped. Note that with ``DROPMALFORMED`` which rows survive can depend on the columns a
query reads, and inference costs an extra pass over the files.

``read_csv_stable`` takes a fixed schema instead, parses every column of every
record (a record that does not fit lands in a corrupt-record column) and
checkpoints the parse before dropping those records, so a record is malformed
or not whatever columns are read later.
Column names are made safe in both (runs of characters other than letters,
digits and '_' become '_'); two names that collide are an error.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity.storage import checkpoint

CORRUPT = "_corrupt_record"


def safe_names(df: DataFrame) -> DataFrame:
    """Rename columns so that SQL and ML stages can address them."""
    names = [re.sub(r"[^0-9A-Za-z_]+", "_", c.strip().lstrip("﻿")) for c in df.columns]
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names collide after normalising: {df.columns} -> {names}")
    return df.toDF(*names)


def read_csv_native(
    spark: SparkSession, path: str, schema: T.StructType | None = None, mode: str = "DROPMALFORMED"
) -> DataFrame:
    reader = spark.read.option("header", True).option("mode", mode)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return safe_names(reader.csv(path))


def read_csv_stable(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the CSV files at ``path`` that parse fully under ``schema``.

    Every column and the corrupt-record column are parsed, and the result is
    checkpointed to the shared folder before malformed rows are filtered, so
    later projections cannot change which rows count as malformed.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    parsed = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(with_corrupt)
        .csv(path)
        .select(*[F.col(f.name) for f in with_corrupt.fields])
    )
    kept = checkpoint(parsed).where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    return safe_names(kept)
