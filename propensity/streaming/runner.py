"""Run file streams to completion, resuming from their checkpoints.

Sources are folders where new Parquet files land (a table written as one file
is read through its folder with a file-name filter). Each run processes what
has arrived with ``availableNow`` and stops; the checkpoint records which
files and epochs are done, so a stopped job restarts where it left off. Sinks
are commit logs written per epoch, so a replayed epoch replaces its own output
and no row is written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from propensity.operators.keyed import CommitLog
from propensity.storage import is_directory


def parquet_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files of a table, oldest file first.

    ``path`` is a folder of part files, a glob of files, or a single file; for
    a single file the stream watches its folder, filtered to that file name.
    A micro-batch takes all files that have arrived, or ``max_files`` at most.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "*" in path or is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_until_caught_up(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available, then stop; state lives in ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def append_new_files(spark: SparkSession, path: str, folder: str, columns: list[str]) -> DataFrame:
    """All rows of a table that grows by files, kept in a commit log below ``folder``.

    A call appends ``columns`` of the files that no earlier call with the same folder took.
    """
    log = CommitLog(spark, f"{folder}/log")
    run_until_caught_up(
        parquet_stream(spark, path), lambda rows, epoch: log.append(rows.select(*columns), epoch), f"{folder}/checkpoint"
    )
    return log.read()
