"""Where jobs keep the tables, models and checkpoints they write.

Everything a job writes goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that any executor can read it back and a lost
executor never takes output with it. Each run writes to a fresh folder, so no
job ever has to delete anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it isn't set, the session's warehouse folder, which executors share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = root or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/propensity/{job}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")
    return df.checkpoint(eager=True)


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    return _status(spark, path) is not None


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write was finished, in the order in which that happened.

    Spark marks a finished write by a file named ``_SUCCESS``.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    marks = [(m.getModificationTime(), m.getPath().getParent().toString()) for m in fs.globStatus(hpath) or []]
    return [folder for _, folder in sorted(marks)]


def is_directory(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return bool(status is not None and status.isDirectory())
