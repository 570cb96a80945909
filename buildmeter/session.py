"""Session helpers: where jobs keep their working tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, under the session's checkpoint
    directory (``spark.checkpoint.dir``), which a cluster places on shared
    storage so every executor and a restarted driver can see it."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory (``spark.checkpoint.dir``).

    A local session without one gets a folder under its SQL warehouse.  On a
    cluster that folder could lie on one machine's disk, so there a missing
    setting is an error."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
        base = sc.getCheckpointDir()
    return base


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes a working table to the shared folder and reads it back.

    This cuts the lineage: work done so far survives lost executors, and later
    steps see a plain scan without the writer's partitioning."""
    path = shared_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Files under a folder and their bytes; a missing folder has none."""
    if not path_exists(spark, path):
        return 0, 0
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    summary = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p)
    return summary.getFileCount(), summary.getLength()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
