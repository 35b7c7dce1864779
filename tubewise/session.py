"""Session-level helpers: shared work folders and lineage cuts."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``. Only a local session, whose
    tasks all run in one process, gets a temporary folder when the setting is
    absent; elsewhere a missing setting is an error, since executors could not
    read each other's local files.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.match(r"local(\[[^,]*(,\s*\d+)?\])?$", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="tubewise-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder.

    Jobs write their tables and streaming checkpoints here when the caller
    names no target.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/tubewise/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read back.

    Cuts the lineage for results that several later steps read: a lost executor
    costs nothing already written, columns are pruned on reading, and the
    planner knows the table's true size when it chooses between a broadcast and
    a shuffle.
    """
    target = work_dir(df.sparkSession, name)
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint.

    The checkpoint job runs with adaptive execution switched off for its
    duration: an adaptive plan does not report its output partitioning, and
    without it every later join or window on the same keys would shuffle the
    checkpointed rows again. With it, they are read in place.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
