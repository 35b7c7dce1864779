"""Keyed tables maintained by merging batches, kept as versioned Parquet folders.

Plain Parquet has no ``MERGE``. A keyed table is therefore a folder of
versions ``version=<n>``: merging batch ``n`` reads version ``n - 1``, folds
the batch in and writes version ``n`` in full. A retried batch overwrites
its own version from the same inputs, so a replay changes nothing, and no
job ever overwrites the folder it is reading. Readers take the greatest
version. The tables this serves hold one row per key (per tube, per cell),
so a version is small next to the data streaming through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{VERSION}={version}"


def read_version(spark: SparkSession, table: str, version: int, ddl: str) -> DataFrame | None:
    """Version ``version`` of ``table`` (None when it was never written)."""
    path = version_path(table, version)
    if version < 0 or not exists(spark, path):
        return None
    return spark.read.schema(ddl).parquet(path)


def previous_version(spark: SparkSession, table: str, version: int, ddl: str) -> DataFrame:
    """The version that ``version`` builds on: empty for version 0, an error when it should exist and doesn't."""
    if version == 0:
        return spark.createDataFrame([], ddl)
    previous = read_version(spark, table, version - 1, ddl)
    if previous is None:
        raise FileNotFoundError(f"{version_path(table, version - 1)} is missing; its rows would be lost")
    return previous


def read_latest(spark: SparkSession, table: str, ddl: str) -> DataFrame:
    """The greatest version of ``table``; an empty table when none exists."""
    if not exists(spark, table):
        return spark.createDataFrame([], ddl)
    versions = spark.read.parquet(table).select(VERSION).distinct()
    latest = versions.agg(F.max(VERSION)).first()[0]
    if latest is None:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(version_path(table, int(latest)))


def merge_batch(
    spark: SparkSession,
    table: str,
    version: int,
    batch: DataFrame,
    ddl: str,
    fold: Callable[[DataFrame], DataFrame],
) -> None:
    """Write version ``version`` of ``table``: ``fold`` over version ``version - 1`` plus ``batch``.

    ``fold`` maps the union of old rows and batch rows to the new table (for
    example the latest row per key); it must give the same table when a row
    of the batch is already folded in.
    """
    cols = [c.strip().split(" ")[0].strip("`") for c in ddl.split(",")]
    rows = previous_version(spark, table, version, ddl).select(*cols).unionByName(batch.select(*cols))
    fold(rows).select(*cols).write.mode("overwrite").parquet(version_path(table, version))
