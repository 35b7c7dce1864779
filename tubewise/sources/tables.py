"""Readers of the landed tables, with declared schemas.

Each reader takes the folder holding ``<name>.parquet`` and returns the table
with the columns the operators need. Parquet column pruning and filter
pushdown apply to everything read here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubewise import schema


def _read(spark: SparkSession, folder: str, name: str, ddl: str) -> DataFrame:
    cols = [c.strip().split(" ")[0] for c in ddl.split(",")]
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*cols)


def spread(df: DataFrame, key: str = "seq") -> DataFrame:
    """Hash-spread ``df`` on ``key`` over all cores when the scan yields fewer splits than cores.

    Large inputs already arrive in many splits and pass through unchanged;
    small files with one or two row groups would otherwise parse JSON on one
    core. Hashing on ``seq`` also lets a following per-seq de-duplication
    reuse the partitioning.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def furnace_messages(spark: SparkSession, folder: str, spread_out: bool = True) -> DataFrame:
    """Raw furnace snapshots: seq, kafka_partition, ingest_ts, value. Jobs that don't parse them needn't spread them out."""
    df = _read(spark, folder, "furnace_messages", schema.FURNACE_MESSAGE_SCHEMA)
    return spread(df) if spread_out else df


def recipe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw snapshots of machines that change recipes, in the form of the furnace snapshots."""
    return spread(_read(spark, folder, "recipe_messages", schema.FURNACE_MESSAGE_SCHEMA))


def tester_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Cell-tester records: seq, ingest_ts, value."""
    return _read(spark, folder, "tester_messages", schema.TESTER_MESSAGE_SCHEMA)


def device_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Mobile device events: seq, ingest_ts, value."""
    return _read(spark, folder, "device_messages", schema.DEVICE_MESSAGE_SCHEMA)


def cell_log(spark: SparkSession, folder: str) -> DataFrame:
    """Change log of the keyed cell table."""
    return _read(spark, folder, "cell_log", schema.CELL_LOG_SCHEMA)


def route_requests(spark: SparkSession, folder: str) -> DataFrame:
    """JSON rows addressed to named cell tables."""
    return _read(spark, folder, "route_requests", schema.ROUTE_REQUEST_SCHEMA)


def equipment_standards(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment efficiency constants (eqp_id, st)."""
    return _read(spark, folder, "equipment_standards", schema.STANDARDS_SCHEMA)
