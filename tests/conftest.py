"""Shared fixtures: one local Spark session, the test-data folder and small hand-made tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("tubewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def table_dir(tmp_path):
    """A folder to hold hand-made ``<name>.parquet`` tables for one test."""
    return str(tmp_path)


def write_table(spark: SparkSession, folder: str, name: str, rows: list, ddl: str) -> None:
    """Write ``rows`` as ``<folder>/<name>.parquet`` with schema ``ddl``."""
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def furnace_rows(values: list, start_seq: int = 1, partition: int = 0) -> list:
    """Rows of the furnace message table for a list of message texts, in arrival order."""
    import datetime as dt

    base = dt.datetime(2031, 3, 3, 8, 0, 0)
    return [(start_seq + i, partition, base + dt.timedelta(seconds=30 * i), v) for i, v in enumerate(values)]


FURNACE_DDL = "seq bigint, kafka_partition int, ingest_ts timestamp, value string"
