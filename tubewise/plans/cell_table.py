"""The keyed cell table as files: batches of puts rewrite only the parts they touch.

Cells are dealt over buckets by a hash of their row key. A batch reads the buckets
that it has puts for, merges them and writes them anew beside the old ones; one
small file then names the current files of every bucket, and its appearance is the
moment the table changes. Readers see all of a batch or nothing of it. A batch has a
number and builds on the one before, so running it again writes the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubewise.operators.cells import CELL
from tubewise.plans import keyed

ORDER = ["pos", "pos_prefix"]
CELLS_SCHEMA = "rowkey string, family string, qualifier string, value string, pos bigint, pos_prefix string"
BUCKETS_SCHEMA = "bucket int, written int"


def _read(spark: SparkSession, table: str, buckets: DataFrame) -> DataFrame:
    """The cells of ``buckets`` (bucket, written); their number is bounded, so their paths may pass through here."""
    paths = [f"{table}/data/written={r.written}/bucket={r.bucket}" for r in buckets.collect()]
    return spark.read.schema(CELLS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], CELLS_SCHEMA)


def upsert_cells(spark: SparkSession, table: str, batch: int, puts: DataFrame, buckets: int = 32) -> None:
    """Put cells into the table in the folder ``table``, which batch 0 creates.

    ``puts`` has the cell, its value, and pos and pos_prefix, null for cells older
    than all others. The greatest (pos, pos_prefix) wins, whichever batch it comes
    in; other cells of a row stay. ``buckets`` must not change between batches.
    """
    place = F.pmod(F.xxhash64("rowkey"), F.lit(buckets)).cast("int").alias("bucket")
    puts = puts.select(*CELL, "value", *ORDER).persist()
    try:
        before = keyed.previous_version(spark, f"{table}/current", batch, BUCKETS_SCHEMA)
        touched = [r.bucket for r in puts.select(place).distinct().collect()]
        old = _read(spark, table, before.filter(F.col("bucket").isin(touched)))
        order = F.struct(F.col("pos").isNotNull(), *ORDER)
        cells = old.unionByName(puts).groupBy(*CELL).agg(F.max_by(F.struct("value", *ORDER), F.struct(order, "value")).alias("last"))
        cells.select(*CELL, "last.*", place).repartition(buckets, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            f"{table}/data/written={batch}")
        written = spark.createDataFrame([(b, batch) for b in touched], BUCKETS_SCHEMA)
        now = before.filter(~F.col("bucket").isin(touched)).union(written)
        now.coalesce(1).write.mode("overwrite").parquet(keyed.version_path(f"{table}/current", batch))
    finally:
        puts.unpersist()


def read_cells(spark: SparkSession, table: str) -> DataFrame:
    """The current cells: rowkey, family, qualifier and value."""
    return _read(spark, table, keyed.read_latest(spark, f"{table}/current", BUCKETS_SCHEMA)).select(*CELL, "value")


def ensure_table(spark: SparkSession, namespace: str, name: str, table: str) -> str | None:
    """Make the cell table in the folder ``table`` known to the session catalog when it isn't, and return its qualified name.

    What is registered is a view that finds the current files whenever it is read, so
    later batches need no refresh. A table that has no cells yet has no files to
    name; nothing is registered then.
    """
    if keyed.read_latest(spark, f"{table}/current", BUCKETS_SCHEMA).isEmpty():
        return None
    quoted = ".".join(f"`{part.replace('`', '``')}`" for part in (namespace, name))
    folder = table.replace("`", "``")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted.rsplit('.', 1)[0]}")
    spark.sql(f"""
        CREATE VIEW IF NOT EXISTS {quoted} AS
        SELECT rowkey, family, qualifier, value
        FROM parquet.`{folder}/data` cell JOIN parquet.`{folder}/current` now ON cell.bucket = now.bucket AND cell.written = now.written
        WHERE now.version = (SELECT max(version) FROM parquet.`{folder}/current`)""")
    return quoted
