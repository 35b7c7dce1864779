"""Batch jobs that deliver results to folders: day backfills, raw dumps, topic folders and CSV.

Each job writes with Spark's own writers and returns the rows read back
from what it wrote, so callers see exactly what a downstream reader sees.
Targets are folders passed by the caller (usually on the shared file
system); nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tubewise.functions.text import scrub
from tubewise.schema import CYCLE_COLUMNS, ddl

# Tasks that write one day of a backfill.
DAY_TASKS = 8


def day_range(ds: F.Column, first_day: str, last_day: str) -> F.Column:
    """True when the ``yyyyMMdd`` day key lies in ``[first_day, last_day]``."""
    return ds.rlike("^[0-9]{8}$") & (ds >= F.lit(first_day)) & (ds <= F.lit(last_day))


def backfill_days(cycles: DataFrame, target: str, first_day: str, last_day: str) -> DataFrame:
    """Replace the ``ds`` partitions ``first_day``..``last_day`` of the cycle table at ``target``.

    ``cycles`` must be computed over the whole message history so that
    transitions spanning the start of the range pair correctly. Every other
    day of ``target`` stays untouched, and a rerun writes the same rows again.
    Each chosen day also gets a row without a position, which readers leave out,
    so that a day that no longer has cycles is replaced as well. Returns the rows
    of those days as stored.
    """
    spark = cycles.sparkSession
    chosen = cycles.filter(day_range(F.col("ds"), first_day, last_day)).select(*CYCLE_COLUMNS)
    ends = [F.to_date(F.lit(day), "yyyyMMdd") for day in (first_day, last_day)]
    days = spark.range(1).select(F.explode(F.sequence(*ends)).alias("day")).select(F.date_format("day", "yyyyMMdd").alias("ds"))
    (
        chosen.unionByName(days, allowMissingColumns=True)
        .repartition("ds", F.pmod(F.hash("id", "pos"), F.lit(DAY_TASKS)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ds")
        .parquet(target)
    )
    return read_cycle_table(spark, target).filter(day_range(F.col("ds"), first_day, last_day))


def read_cycle_table(spark: SparkSession, target: str) -> DataFrame:
    """A ``ds``-partitioned cycle table, with the day key kept as a string."""
    return spark.read.schema(ddl(CYCLE_COLUMNS)).parquet(target).filter(F.col("pos").isNotNull()).select(*CYCLE_COLUMNS)


def archive_raw(messages: DataFrame, target: str) -> DataFrame:
    """Dump the raw message text, one line per message, replacing any earlier dump at ``target``.

    The text is written as received (not scrubbed or parsed); a null message
    is an empty line.
    """
    messages.select(F.coalesce(F.col("value"), F.lit("")).alias("value")).write.mode("overwrite").text(target)
    return messages.sparkSession.read.text(target)


def run_raw_archive(stream: DataFrame, target: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Append the raw text of a message stream to text files under ``target``, one line per landed message.

    Spark's file sink notes in ``target`` which files are complete, so a restart
    from ``checkpoint`` repeats no line for those who read the folder with Spark.
    Messages that land twice are archived twice. With ``every``, keeps running.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    lines = stream.select(F.coalesce(F.col("value"), F.lit("")).alias("value"))
    query = lines.writeStream.format("text").option("path", target).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if not every:
        query.awaitTermination()
    return query


def publish_raw(messages: DataFrame, target: str) -> DataFrame:
    """Publish the scrubbed message strings, unkeyed, as topic records (key, value) under ``target``.

    A broker is reached the same way with ``format("kafka")`` and a
    ``topic`` option; here the records land as Parquet files of the same
    two columns.
    """
    records = messages.select(F.lit(None).cast("string").alias("key"), scrub(F.col("value")).alias("value"))
    records.write.mode("overwrite").parquet(target)
    return messages.sparkSession.read.schema("key string, value string").parquet(target)


def write_csv(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as UTF-8 comma-separated text without header, replacing ``target``.

    Fields are quoted when needed; a null is an empty field. Returns the
    folder read back with every column as a string.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    options = {"header": False, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    text.write.mode("overwrite").options(**options).csv(target)
    schema = ", ".join(f"`{c}` string" for c in df.columns)
    return df.sparkSession.read.schema(schema).options(multiLine=True, **options).csv(target)


def read_csv_table(spark: SparkSession, path: str, encoding: str = "UTF-8", columns: list[str] | None = None) -> DataFrame:
    """Read a headed comma-separated file or folder as all-string columns.

    The header line is skipped, fields are trimmed of surrounding spaces
    (other white space is kept) and an empty field reads as ``''``. Encodings other than the Unicode ones
    (GBK, for example) need ``spark.sql.legacy.javaCharsets`` enabled.
    """
    reader = spark.read.option("header", True).option("encoding", encoding).option("multiLine", True)
    if columns is not None:
        reader = reader.schema(", ".join(f"`{c}` string" for c in columns))
    df = reader.csv(path)
    return df.select(*[F.coalesce(F.trim(F.col(c)), F.lit("")).alias(c) for c in df.columns])


def read_standards(spark: SparkSession, url: str, query: str = "SELECT eqp_id, st FROM equipment_standards",
                   properties: dict | None = None) -> DataFrame:
    """Equipment efficiency constants read from a SQL database through a query (JDBC).

    The database driver jar must be on the cluster's class path. The result
    is small and is broadcast by :mod:`tubewise.operators.enrich` when joined.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(F.col("eqp_id").cast("string"), F.col("st").cast("int"))
