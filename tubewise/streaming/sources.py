"""Streaming sources and the run helper shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tubewise import schema


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _source_path(spark: SparkSession, path: str) -> str:
    """A path the file source accepts: a single file becomes a one-file glob (the source lists folders)."""
    if any(ch in path for ch in "*?[{") or not _is_file(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def file_stream(spark: SparkSession, source: str | DataFrame, ddl: str, max_files: int | None = None) -> DataFrame:
    """A stream of messages with the columns of ``ddl``.

    ``source`` is a folder or glob of Parquet files, or a stream from any other
    source that has these columns. Spark takes files by their modification time,
    so those of one topic must be written in order; ``max_files`` bounds each
    micro-batch.
    """
    if isinstance(source, DataFrame):
        return source.select(*[column.split()[0] for column in ddl.split(",")])
    reader = spark.readStream.schema(ddl)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(_source_path(spark, source))


def furnace_stream(spark: SparkSession, source: str | DataFrame, max_files: int | None = None) -> DataFrame:
    """The furnace message files as a stream, hash-spread on ``seq`` over the shuffle partitions.

    A few large files would otherwise be parsed by as many tasks as they have
    splits; the spread lets every core parse. (A broker source already
    arrives in one task per topic partition.)
    """
    stream = file_stream(spark, source, schema.FURNACE_MESSAGE_SCHEMA, max_files)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return stream.repartition(parts, "seq")


def device_stream(spark: SparkSession, source: str | DataFrame, max_files: int | None = None) -> DataFrame:
    return file_stream(spark, source, schema.DEVICE_MESSAGE_SCHEMA, max_files)


def route_stream(spark: SparkSession, source: str | DataFrame, max_files: int | None = None) -> DataFrame:
    return file_stream(spark, source, schema.ROUTE_REQUEST_SCHEMA, max_files)


def run_stream(
    df: DataFrame, checkpoint: str, batch: Callable[[DataFrame, int], None], every: str | None = None,
) -> StreamingQuery:
    """Give every micro-batch of ``df`` to ``batch``.

    Works through everything available now and waits for the end. With
    ``every``, such as ``"1 minute"``, the query keeps looking for new input at
    that interval and is returned while it runs.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger).foreachBatch(batch).start()
    if not every:
        query.awaitTermination()
    return query
