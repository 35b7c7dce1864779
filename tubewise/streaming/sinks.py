"""Streaming jobs that keep keyed results in folders: routed JSON cells and hourly message counts.

Both write each micro-batch under its own ``batch_id``, which a retry of the
batch overwrites, so replays change nothing. Readers resolve the current value
of each key from all batches: a cell has the value of its greatest ``seq``, and
a message counts once however often and late it landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tubewise.functions.text import utf8_length
from tubewise.operators import readings as rd
from tubewise.operators import records
from tubewise.operators.parse import parse_messages
from tubewise.streaming.sources import furnace_stream, route_stream, run_stream

CELL_KEYS = ["namespace", "table_name", "rowkey", "qualifier"]
CELL_SCHEMA = (
    "namespace string, table_name string, rowkey string, family string, qualifier string, value string, seq bigint, "
    "ns string, tbl string, batch_id bigint"
)


def _write_partitions(df: DataFrame, target: str, partitions: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(target)
    )


def run_json_cell_sink(spark: SparkSession, source: str | DataFrame, out: str, max_files: int | None = None,
                       every: str | None = None) -> StreamingQuery:
    """Write every routing request of the stream at ``source`` as data cells of its own table.

    Each ``namespace:table`` is a folder ``out/tables/ns=<namespace>/tbl=<table>``, created on
    first write; the files keep both names too, since a folder's name can't tell an empty one
    from null. Bad requests go to ``out/rejects`` with a reason.
    """
    requests = route_stream(spark, source, max_files)

    def write(df: DataFrame, batch_id: int) -> None:
        cells, rejects = records.route_json_rows(df.dropDuplicates(["seq"]))
        tagged = cells.select(
            "*", F.col("namespace").alias("ns"), F.col("table_name").alias("tbl"), F.lit(batch_id).cast("long").alias("batch_id")
        )
        _write_partitions(tagged, f"{out}/tables", ["ns", "tbl", "batch_id"])
        rejects.write.mode("overwrite").parquet(
            f"{out}/rejects/batch_id={batch_id}"
        )

    return run_stream(requests, f"{out}/_checkpoint", write, every)


def read_json_cells(spark: SparkSession, out: str) -> DataFrame:
    """Current cells of all routed tables: for each cell the write with the greatest seq."""
    log = spark.read.schema(CELL_SCHEMA).parquet(f"{out}/tables")
    won = log.groupBy(*CELL_KEYS).agg(F.max(F.struct("seq", "value", "family")).alias("w"))
    return won.select(
        "namespace", "table_name", "rowkey", F.col("w")["family"].alias("family"), "qualifier",
        F.col("w")["value"].alias("value"), F.col("w")["seq"].alias("seq"),
    )


SIZE_SCHEMA = "seq bigint, model string, hour_start timestamp, bytes bigint"


def message_sizes(messages: DataFrame) -> DataFrame:
    """Per message: seq, raw model, arrival hour (UTC) and size in bytes."""
    parsed = parse_messages(messages)
    return parsed.select(
        "seq", rd.model_of(F.col("fields")).alias("model"), F.window("ingest_ts", "1 hour")["start"].alias("hour_start"),
        utf8_length(F.col("value")).cast("long").alias("bytes"),
    )


def hourly_counts(sizes: DataFrame) -> DataFrame:
    """Distinct messages and their bytes per raw model and arrival hour."""
    return sizes.distinct().groupBy("model", "hour_start").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("bytes").cast("long").alias("bytes")
    )


def run_hourly_counts(spark: SparkSession, source: str | DataFrame, out: str, max_files: int | None = None,
                      every: str | None = None) -> StreamingQuery:
    """Append one small row per message of the stream at ``source`` to ``out/sizes``, to be counted on reading."""

    def write(df: DataFrame, batch_id: int) -> None:
        message_sizes(df).write.mode("overwrite").parquet(f"{out}/sizes/batch_id={batch_id}")

    return run_stream(furnace_stream(spark, source, max_files), f"{out}/_checkpoint", write, every)


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Messages and bytes of each (model, hour) over everything delivered so far."""
    sizes = spark.read.schema(SIZE_SCHEMA + ", batch_id bigint").parquet(f"{out}/sizes")
    return hourly_counts(sizes.drop("batch_id"))
