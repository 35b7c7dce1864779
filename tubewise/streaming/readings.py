"""Streaming extraction of tube readings, and the per-tube latest-state table.

A landed copy of a message may arrive at any time, and a source partition may
lag for hours, so no watermark removes anything here: copies within a
micro-batch go at once, the others when the readings are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tubewise.operators import readings as rd
from tubewise.operators.parse import parse_messages
from tubewise.plans import keyed
from tubewise.schema import READING_COLUMNS, ddl
from tubewise.streaming.sources import furnace_stream, run_stream

REJECT_SCHEMA = "seq bigint, prefix string, reason string"


def write_readings(rows: DataFrame, out: str, batch_id: int) -> None:
    """Write the checked tube rows of a micro-batch: accepted readings to ``out/readings`` (partitioned
    by ``day``, a copy of ``ds``, since a partition's name can't tell an empty day from a null one), the
    quarantined messages and readings to ``out/rejects`` (seq, prefix, reason).

    A batch writes under its own ``batch_id`` folder, which a retry of it overwrites, so restarts neither
    lose nor repeat rows.
    """
    (
        rd.accepted(rows.filter(F.col("prefix").isNotNull())).select(*READING_COLUMNS)
        .withColumn("day", F.col("ds"))
        .write.mode("overwrite")
        .partitionBy("day")
        .parquet(f"{out}/readings/batch_id={batch_id}")
    )
    rd.rejected(rows).write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")


def run_readings_stream(spark: SparkSession, source: str | DataFrame, out: str, max_files: int | None = None,
                        clock_mode: str = "historical", every: str | None = None) -> StreamingQuery:
    """Continuously write accepted readings and rejects under ``out`` (:func:`write_readings`).

    Each micro-batch is parsed once and feeds both outputs.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        frame = rd.message_frame(parse_messages(df.distinct()), rd.CYCLE, clock_mode=clock_mode)
        rows = rd.tube_records(frame, rd.CYCLE).persist()
        try:
            write_readings(rows, out, batch_id)
        finally:
            rows.unpersist()

    return run_stream(furnace_stream(spark, source, max_files), f"{out}/_checkpoints/readings", write, every)


def read_readings(spark: SparkSession, out: str) -> DataFrame:
    """Readings written by :func:`run_readings_stream`, each once however often its message landed."""
    rows = spark.read.schema(ddl(READING_COLUMNS) + ", batch_id bigint, day string").parquet(f"{out}/readings")
    return rows.select(*READING_COLUMNS).distinct()


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined messages (null ``prefix``) and readings, each once."""
    return spark.read.schema(REJECT_SCHEMA).parquet(f"{out}/rejects").select("seq", "prefix", "reason").distinct()


def latest_per_tube(readings: DataFrame) -> DataFrame:
    """One row per tube ``id``: the reading with the greatest (seq, prefix).

    ``max_by`` is combined map-side, so a busy tube adds one partial row per
    task to the shuffle, not its whole history.
    """
    best = readings.groupBy("id").agg(
        F.max_by(F.struct(*READING_COLUMNS), F.struct("seq", "prefix")).alias("r")
    )
    return best.select(*[F.col("r")[c].alias(c) for c in READING_COLUMNS])


def run_latest_state(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str,
                     max_files: int | None = None, every: str | None = None) -> StreamingQuery:
    """Keep ``table`` (a versioned keyed table, :mod:`tubewise.plans.keyed`) as each tube's latest
    reading, merging every micro-batch of the message stream into it."""
    readings, _ = rd.extract(parse_messages(furnace_stream(spark, source, max_files)))

    def merge(df: DataFrame, batch_id: int) -> None:
        keyed.merge_batch(df.sparkSession, table, batch_id, df, ddl(READING_COLUMNS), latest_per_tube)

    return run_stream(rd.accepted(readings).select(*READING_COLUMNS), checkpoint, merge, every)


def read_latest_state(spark: SparkSession, table: str) -> DataFrame:
    return keyed.read_latest(spark, table, ddl(READING_COLUMNS)).select(*READING_COLUMNS)
