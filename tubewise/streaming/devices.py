"""The device-event job on a stream: first event per device, day and partner.

The events passed so far are the seen-set. They are stored by day, and a
micro-batch looks up only the days of its own events, so the look-up stays as
small as those days however long the stream runs. No event is too late: a device
whose clock runs ahead can't shut out the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tubewise.operators import devices
from tubewise.streaming.sources import device_stream, run_stream

FIRST_SEEN_COLUMNS = ["seq", "partner", "device_id", "gmt_create", "day"]
SEEN_SCHEMA = "seq bigint, partner string, device_id string, gmt_create bigint, day string, batch_id bigint, ds string"


def event_record(decoded: DataFrame):
    """The output record value of a decoded event: the event as JSON."""
    body = F.struct("seq", "partner", "device_id", "type", "session_id", "true_ip", "gmt_create", "fields")
    return F.to_json(body)


def first_events(events: DataFrame) -> DataFrame:
    """The event of smallest seq per (device_id, day, partner), with its ``record``."""
    first = events.groupBy("device_id", "day", "partner").agg(F.min(F.struct("seq", "gmt_create", "record")).alias("_f"))
    return first.select(
        "_f.seq", "partner", "device_id", "_f.gmt_create", "day", "_f.record", F.coalesce("day", F.lit("none")).alias("ds")
    )


def unseen(first: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows of ``first`` whose (device_id, day, partner) is not in ``seen``, of which only their days are read."""
    known = seen.join(first.select("ds").distinct(), "ds", "left_semi").select("device_id", "ds", "partner")
    return first.join(known, ["device_id", "ds", "partner"], "left_anti")


def run_first_seen_job(spark: SparkSession, source: str | DataFrame, out: str, allow_list: str,
                       max_files: int | None = None, every: str | None = None) -> StreamingQuery:
    """Decode the device stream at ``source``; quarantine undecodable events to ``out/rejects``;
    pass each device's first allowed event per day and partner to ``out/first_seen`` and its
    (partner, JSON) record to ``out/records``. Restartable from ``out/_checkpoints``.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        tag = f"batch_id={batch_id}"
        decoded, rejects = devices.decode_events(df.distinct())
        rejects.write.mode("overwrite").parquet(f"{out}/rejects/{tag}")
        allowed = decoded.filter(F.col("valid") & devices.allowed(F.col("partner"), allow_list))
        passed = first_events(allowed.select(
            "seq", "partner", "device_id", "gmt_create", devices.event_day(F.col("gmt_create")).alias("day"),
            event_record(allowed).alias("record"),
        )).persist()
        new = passed
        if batch_id > 0:
            seen = df.sparkSession.read.schema(SEEN_SCHEMA).parquet(f"{out}/first_seen")
            new = unseen(passed, seen.filter(F.col("batch_id") < batch_id))
        try:
            new.select(F.col("partner").alias("key"), F.col("record").alias("value"), "seq").write.mode(
                "overwrite"
            ).parquet(f"{out}/records/{tag}")
            new.select(*FIRST_SEEN_COLUMNS, "ds").write.mode("overwrite").partitionBy(
                "ds"
            ).parquet(f"{out}/first_seen/{tag}")
        finally:
            passed.unpersist()

    return run_stream(device_stream(spark, source, max_files), f"{out}/_checkpoints/first_seen", write, every)


def read_first_seen(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SEEN_SCHEMA).parquet(f"{out}/first_seen").select(*FIRST_SEEN_COLUMNS)
