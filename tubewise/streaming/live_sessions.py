"""Activity sessions put out from the message stream as they close.

A message more than ``lag_s`` behind its arrival is late and belongs to no
session. Input comes in order of arrival, so once something has arrived ``gap_s +
lag_s`` after a session's end, no message can reach that session any more: it is
written once and forgotten. What is kept from one micro-batch to the next is a row
per open session and the ``seq`` of the last ``lag_s`` of arrivals, by which copies
of a message are told. Results don't depend on how the input is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tubewise.operators.parse import parse_messages
from tubewise.operators.sessions import GAP_S, sessions
from tubewise.plans import keyed
from tubewise.streaming.sessions import timed_points
from tubewise.streaming.sources import furnace_stream, run_stream

LAG_S = 3600
SESSION_SCHEMA = "eqp_id string, session_start timestamp, session_end timestamp, messages bigint"
SEEN_SCHEMA = "seq bigint, ingest_ts timestamp"
LATE_SCHEMA = "seq bigint, eqp_id string, time_second bigint, ingest_ts timestamp"


def _after(seconds: int, time: Column) -> Column:
    return time + F.make_dt_interval(secs=F.lit(seconds))


def joined_sessions(parts: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Sessions of which no two of a machine are ``gap_s`` or less apart, from ``parts`` with the same columns."""
    order = Window.partitionBy("eqp_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("session_start") > _after(gap_s, before), F.lit(True))
    numbered = parts.withColumn("_new", apart.cast("int")).withColumn("_session", F.sum("_new").over(order))
    return numbered.groupBy("eqp_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("messages").alias("messages")).drop("_session")


def run_live_sessions(spark: SparkSession, source: str | DataFrame, out: str, max_files: int | None = None, lag_s: int = LAG_S,
                      gap_s: int = GAP_S, every: str | None = None) -> StreamingQuery:
    """Write every session under ``out/sessions`` in the micro-batch that closes it, and late messages under ``out/late``.

    Each micro-batch writes folders of its own, which a retry overwrites from the
    same state, so a restart neither loses nor repeats a session.
    """
    state = {f"{out}/state/open": SESSION_SCHEMA, f"{out}/state/seen": SEEN_SCHEMA}

    def step(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        still_open, seen = (keyed.previous_version(s, table, batch_id, schema) for table, schema in state.items())
        before = seen.agg(F.max("ingest_ts")).first()[0]
        rows = df.dropDuplicates(["seq"]).join(seen.select("seq"), "seq", "left_anti").persist()
        try:
            now = max((t for t in (before, rows.agg(F.max("ingest_ts")).first()[0]) if t), default=None)
            points = timed_points(parse_messages(rows), keep=("ingest_ts",)).persist()
            arrived = F.greatest(F.col("ingest_ts"), F.lit(before).cast("timestamp"))
            late = arrived > _after(lag_s, F.timestamp_seconds("time_second"))
            points.filter(late).select("seq", "eqp_id", "time_second", "ingest_ts").write.mode("overwrite").parquet(f"{out}/late/batch_id={batch_id}")
            found = joined_sessions(still_open.unionByName(sessions(points.filter(~late), gap_s=gap_s)), gap_s).persist()
            closed = F.coalesce(F.lit(now).cast("timestamp") > _after(gap_s + lag_s, F.col("session_end")), F.lit(False))
            found.filter(closed).write.mode("overwrite").parquet(f"{out}/sessions/batch_id={batch_id}")
            kept = seen.unionByName(rows.select("seq", "ingest_ts")).filter(_after(lag_s, F.col("ingest_ts")) >= F.lit(now).cast("timestamp"))
            for table, rest in zip(state, (found.filter(~closed), kept)):
                rest.write.mode("overwrite").parquet(keyed.version_path(table, batch_id))
            found.unpersist()
            points.unpersist()
        finally:
            rows.unpersist()

    return run_stream(furnace_stream(spark, source, max_files), f"{out}/_checkpoint", step, every)


def read_live_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The sessions that have closed so far."""
    return spark.read.schema(SESSION_SCHEMA).parquet(f"{out}/sessions").select("eqp_id", "session_start", "session_end", "messages")


def read_late_messages(spark: SparkSession, out: str) -> DataFrame:
    """The messages that came too late for any session."""
    return spark.read.schema(LATE_SCHEMA).parquet(f"{out}/late").select("seq", "eqp_id", "time_second", "ingest_ts")
