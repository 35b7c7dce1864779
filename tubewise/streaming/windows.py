"""The sliding-minimum job on a stream: each tube's lowest-counter reading per sliding hour.

Windows are one hour long and start every five minutes, by arrival time.
State is kept per (tube, five-minute slot): the slot's lowest-counter
reading. Every micro-batch folds its slot winners into that state, emits
the windows that the batch closed (a window closes once a reading at or
after its end has arrived, since arrival time only grows), and forgets
slots that no open window still covers. When the input ends, the job
closes the remaining windows; should more input come, these give way to the
windows of later batches. Each window is written once, under the batch
that closed it; a replayed batch rewrites the same rows. A reading that comes
after one of its windows closed still counts in the open ones and is kept
among the rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tubewise.operators import readings as rd
from tubewise.plans import keyed
from tubewise.schema import READING_COLUMNS, ddl
from tubewise.operators.parse import parse_messages
from tubewise.streaming.sources import furnace_stream, run_stream

SLIDE_S = 300
LENGTH_S = 3600
ORDER = ["run_count", "seq", "prefix"]
SLOT_DDL = ddl(READING_COLUMNS) + ", `slot` bigint"
CLOCK_DDL = "clock_us bigint"
WINDOW_DDL = "window_start timestamp, window_end timestamp, " + ddl(READING_COLUMNS)


def _best() -> F.Column:
    rest = [c for c in READING_COLUMNS if c not in ORDER]
    return F.struct(*[F.col(c) for c in ORDER], F.struct(*[F.col(c) for c in rest]).alias("_r"))


def _flat(best: str) -> list[F.Column]:
    b = F.col(best)
    return [(b[c] if c in ORDER else b["_r"][c]).alias(c) for c in READING_COLUMNS]


def slot_winners(readings: DataFrame, time_col: str = "ingest_ts", slide_s: int = SLIDE_S) -> DataFrame:
    """Per (id, slot of ``slide_s`` seconds): the reading lowest in (run_count, seq, prefix)."""
    slot = F.floor(F.unix_micros(F.col(time_col)) / F.lit(slide_s * 1_000_000)).cast("long")
    g = readings.select("id", slot.alias("slot"), _best().alias("_b")).groupBy("id", "slot").agg(F.min("_b").alias("_b"))
    return g.select(*_flat("_b"), "slot")


def closed_windows(slots: DataFrame, after_us: int | None, upto_us: int | None,
                   length_s: int = LENGTH_S, slide_s: int = SLIDE_S) -> DataFrame:
    """Windows whose end lies in ``(after_us, upto_us]`` (either bound may be None: open), each
    with the lowest-counter reading of the slots it covers."""
    per = length_s // slide_s
    w = slots.select("id", F.explode(F.sequence(F.col("slot") - F.lit(per - 1), F.col("slot"))).alias("_w"),
                     _best().alias("_b"))
    end_us = (F.col("_w") * F.lit(slide_s) + F.lit(length_s)) * F.lit(1_000_000)
    if after_us is not None:
        w = w.filter(end_us > F.lit(after_us))
    if upto_us is not None:
        w = w.filter(end_us <= F.lit(upto_us))
    g = w.groupBy("id", "_w").agg(F.min("_b").alias("_b"))
    return g.select(
        F.timestamp_micros(F.col("_w") * F.lit(slide_s * 1_000_000)).alias("window_start"),
        F.timestamp_micros((F.col("_w") * F.lit(slide_s) + F.lit(length_s)) * F.lit(1_000_000)).alias("window_end"),
        *_flat("_b"),
    )


def _clock(spark: SparkSession, out: str, version: int) -> int | None:
    c = keyed.read_version(spark, f"{out}/clock", version, CLOCK_DDL)
    return None if c is None else c.first()[0]


def run_sliding_min_job(spark: SparkSession, source: str | DataFrame, out: str, profile: str = rd.MONITOR,
                        max_files: int | None = None, every: str | None = None) -> StreamingQuery:
    """Emit every tube's lowest-counter reading per closed sliding hour window to ``out/windows``.

    Without ``every``, the windows still open at the end of the input are closed too, in
    ``out/last_windows``. Readings are extracted from the message stream at ``source`` in
    ``profile``. ``out/rejects`` (seq, prefix, reason) holds quarantined messages
    and readings, and as ``window_closed`` those that missed a window.
    """

    def step(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        frame = rd.message_frame(parse_messages(df), profile)
        records = rd.tube_records(frame, profile).persist()
        try:
            fold(s, records, batch_id)
        finally:
            records.unpersist()

    def fold(s: SparkSession, records: DataFrame, batch_id: int) -> None:
        df = rd.accepted(records).select(*READING_COLUMNS, "ingest_ts")
        before = _clock(s, out, batch_id - 1)
        batch_max = df.agg(F.max(F.unix_micros("ingest_ts"))).first()[0]
        now = before if batch_max is None else max(batch_max, before or batch_max)
        rejects = rd.rejected(records)
        if before is not None:
            rejects = rejects.unionByName(_missed_window(df, before))
        rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")
        rows = slot_winners(df)
        previous = keyed.read_version(s, f"{out}/slots", batch_id - 1, SLOT_DDL)
        if previous is not None:
            rows = previous.unionByName(rows)
        merged = rows.groupBy("id", "slot").agg(F.min(_best()).alias("_b")).select(*_flat("_b"), "slot").persist()
        try:
            closed_windows(merged, before, now).write.mode("overwrite").parquet(f"{out}/windows/batch_id={batch_id}")
            _open_slots(merged, now).write.mode("overwrite").parquet(keyed.version_path(f"{out}/slots", batch_id))
        finally:
            merged.unpersist()
        s.createDataFrame([(now,)], CLOCK_DDL).write.mode("overwrite").parquet(keyed.version_path(f"{out}/clock", batch_id))

    q = run_stream(furnace_stream(spark, source, max_files), f"{out}/_checkpoint", step, every)
    last = _last_batch(spark, out) if not every else None
    if last is not None:
        slots = keyed.read_version(spark, f"{out}/slots", last, SLOT_DDL)
        closed_windows(slots, _clock(spark, out, last), None).write.mode("overwrite").parquet(keyed.version_path(f"{out}/last_windows", last))
    return q


def _last_batch(spark: SparkSession, out: str) -> int | None:
    """The last micro-batch that was written whole; its clock is written last."""
    if not keyed.exists(spark, f"{out}/clock"):
        return None
    return spark.read.schema(f"{CLOCK_DDL}, version int").parquet(f"{out}/clock").agg(F.max("version")).first()[0]


def _missed_window(readings: DataFrame, closed_us: int) -> DataFrame:
    """Readings whose earliest window had ended by ``closed_us``, as rejects."""
    slide_us = SLIDE_S * 1_000_000
    first_end = (F.floor(F.unix_micros("ingest_ts") / F.lit(slide_us)) + 1) * F.lit(slide_us)
    return readings.filter(first_end <= F.lit(closed_us)).select("seq", "prefix", F.lit("window_closed").alias("reason"))


def _open_slots(slots: DataFrame, now_us: int | None) -> DataFrame:
    """The slots that a window still open at ``now_us`` covers."""
    if now_us is None:
        return slots
    keep_from = (now_us // 1_000_000 - LENGTH_S - SLIDE_S) // SLIDE_S
    return slots.filter(F.col("slot") >= F.lit(keep_from))


def read_windows(spark: SparkSession, out: str) -> DataFrame:
    """The windows closed so far, with those closed by the end of the input if nothing has come since."""
    last = _last_batch(spark, out)
    windows = spark.read.schema(f"{WINDOW_DDL}, batch_id int").parquet(f"{out}/windows").filter(F.col("batch_id") <= F.lit(last)).drop("batch_id")
    at_end = None if last is None else keyed.read_version(spark, f"{out}/last_windows", last, WINDOW_DDL)
    return windows if at_end is None else windows.union(at_end)
