"""Machine activity sessions fed from the message stream.

Late snapshots (hours behind) can bridge two sessions, so a session is
final only once every snapshot that could reach it has arrived. The stream
therefore keeps the timed points themselves: every micro-batch appends the
(eqp_id, time_second, seq) of its furnace messages to a points table under
its own ``batch_id`` (a retry overwrites it), and sessions are derived from
the points on read with the blocked session operator
(:mod:`tubewise.operators.sessions`), whatever order the points arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tubewise.functions.clock import clean_clock, clock_seconds
from tubewise.functions.equipment import keep_model, normalize_equipment
from tubewise.functions.text import lookup
from tubewise.operators import readings as rd
from tubewise.operators.parse import parse_messages
from tubewise.operators.sessions import sessions
from tubewise.session import materialize
from tubewise.streaming.sources import furnace_stream, run_stream

POINTS_SCHEMA = "eqp_id string, time_second bigint, seq bigint, batch_id bigint"
MIN_TIME = 946684800  # 2000-01-01 00:00:00 UTC


def timed_points(parsed: DataFrame, min_time: int = MIN_TIME, keep: tuple[str, ...] = ()) -> DataFrame:
    """(seq, eqp_id, time_second) of parsed furnace messages with a valid machine time at or after ``min_time``, and their columns ``keep``."""
    f = F.col("fields")
    model = rd.model_of(f)
    m = parsed.filter(F.col("fields").isNotNull() & keep_model(model))
    eqp, _ = normalize_equipment(model)
    clock = clean_clock(lookup(f, rd.CLOCK_KEY), F.map_contains_key(f, F.lit(rd.CLOCK_KEY)))
    timed = m.select("seq", *keep, eqp.alias("eqp_id"), clock_seconds(clock).alias("time_second"))
    return timed.filter(F.col("time_second") >= min_time)


def run_session_points(spark: SparkSession, source: str | DataFrame, out: str, max_files: int | None = None,
                       every: str | None = None) -> StreamingQuery:
    """Append the timed points of the message stream at ``source`` to ``out/points``."""
    stream = furnace_stream(spark, source, max_files)

    def write(df: DataFrame, batch_id: int) -> None:
        timed_points(parse_messages(df)).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
            "overwrite"
        ).parquet(f"{out}/points/batch_id={batch_id}")

    return run_stream(stream, f"{out}/_checkpoint", write, every)


def read_sessions(spark: SparkSession, out: str) -> DataFrame:
    """Sessions over every point the stream has delivered so far (a seq delivered twice counts once)."""
    points = spark.read.schema(POINTS_SCHEMA).parquet(f"{out}/points").select("seq", "eqp_id", "time_second")
    return sessions(points.dropDuplicates(["seq"]), materialize=materialize)
