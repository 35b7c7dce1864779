"""Activity sessions: a machine's snapshots split where it falls silent.

A session starts at a machine's first snapshot and at every snapshot that
follows the previous one (in machine time) by more than the gap. The
previous snapshot and the running session start are found per block of
machine time (:mod:`tubewise.operators.ordered`), so one machine sending a
third of all traffic still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewise.operators.ordered import BLOCK, assign_blocks, block_width, running_max, with_previous

GAP_S = 600


def sessions(messages: DataFrame, key: str = "eqp_id", time_col: str = "time_second", gap_s: int = GAP_S,
             width: int | None = None, materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Per ``key`` session: session_start, session_end (UTC timestamps) and distinct messages.

    ``messages`` holds one row per message (``seq``) with ``key`` and the
    machine time in epoch seconds. Gaps of exactly ``gap_s`` stay inside a
    session. ``width`` is the block width in seconds (by default the time
    range split into as many blocks as the shuffle has partitions).
    ``materialize`` (for example a reliable checkpoint) keeps the messages
    from being computed once per branch.
    """
    m = messages.select(key, time_col, "seq")
    if width is None:
        lo, hi = m.agg(F.min(time_col), F.max(time_col)).first()
        width = block_width(m.sparkSession, lo, hi)
    m = assign_blocks(m, time_col, width)
    if materialize is not None:
        m = materialize(m)
    m = with_previous(m, key, [time_col, "seq"], [time_col], "_prev")
    starts = F.col("_prev").isNull() | ((F.col(time_col) - F.col("_prev")[time_col]) > gap_s)
    m = m.withColumn("_start", F.when(starts, F.col(time_col)))
    m = running_max(m, key, [time_col, "seq"], "_start", "_session")
    g = m.groupBy(key, "_session").agg(F.max(time_col).alias("_end"), F.count(F.lit(1)).alias("messages"))
    return g.select(
        key,
        F.timestamp_seconds("_session").alias("session_start"),
        F.timestamp_seconds("_end").alias("session_end"),
        "messages",
    )
