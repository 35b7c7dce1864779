"""How many events and partners a device had in the week before each of its events.

An event counts from its own time until a week later, and a partner from its first
event until a week after the last before a gap. Both are steps up and down along a
device's time, so the counts at any moment are running sums. The sums are taken per
block of time with the total of all earlier blocks added, so a device with a third
of all events isn't gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubewise.operators.ordered import BLOCK, assign_blocks, block_width, with_previous
from tubewise.session import stored

WEEK_MS = 604_800_000


def partner_spread(events: DataFrame, span_ms: int = WEEK_MS) -> DataFrame:
    """Per event: seq, device_id, partner, gmt_create, and the ``events`` and ``partners`` of its device at most ``span_ms`` before it, itself included.

    Only gmt_create orders events; equal ones count for each other.
    """
    events = stored(events.select("seq", "device_id", "partner", "gmt_create"), "device_events")
    width = block_width(events.sparkSession, *events.agg(F.min("gmt_create"), F.max("gmt_create")).first())
    times = events.groupBy("device_id", "partner", "gmt_create").agg(F.count(F.lit(1)).alias("n"))
    pairs = assign_blocks(times.select(F.struct("device_id", "partner").alias("pair"), "gmt_create"), "gmt_create", width)
    gaps = with_previous(pairs, "pair", ["gmt_create"], ["gmt_create"]).select("pair.device_id", "gmt_create", F.col("prev.gmt_create").alias("before"))
    gaps = gaps.filter(F.col("before").isNull() | (F.col("gmt_create") - F.col("before") >= span_ms))
    last = times.groupBy("device_id", "partner").agg(F.max("gmt_create").alias("last"))

    def step(rows: DataFrame, time: str, later: int, events: str, partners: int) -> DataFrame:
        return rows.select("device_id", (F.col(time) + later).alias("time"), F.expr(events).cast("long").alias("events"), F.lit(partners).cast("long").alias("partners"))

    steps = step(times, "gmt_create", 0, "n", 0).union(step(times, "gmt_create", span_ms, "-n", 0)).union(step(gaps, "gmt_create", 0, "0", 1)).union(
        step(gaps.filter("before is not null"), "before", span_ms, "0", -1)).union(step(last, "last", span_ms, "0", -1))
    moments = stored(assign_blocks(steps.groupBy("device_id", "time").agg(F.sum("events").alias("events"), F.sum("partners").alias("partners")), "time", width), "device_moments")
    within = Window.partitionBy("device_id", BLOCK).orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("device_id").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    counts = ("events", "partners")
    blocks = moments.groupBy("device_id", BLOCK).agg(*[F.sum(c).alias(c) for c in counts]).select(
        "device_id", BLOCK, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in counts])
    level = moments.select("device_id", BLOCK, "time", *[F.sum(c).over(within).alias(c) for c in counts]).join(blocks, ["device_id", BLOCK]).select(
        "device_id", F.col("time").alias("gmt_create"), *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in counts])
    return events.join(level, ["device_id", "gmt_create"]).select("seq", "device_id", "partner", "gmt_create", *counts)
