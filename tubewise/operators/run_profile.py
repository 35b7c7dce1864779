"""Gas sensors over each run of each tube.

A run is a series of a tube's readings, by machine time, with one value of the run
counter. A tube's history is cut into blocks of time; the runs of every block are
summarised apart, and summaries are merged where a run goes on in the next block.
What has to be seen in order per tube is one row per block, so a tube that sends a
third of all readings spreads over as many tasks as there are blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubewise.operators.analytics import SENSORS, sensor_value
from tubewise.operators.ordered import BLOCK, assign_blocks, block_width
from tubewise.session import stored

TUBE = ["eqp_id", "prefix"]


def run_profile(readings: DataFrame, width: int | None = None) -> DataFrame:
    """Per run: tube, run_count, first_seq, start_time, end_time, readings, and the least, greatest and mean value of each sensor.

    Readings are taken in order of (time_second, seq), so late messages find their
    place; a counter that comes back later starts a new run. Missing sensor values
    don't count; without any, the three figures are null. ``width`` is the length of
    a block in seconds, by default what gives every task one.
    """
    rows = stored(readings.select(*TUBE, "time_second", "seq", "run_count", *[sensor_value(c).alias(n) for c, n in SENSORS]), "run_readings")
    width = width or block_width(rows.sparkSession, *rows.agg(F.min("time_second"), F.max("time_second")).first())
    ordered = Window.partitionBy(*TUBE, BLOCK).orderBy("time_second", "seq")
    changed = F.coalesce(F.lag("run_count").over(ordered) != F.col("run_count"), F.lit(False))
    rows = assign_blocks(rows, "time_second", width).withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(ordered))
    figures = [f(n).alias(f"{n}_{name}") for _, n in SENSORS for name, f in (("min", F.min), ("max", F.max), ("sum", F.sum), ("n", F.count))]
    parts = stored(rows.groupBy(*TUBE, BLOCK, "run").agg(
        F.first("run_count").alias("run_count"), F.min(F.struct("time_second", "seq")).alias("first"), F.max("time_second").alias("end"),
        F.count(F.lit(1)).alias("readings"), *figures), "run_parts")

    # Where the run that a block ends with begins: in that block, or where the run it goes on with began.
    by_block = Window.partitionBy(*TUBE).orderBy(BLOCK)
    blocks = parts.groupBy(*TUBE, BLOCK).agg(
        F.max("run").alias("last_run"), F.min_by("run_count", "run").alias("starts_with"), F.max_by("run_count", "run").alias("ends_with"))
    blocks = blocks.withColumn("goes_on", F.coalesce(F.lag("ends_with").over(by_block) == F.col("starts_with"), F.lit(False)))
    blocks = blocks.withColumn("begins", F.when(~F.col("goes_on") | (F.col("last_run") > 0), F.struct(BLOCK, F.col("last_run").alias("run"))))
    earlier = F.last("begins", ignorenulls=True).over(by_block.rowsBetween(Window.unboundedPreceding, -1))
    carried = blocks.select(*TUBE, BLOCK, F.when(F.col("goes_on"), earlier).alias("carried")).filter("carried is not null").withColumn("run", F.lit(0).cast("long"))

    whole = parts.join(carried, [*TUBE, BLOCK, "run"], "left").withColumn("begins", F.coalesce("carried", F.struct(BLOCK, "run")))
    runs = whole.groupBy(*TUBE, "begins").agg(
        F.first("run_count").alias("run_count"), F.min("first").alias("first"), F.max("end").alias("end"), F.sum("readings").alias("readings"),
        *[f(f"{n}_{name}").alias(f"{n}_{name}") for _, n in SENSORS for name, f in (("min", F.min), ("max", F.max), ("sum", F.sum), ("n", F.sum))])
    return runs.select(
        *TUBE, "run_count", F.col("first.seq").alias("first_seq"), F.timestamp_seconds("first.time_second").alias("start_time"),
        F.timestamp_seconds("end").alias("end_time"), "readings",
        *[c for _, n in SENSORS for c in (f"{n}_min", f"{n}_max", F.when(F.col(f"{n}_n") > 0, F.col(f"{n}_sum") / F.col(f"{n}_n")).alias(f"{n}_avg"))])
