"""A tube's gas sensors on a regular time grid, each with its last known value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewise.functions.clock import LAST_SECOND
from tubewise.operators.analytics import SENSORS, sensor_value


def sensor_grid(readings: DataFrame, step_s: int = 600, steps: int = 3) -> DataFrame:
    """Per tube (eqp_id, prefix) and grid time with a reading at most ``steps`` steps old: age_seconds, level, volume and temp.

    A grid time is a multiple of ``step_s`` epoch seconds. Each sensor has its latest
    value by (time_second, seq) in that span, null if it sent none. Readings are
    first reduced to one row per tube and step, which is then copied to the grid
    times that it counts for.
    """
    tube, time = ["eqp_id", "prefix"], F.col("time_second")
    first = F.ceil(time / step_s) * step_s
    latest = [F.max(F.when(sensor_value(c).isNotNull(), F.struct("time_second", "seq", F.col(c).alias("value")))).alias(n) for c, n in SENSORS]
    # A reading right on a grid time still counts `steps` steps later; any other is too old by then.
    slots = readings.groupBy(*tube, first.alias("first"), (time == first).alias("exact")).agg(F.max("time_second").alias("last"), *latest)
    reach = F.col("first") + F.when(F.col("exact"), F.lit(steps * step_s)).otherwise(F.lit((steps - 1) * step_s))
    copied = slots.select("*", F.explode(F.sequence("first", reach, F.lit(step_s).cast("long"))).alias("grid")).filter(F.col("grid") <= LAST_SECOND)
    return copied.groupBy(*tube, "grid").agg(F.max("last").alias("last"), *[F.max(n).alias(n) for _, n in SENSORS]).select(
        *tube, F.timestamp_seconds("grid").alias("grid_time"), (F.col("grid") - F.col("last")).alias("age_seconds"), *[F.col(n)["value"].alias(n) for _, n in SENSORS])
