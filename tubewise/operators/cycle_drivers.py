"""Which of a tube's measurements go with longer or shorter runs of the same recipe.

Each cycle gets the median of every measurement taken while it ran, and its excess:
how much longer it took than is usual for its recipe. Their rank correlation over
all cycles is a lead for what drives cycle times, whatever the unit of a measurement.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubewise.operators.cycle_forecast import recipe_name
from tubewise.session import stored

CYCLE = ["pos", "pos_prefix"]


def cycle_values(cycles: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per cycle and path with a measurement: pos, pos_prefix, excess, path, value (the median).

    A cycle's measurements are those of its tube from ``seq`` up to, but not
    including, ``pos``. They are found by blocks of ``seq`` as wide as the average
    cycle: cycles are copied to about two blocks each, and a busy tube's measurements
    spread over as many keys as it has blocks.
    """
    cycles = cycles.filter("pos > seq")
    width = math.ceil(cycles.agg(F.avg(F.col("pos") - F.col("seq"))).first()[0] or 1)
    spans = cycles.select(
        *CYCLE, "excess", "eqp_id", F.col("prefix").alias("tube"), F.col("seq").alias("begin"),
        F.explode(F.expr(f"sequence(seq div {width}, (pos - 1) div {width})")).alias("block"))
    taken = measurements.select("eqp_id", "tube", "path", "number", "seq", F.expr(f"seq div {width}").alias("block"))
    within = taken.join(spans, ["eqp_id", "tube", "block"]).filter("seq >= begin and seq < pos")
    return within.groupBy(*CYCLE, "excess", "path").agg(F.median("number").alias("value"))


def mean_ranks(rows: DataFrame, group: str, column: str, name: str) -> DataFrame:
    """Per distinct (``group``, ``column``): the rank ``name`` within the group, from 1; equal values share their mean rank.

    Values are counted and sorted over all tasks; each part of the order then adds
    the number of rows in the parts before it, so no task sorts a whole group.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    counts = rows.groupBy(group, column).agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts.repartitionByRange(parts, group, column).withColumn("part", F.spark_partition_id()), "counted_values")
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.groupBy(group, "part").agg(F.sum("n").alias("rows")).select(
        group, "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"))
    upto = F.sum("n").over(Window.partitionBy(group, "part").orderBy(column))
    return counts.join(earlier, [group, "part"]).select(
        group, column, (F.col("earlier") + upto - (F.col("n") - 1) / 2).alias(name))


def cycle_drivers(cycles: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per path: path, cycles (those with a value), correlation (Spearman's, of value and excess).

    ``cycles`` are cycle rows, of which completed ones count; ``measurements`` are rows
    (seq, eqp_id, tube, path, number). The usual time of a recipe is its median. The
    correlation is null where all values or all excesses are equal.
    """
    done = cycles.filter("kind = 'adjacent' and ct > 0").withColumn("made", recipe_name(F.col("recipe")))
    usual = done.groupBy("made").agg(F.median("ct").alias("usual"))
    compared = stored(done.join(usual, "made").select(
        *CYCLE, "eqp_id", "prefix", "seq", (F.col("ct") - F.col("usual")).alias("excess")), "compared_cycles")
    values = stored(cycle_values(compared, measurements), "cycle_values")
    ranked = values.join(mean_ranks(values, "path", "value", "by_value"), ["path", "value"]).join(
        mean_ranks(values, "path", "excess", "by_excess"), ["path", "excess"])
    found = F.try_divide(F.covar_pop("by_value", "by_excess"), F.stddev_pop("by_value") * F.stddev_pop("by_excess"))
    return ranked.groupBy("path").agg(F.count(F.lit(1)).alias("cycles"), found.alias("found")).select(
        "path", "cycles", F.when(F.col("found").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "found"))).alias("correlation"))
