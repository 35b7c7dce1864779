"""Forecasts of how long a tube's run takes, from its recipe, the tube and the bubbler temperature.

The forecast is the recipe's mean cycle time, moved by how much warmer or colder the
bubbler has been than usual for the recipe and by how the tube differs from others.
All of it is learned from grouped sums over the cycles before a given day. What a
forecast reads of its tube are the last few readings up to the cycle's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubewise.operators.analytics import sensor_value
from tubewise.session import stored

COLUMNS = ["pos", "pos_prefix", "id", "recipe", "ds", "ct"]


def recipe_name(recipe: Column) -> Column:
    """A recipe's name without outer white space, in lower case; empty for null."""
    return F.lower(F.regexp_replace(F.coalesce(recipe, F.lit("")), r"^\s+|\s+\z", ""))


def recent_readings(readings: DataFrame, last: int = 12, slot_s: int = 43_200) -> DataFrame:
    """Per reading (id, seq, prefix): the recipe of the tube's reading before it, and the mean bubbler temperature of its ``last`` readings, itself included.

    A tube's readings are dealt over slots of arrival time, each with a copy of the
    slot before it, so a memory reaches at least one slot back and no task holds a
    tube's whole history.
    """
    slot = F.floor(F.unix_seconds("ingest_ts") / slot_s)
    rows = readings.select("id", "seq", "prefix", recipe_name(F.col("recipe")).alias("recipe_now"), sensor_value("gas_poci_bubb_temp_act").alias("temp"), slot.alias("own"))
    rows = rows.select("*", F.explode(F.array("own", F.col("own") + 1)).alias("slot"))
    order = Window.partitionBy("id", "slot").orderBy("seq", "prefix")
    return rows.select(
        "id", "seq", "prefix", "own", "slot", F.coalesce(F.lag("recipe_now").over(order), "recipe_now").alias("made_with"),
        F.avg("temp").over(order.rowsBetween(1 - last, 0)).alias("temp")).filter("own = slot").drop("own", "slot")


def forecast_cycle_times(cycles: DataFrame, readings: DataFrame, first_day: str, weight: float = 5.0) -> DataFrame:
    """Per completed cycle from ``first_day`` (yyyyMMdd) on: its place, tube, recipe, day and ct, ``baseline`` and ``predicted``.

    ``cycles`` are cycle rows, ``readings`` the tube readings they come from, with
    ``ingest_ts``. Cycles before ``first_day`` are learned from; ``baseline`` is their
    mean. A reported run time belongs to the run that ended just before the cycle's
    own reading, so it is the recipe of the reading before that counts. Recipes and
    tubes with few cycles are drawn towards the mean by ``weight`` cycles; unknown
    ones, and missing temperatures, count as average. Without cycles to learn from
    there are no forecasts.
    """
    done = cycles.filter("kind = 'adjacent' and ct > 0").select(*COLUMNS, "seq", "prefix")
    rows = stored(done.join(recent_readings(readings), ["id", "seq", "prefix"]), "cycles_to_forecast")
    known = rows.filter(F.col("ds") < first_day)
    count, baseline, warmth = known.agg(F.count(F.lit(1)), F.avg("ct"), F.avg("temp")).first()
    if not count:
        return done.select(*COLUMNS, F.lit(0.0).alias("baseline"), F.lit(0.0).alias("predicted")).limit(0)
    n = F.count(F.lit(1))
    recipes = stored(known.groupBy("made_with").agg(
        ((F.sum("ct") + baseline) / (n + 1)).alias("usual"), F.coalesce(F.avg("temp"), F.lit(warmth)).alias("usual_temp")), "recipe_means")

    def by_recipe(cycles: DataFrame) -> DataFrame:
        joined = cycles.join(recipes, "made_with", "left")
        warmer = F.col("temp") - F.coalesce("usual_temp", F.lit(warmth))
        return joined.select("*", F.coalesce(warmer, F.lit(0.0)).alias("warmer"), F.coalesce("usual", F.lit(baseline)).alias("mean"))

    left = by_recipe(known).withColumn("rest", F.col("ct") - F.col("mean"))
    slope = left.agg(F.sum(F.col("warmer") * F.col("rest")) / F.nullif(F.sum(F.col("warmer") ** 2), F.lit(0.0))).first()[0] or 0.0
    tubes = left.groupBy("id").agg((F.sum(F.col("rest") - slope * F.col("warmer")) / (n + weight)).alias("own"))
    asked = by_recipe(rows.filter(F.col("ds") >= first_day)).join(tubes, "id", "left")
    predicted = F.col("mean") + slope * F.col("warmer") + F.coalesce("own", F.lit(0.0))
    return asked.select(*COLUMNS, F.lit(baseline).alias("baseline"), predicted.alias("predicted"))
