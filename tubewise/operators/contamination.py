"""Which boats and tubes contamination can have reached from one tube, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewise.session import stored


def contamination(sightings: DataFrame, tube: str, since: int) -> DataFrame:
    """Per exposed item: kind ('tube' or 'boat'), item, exposed_at, starting from ``tube`` at epoch second ``since``.

    ``sightings`` has boat_id, the tube's id and time_second. A boat is exposed from
    its first sighting in an exposed tube, a tube from the first sighting of an
    exposed boat in it. Each round follows the items whose time of exposure became
    known or earlier in the round before, however many that takes; a sighting is
    used in the rounds in which its boat or tube is among them.
    """
    spark = sightings.sparkSession
    moves = stored(sightings.filter(F.col("time_second") >= since).select("boat_id", "id", "time_second").distinct(), "boat_moves")
    links = stored(moves.select(F.lit("tube").alias("kind"), F.col("id").alias("item"), F.lit("boat").alias("next_kind"), F.col("boat_id").alias("next"), "time_second").union(
        moves.select(F.lit("boat"), "boat_id", F.lit("tube"), "id", "time_second")), "boat_links")
    known = new = spark.createDataFrame([("tube", tube, since)], "kind string, item string, at bigint")
    while not new.isEmpty():
        reached = links.join(new, ["kind", "item"]).filter("time_second >= at").groupBy(
            F.col("next_kind").alias("kind"), F.col("next").alias("item")).agg(F.min("time_second").alias("at"))
        found = stored(known.select("*", F.lit(False).alias("fresh")).union(reached.select("*", F.lit(True))).groupBy("kind", "item").agg(
            F.min("at").alias("at"), F.min(F.when(~F.col("fresh"), F.col("at"))).alias("before")), "exposed")
        known, new = found.drop("before"), found.filter("before is null or at < before").drop("before")
    return known.select("kind", "item", F.timestamp_seconds("at").alias("exposed_at"))
