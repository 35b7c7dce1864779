"""Alerts on the message stream when a tube's bubbler runs low, cleared once the level is back.

A tube's alert is raised by the third low reading in a row and cleared by the third
in a row that isn't low. Whether the last readings agree can be told from these
readings alone, so each micro-batch is cut into blocks of ``seq`` that tasks work
through apart; only the readings at which agreement changes sides are then put in
order per tube. The last readings of each tube are kept for the next micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tubewise.operators import readings as rd
from tubewise.operators.ordered import BLOCK, assign_blocks, block_width
from tubewise.operators.parse import parse_messages
from tubewise.plans import keyed
from tubewise.streaming.sources import furnace_stream, run_stream

LOW_LEVEL = 65.0
IN_A_ROW = 3
MISSING = -100.0
TUBE = ["eqp_id", "prefix"]
ALERT_SCHEMA = "seq bigint, prefix string, eqp_id string, event string, level double"
STATE_SCHEMA = "eqp_id string, prefix string, seq bigint, level double, alert boolean"
LATE_SCHEMA = "seq bigint, prefix string, eqp_id string, level double"


def _last(rows: Column, count: int) -> Column:
    """The last ``count`` elements of an array, or all of a shorter one."""
    return F.slice(rows, F.greatest(F.size(rows) - count + 1, F.lit(1)), F.lit(count))


def settled_levels(history: DataFrame, low_level: float = LOW_LEVEL, in_a_row: int = IN_A_ROW, width: int | None = None) -> DataFrame:
    """``history`` with ``alert`` filled in and ``recent``, whether the reading is among its tube's last in its block.

    ``history`` has the columns of the state: for every tube its readings so far
    without an ``alert``, after at most ``in_a_row - 1`` older ones that have it.
    ``alert`` becomes true where the last ``in_a_row`` readings are all low, false
    where none is, and stays null in between.
    """
    width = width or block_width(history.sparkSession, *history.filter("alert is null").agg(F.min("seq"), F.max("seq")).first())
    order = Window.partitionBy(*TUBE, BLOCK).orderBy("seq")
    rows = assign_blocks(history, "seq", width).withColumn("low", F.col("level") < low_level).select(
        "*", F.collect_list("low").over(order.rowsBetween(1 - in_a_row, 0)).alias("lows"),
        F.lead("seq", in_a_row - 1).over(order).isNull().alias("recent"), F.lead("seq").over(order).isNull().alias("ends"))
    blocks = Window.partitionBy(*TUBE).orderBy(BLOCK).rowsBetween(1 - in_a_row, -1)
    before = rows.filter("ends").select(*TUBE, BLOCK, F.flatten(F.collect_list("lows").over(blocks)).alias("before"))
    # ``before`` ends with the readings just before the block, ``lows`` with this one.
    lows = _last(F.concat("before", "lows"), in_a_row)
    agreed = (F.size(lows) == in_a_row) & (F.array_min(lows) == F.array_max(lows))
    return rows.join(before, [*TUBE, BLOCK]).select(
        *TUBE, "seq", "level", F.col("alert").isNotNull().alias("known"), F.coalesce("alert", F.when(agreed, F.col("low"))).alias("alert"), "recent", BLOCK)


def level_alerts(settled: DataFrame) -> DataFrame:
    """The alerts that the new readings of :func:`settled_levels` raise or clear."""
    agreed = settled.filter("alert is not null")
    block = Window.partitionBy(*TUBE, BLOCK).orderBy("seq")
    turns = agreed.withColumn("last", F.lag("alert").over(block)).filter("last is null or last != alert")
    last = F.coalesce(F.lag("alert").over(Window.partitionBy(*TUBE).orderBy("seq")), F.lit(False))
    return turns.withColumn("last", last).filter("last != alert and not known").select(
        "seq", "prefix", "eqp_id", F.when(F.col("alert"), "raised").otherwise("cleared").alias("event"), "level")


def next_state(settled: DataFrame, in_a_row: int = IN_A_ROW) -> DataFrame:
    """Each tube's last ``in_a_row - 1`` readings, with whether it has an alert."""
    alerts = settled.groupBy(*TUBE).agg(F.coalesce(F.max_by("alert", F.when(F.col("alert").isNotNull(), F.col("seq"))), F.lit(False)).alias("alert"))
    newest = F.row_number().over(Window.partitionBy(*TUBE).orderBy(F.desc("seq")))
    kept = settled.filter("recent").select(*TUBE, "seq", "level", newest.alias("place")).filter(F.col("place") < in_a_row)
    return kept.drop("place").join(alerts, TUBE)


def run_level_alerts(spark: SparkSession, source: str | DataFrame, out: str, max_files: int | None = None, low_level: float = LOW_LEVEL,
                     in_a_row: int = IN_A_ROW, every: str | None = None, width: int | None = None) -> StreamingQuery:
    """Write every alert under ``out/alerts`` in the micro-batch that raises or clears it.

    Messages come in order of ``seq``. A reading that isn't behind its tube's last one
    counts; others are copies of earlier ones or late, and go to ``out/late``. Readings
    without a level are skipped. Each micro-batch writes folders of its own, which a
    retry overwrites from the same state, so a restart neither loses nor repeats an alert.
    ``in_a_row`` is at least 2.
    """

    def step(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        state = keyed.previous_version(s, f"{out}/state", batch_id, STATE_SCHEMA)
        readings = rd.accepted(rd.extract(parse_messages(df.distinct()))[0])
        levels = readings.select(*TUBE, "seq", F.col("gas_poci_bubb_leve").alias("level")).filter(F.col("level") != MISSING).dropDuplicates([*TUBE, "seq"])
        placed = levels.join(state.groupBy(*TUBE).agg(F.max("seq").alias("last")), TUBE, "left").persist()
        try:
            placed.filter("seq <= last").select("seq", "prefix", "eqp_id", "level").write.mode("overwrite").parquet(f"{out}/late/batch_id={batch_id}")
            fresh = placed.filter("last is null or seq > last").select(*TUBE, "seq", "level", F.lit(None).cast("boolean").alias("alert"))
            settled = settled_levels(state.unionByName(fresh), low_level, in_a_row, width).persist()
            level_alerts(settled).write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")
            next_state(settled, in_a_row).write.mode("overwrite").parquet(keyed.version_path(f"{out}/state", batch_id))
            settled.unpersist()
        finally:
            placed.unpersist()

    return run_stream(furnace_stream(spark, source, max_files), f"{out}/_checkpoint", step, every)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts raised and cleared so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts").select("seq", "prefix", "eqp_id", "event", "level")


def read_late_levels(spark: SparkSession, out: str) -> DataFrame:
    """Readings that came behind a later one of their tube: copies, or late ones."""
    return spark.read.schema(LATE_SCHEMA).parquet(f"{out}/late").select("seq", "prefix", "eqp_id", "level")
