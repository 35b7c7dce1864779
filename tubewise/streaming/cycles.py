"""Cycle times on a message stream.

Each tube keeps two rows of state: its last reading and its last transition.
A micro-batch puts them before the tube's new readings and runs the same
operators as the batch query (:mod:`tubewise.operators.runs`), so a busy tube
is split over many tasks here too. State never expires: a tube may pause for
weeks and its next reading must still pair with the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewise.operators import runs
from tubewise.operators.ordered import BLOCK, assign_blocks, block_width
from tubewise.schema import CYCLE_COLUMNS, READING_COLUMNS, TRANSITION_COLUMNS
from tubewise.session import materialize

LATE_READING = "late_reading"


def split_late(readings: DataFrame, last_readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings after their tube's last one, rejects behind it), in (seq, prefix) order.

    Transitions before the last reading are settled, so a reading that arrives
    behind it is rejected as ``late_reading``; a copy of the last reading itself
    is neither. A copy of an earlier reading can't be told from a late one.
    """
    place = F.struct("seq", "prefix")
    last = last_readings.select("id", place.alias("_last"))
    placed = readings.select(*READING_COLUMNS).join(last, "id", "left")
    fresh = placed.filter(F.col("_last").isNull() | (place > F.col("_last"))).select(*READING_COLUMNS)
    late = placed.filter(place < F.col("_last")).select(
        F.col("seq").alias("pos"), F.col("prefix").alias("pos_prefix"), F.lit(LATE_READING).alias("reason")
    )
    return fresh, late


def advance(fresh: DataFrame, last_readings: DataFrame, last_transitions: DataFrame,
            **options) -> tuple[DataFrame, DataFrame]:
    """(cycle rows with ``reason``, new transitions) of readings that follow the stored state."""
    lo, hi = fresh.agg(F.min("seq"), F.max("seq")).first()
    width = block_width(fresh.sparkSession, lo, hi)
    history = last_readings.select(*READING_COLUMNS).unionByName(fresh)
    new = runs.run_transitions(history, width, materialize)
    stored = assign_blocks(last_transitions.select(*TRANSITION_COLUMNS), "pos", width)
    cycles = runs.cycle_times(new.select(*TRANSITION_COLUMNS, BLOCK).unionByName(stored), materialize, **options)
    place = ["pos", "pos_prefix"]
    cycles = cycles.join(last_transitions.select(*place), place, "left_anti")
    return cycles.select(*CYCLE_COLUMNS, "reason"), new.select(*TRANSITION_COLUMNS)


def last_transition_per_tube(transitions: DataFrame) -> DataFrame:
    """One row per tube ``id``: the transition with the greatest (pos, pos_prefix)."""
    best = transitions.groupBy("id").agg(
        F.max_by(F.struct(*TRANSITION_COLUMNS), F.struct("pos", "pos_prefix")).alias("t")
    )
    return best.select("t.*")
