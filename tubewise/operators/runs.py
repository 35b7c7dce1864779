"""Run transitions and cycle times from ordered tube readings.

A tube's run counter rises by one per run. A *transition* is a reading at
which the counter changed from the previous reading of the same tube: on a
rise the newer reading is emitted, on a fall the older one. Consecutive
transitions then give a *cycle*: of the two, ``lo`` has the lower counter;
when the counters differ by exactly one the cycle time ``ct`` is the run time
reported by ``hi``; a larger jump is a gap with unknown ``ct``.

Order is arrival order ``(seq, prefix)`` within a tube ``id``; the machine
clock is never used for ordering. Both steps share one hash partitioning on
``(id, block)`` (see :mod:`tubewise.operators.ordered`), so the big input is
shuffled once for the whole chain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubewise.functions.clock import SENTINEL_END_TIME, display_time
from tubewise.functions.routing import row_key
from tubewise.operators.ordered import BLOCK, assign_blocks, with_previous
from tubewise.schema import CYCLE_COLUMNS, READING_COLUMNS

FIRST = "first"
ADJACENT = "adjacent"
GAP = "gap"


def _reading_struct(cols=READING_COLUMNS) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def run_transitions(
    readings: DataFrame,
    width: int,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
    skip_missing_counter: bool = False,
) -> DataFrame:
    """Transitions of accepted readings: ``pos``, ``pos_prefix`` and the emitted reading.

    ``width`` is the seq block width (:func:`tubewise.operators.ordered.block_width`).
    Identical copies of a reading (same seq and prefix) count once. With
    ``skip_missing_counter`` readings whose counter is missing (-1) are left
    out first. The output keeps the block column for :func:`cycle_times`.
    """
    r = readings.select(*READING_COLUMNS)
    if skip_missing_counter:
        r = r.filter(F.col("run_count") != -1)
    r = assign_blocks(r, "seq", width)

    def changed(prev: Column) -> Column:
        copy = (prev["seq"] == F.col("seq")) & (prev["prefix"] == F.col("prefix"))
        return prev.isNotNull() & ~F.coalesce(copy, F.lit(False)) & (prev["run_count"] != F.col("run_count"))

    r = with_previous(r, "id", ["seq", "prefix"], READING_COLUMNS, "prev", materialize, keep=changed)
    prev = F.col("prev")
    emitted = F.when(F.col("run_count") > prev["run_count"], _reading_struct()).otherwise(prev)
    # The emitted reading always belongs to the same tube, so ``id`` is taken from
    # the row itself: the output then keeps the (id, block) hash partitioning and
    # the cycle step needs no new exchange.
    return r.filter(changed(prev)).select(
        F.col("seq").alias("pos"),
        F.col("prefix").alias("pos_prefix"),
        BLOCK,
        "id",
        emitted.alias("e"),
    ).select("pos", "pos_prefix", BLOCK, *[F.col(c) if c == "id" else F.col("e")[c].alias(c) for c in READING_COLUMNS])


def cycle_times(
    transitions: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
    end_time_unit: str = "ms",
    rowkey_with_tube: bool = False,
) -> DataFrame:
    """Cycle rows from :func:`run_transitions` output, with a ``reason`` column.

    ``reason`` is ``bad_run_time`` (hi's run time is not a number) or
    ``blank_test_time`` (lo has no clock) for adjacent cycles that cannot be
    computed; such rows go to the quarantine. ``end_time_unit='s'`` adds the
    cycle time as seconds instead of milliseconds; ``rowkey_with_tube`` keys
    rows by tube id instead of equipment id.
    """
    t = with_previous(
        transitions, "id", ["pos", "pos_prefix"], READING_COLUMNS, "tprev", materialize, repartition=False
    )
    cur = _reading_struct()
    prev = F.col("tprev")
    up = prev["run_count"] < F.col("run_count")
    lo = F.when(up, prev).otherwise(cur)
    hi = F.when(up, cur).otherwise(prev)
    diff = F.abs(F.col("run_count").cast("long") - prev["run_count"].cast("long"))
    t = t.select("pos", "pos_prefix", BLOCK, prev.isNull().alias("_first"), diff.alias("_diff"),
                 F.when(prev.isNull(), cur).otherwise(lo).alias("lo"), hi.alias("hi"))
    t = t.filter(F.col("_first") | (F.col("_diff") != 0))
    lo_c = F.col("lo")
    ct_adj = F.col("hi")["run_time"].try_cast("double").try_cast("long")
    adjacent = ~F.col("_first") & (F.col("_diff") == 1)
    ct = F.when(adjacent, ct_adj).otherwise(F.lit(-1).cast("long"))
    if end_time_unit == "s":
        shift = F.col("ct")
    else:
        shift = F.floor(F.col("ct") / 1000)
    key = lo_c["id"] if rowkey_with_tube else lo_c["eqp_id"]
    t = t.select(
        "*",
        ct.alias("ct"),
        F.when(F.col("_first"), F.lit(FIRST)).when(adjacent, F.lit(ADJACENT)).otherwise(F.lit(GAP)).alias("kind"),
        F.when(F.col("_first"), F.lit("")).otherwise(row_key(lo_c["time_second"], key)).alias("rowkey"),
    )
    blank_test_time = F.coalesce(F.trim(lo_c["test_time"]) == "", F.lit(True))
    end_time = F.when(adjacent, display_time(lo_c["time_second"] + shift)).otherwise(F.lit(SENTINEL_END_TIME))
    beyond = lo_c["time_second"].isNotNull() & end_time.isNull()
    reason = F.when(adjacent & (F.col("ct").isNull() | beyond), F.lit("bad_run_time")).when(
        adjacent & blank_test_time, F.lit("blank_test_time")
    )
    t = t.select("*", reason.alias("reason"), end_time.alias("end_time"))
    t = t.filter(F.col("reason").isNotNull() | (F.col("ct") != -100) | ~adjacent)
    return t.select(
        *[lo_c[c].alias(c) for c in READING_COLUMNS],
        "rowkey", "ct", "end_time", "kind", "pos", "pos_prefix", BLOCK, "reason",
    )


def cycle_rows(cycles: DataFrame) -> DataFrame:
    """Accepted cycle rows in the published column order."""
    return cycles.filter(F.col("reason").isNull()).select(*CYCLE_COLUMNS)
