"""Sliding-window arg-min and running-minimum filters.

Sliding windows are 1 hour long and start every 5 minutes, so a reading
lies in 12 of them. Instead of copying every reading into 12 windows, the
arg-min is taken first per 5-minute slot (no copies), and only the slot
winners are copied into the 12 windows that contain the slot. ``min`` is
associative, so the result equals the direct computation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubewise.operators.ordered import BLOCK, assign_blocks
from tubewise.schema import READING_COLUMNS

SLIDE_S = 300
LENGTH_S = 3600


def _argmin_struct(order: list[str], cols: list[str]) -> Column:
    rest = [c for c in cols if c not in order]
    return F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.struct(*rest).alias("_r"))


def sliding_argmin(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    order: list[str],
    cols: list[str] = READING_COLUMNS,
    length_s: int = LENGTH_S,
    slide_s: int = SLIDE_S,
) -> DataFrame:
    """Per ``keys`` and sliding window of ``time_col``: the row of ``cols`` smallest in ``order``.

    Windows are half-open ``[start, start + length_s)`` with starts at every
    multiple of ``slide_s`` since the epoch. Output: window_start,
    window_end, then ``cols``.
    """
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    per = length_s // slide_s
    t = F.unix_micros(F.col(time_col))
    slot = F.floor(t / F.lit(slide_s * 1_000_000)).cast("long")
    best = _argmin_struct(order, cols)
    by_slot = df.select(*keys, slot.alias("_slot"), best.alias("_b")).groupBy(*keys, "_slot").agg(
        F.min("_b").alias("_b")
    )
    starts = F.sequence(F.col("_slot") - F.lit(per - 1), F.col("_slot"))
    by_window = by_slot.select(*keys, F.explode(starts).alias("_w"), "_b").groupBy(*keys, "_w").agg(
        F.min("_b").alias("_b")
    )
    start = F.timestamp_micros(F.col("_w") * F.lit(slide_s * 1_000_000))
    end = F.timestamp_micros((F.col("_w") * F.lit(slide_s) + F.lit(length_s)) * F.lit(1_000_000))
    order_cols = [F.col("_b")[f"_o{i}"].alias(c) for i, c in enumerate(order)]
    rest = {c: F.col("_b")["_r"][c] for c in cols if c not in order}
    ordered = {c: oc for c, oc in zip(order, order_cols)}
    return by_window.select(
        start.alias("window_start"),
        end.alias("window_end"),
        *[(ordered[c] if c in ordered else rest[c].alias(c)) for c in cols],
    )


def sliding_min_run(readings: DataFrame, time_col: str = "ingest_ts") -> DataFrame:
    """Per tube and sliding hour: the whole reading with the lowest run counter (ties: smallest seq, prefix)."""
    return sliding_argmin(readings, ["id"], time_col, ["run_count", "seq", "prefix"])


def sliding_run_start(readings: DataFrame, time_col: str = "ingest_ts") -> DataFrame:
    """Per tube, run counter and sliding hour: the reading with the earliest machine time."""
    out = sliding_argmin(readings, ["id", "run_count"], time_col, ["time_second", "seq", "prefix"])
    return out


def earliest_updates(readings: DataFrame, width: int,
                     materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Readings that are the first, or strictly earlier by machine time than all before, for their
    (id, run_count), in (seq, prefix) order.

    The running minimum is split into seq blocks of ``width``: a per-block
    running minimum plus the minimum of all earlier blocks, taken from a
    small per-block aggregate. A long-lived counter value never lands in a
    single task. Only a block's own new minimums can pass, so just these are kept
    by ``materialize`` (for example a reliable checkpoint), which saves extracting
    the readings twice for the two branches.
    """
    keys = ["id", "run_count"]
    w = Window.partitionBy(*keys, BLOCK).orderBy("seq", "prefix").rowsBetween(Window.unboundedPreceding, -1)
    lows = assign_blocks(readings, "seq", width).withColumn("_local", F.min("time_second").over(w))
    lows = lows.filter(F.col("_local").isNull() | (F.col("time_second") < F.col("_local"))).drop("_local")
    if materialize is not None:
        lows = materialize(lows)
    block_min = lows.groupBy(*keys, BLOCK).agg(F.min("time_second").alias("_bmin"))
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = block_min.select(*keys, BLOCK, F.min("_bmin").over(before).alias("_carry"))
    joined = lows.join(carry, [*keys, BLOCK], "left")
    return joined.filter(F.col("_carry").isNull() | (F.col("time_second") < F.col("_carry"))).select(*READING_COLUMNS)
