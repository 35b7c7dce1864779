"""Previous-row lookups over long ordered histories, without hot-key tasks.

A plain ``lag`` over ``Window.partitionBy(key)`` sends a key's whole history
to one task; one busy machine tube would then hold back the job. Here each
key's history is cut into contiguous *blocks* of the order column: the
window runs per ``(key, block)``, and the first row of every block receives
the last row of the key's previous non-empty block through a small carry
table (one row per key and block). The result equals the plain window for
any block width.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = "_block"


def block_width(spark: SparkSession, lo: int | None, hi: int | None, blocks: int | None = None) -> int:
    """Width of order-column blocks so that ``[lo, hi]`` splits into about ``blocks`` blocks.

    ``blocks`` defaults to ``spark.sql.shuffle.partitions``: a hot key can then
    spread over as many tasks as the shuffle has.
    """
    if blocks is None:
        blocks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    if lo is None or hi is None or hi <= lo or blocks <= 1:
        return 1 << 62
    return max(1, (hi - lo) // blocks + 1)


def assign_blocks(df: DataFrame, order_col: str, width: int) -> DataFrame:
    """Add the block number ``floor(order_col / width)``."""
    return df.withColumn(BLOCK, F.floor(F.col(order_col) / F.lit(width)).cast("long"))


def with_previous(
    df: DataFrame,
    key: str,
    order: list[str],
    payload: list[str],
    name: str = "prev",
    materialize: Callable[[DataFrame], DataFrame] | None = None,
    repartition: bool = True,
    keep: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``name``: a struct of ``payload`` columns of the previous row of the same ``key``
    in ``order`` (null for a key's first row). ``df`` must carry the block column.

    When ``repartition`` is false the input must already be hash-partitioned on
    ``(key, block)``, as the output of this function is. ``keep`` tells from the
    previous row whether a row is wanted; others are left out before anything is
    stored, but for a few at the edges of blocks.
    """
    # An explicit partition count keeps adaptive execution from coalescing this
    # exchange, so the checkpointed rows keep their hash partitioning and the
    # carry join below needs no second exchange of the big side.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    part = df.repartition(parts, key, BLOCK) if repartition else df
    w = Window.partitionBy(key, BLOCK).orderBy(*order)
    row = F.struct(*[F.col(c) for c in payload])
    win = part.select(
        "*",
        F.lag(row).over(w).alias("_local_prev"),
        F.lead(F.lit(True)).over(w).isNull().alias("_block_last"),
    )
    if keep is not None:
        win = win.filter(F.col("_local_prev").isNull() | F.col("_block_last") | keep(F.col("_local_prev")))
    if materialize is not None:
        win = materialize(win)
    last = win.filter("_block_last").select(key, BLOCK, F.struct(*[F.col(c) for c in payload]).alias("_p"))
    carry = last.select(
        key, BLOCK, F.lag("_p").over(Window.partitionBy(key).orderBy(BLOCK)).alias("_carry")
    )
    out = win.join(carry, [key, BLOCK], "left")
    return out.withColumn(name, F.coalesce(F.col("_local_prev"), F.col("_carry"))).drop(
        "_local_prev", "_block_last", "_carry"
    )



def global_rank(df: DataFrame, order_col: str, name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ascending ``order_col`` over the whole table.

    Rows are range-partitioned on ``order_col``; each partition numbers its own
    rows and adds the row count of all lower partitions, taken from a table
    with one row per partition. No single task sees the whole table.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(parts, order_col).withColumn("_pid", F.spark_partition_id())
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    local = ranged.withColumn("_r", F.row_number().over(Window.partitionBy("_pid").orderBy(order_col)))
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_r")).cast("long"))
        .drop("_pid", "_r", "_off")
    )


def running_max(df: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` over the rows of the same ``key`` up to and including
    this one in ``order``. ``df`` must carry the block column.

    Computed per ``(key, block)`` plus the greatest value of all earlier
    blocks, taken from a per-block aggregate, so a key's history is never
    gathered in one task.
    """
    block_max = df.groupBy(key, BLOCK).agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select(key, BLOCK, F.max("_bmax").over(before).alias("_carry"))
    w = Window.partitionBy(key, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_local", F.max(value).over(w))
    out = local.join(carry, [key, BLOCK], "left")
    return out.withColumn(name, F.greatest(F.col("_local"), F.col("_carry"))).drop("_local", "_carry")
