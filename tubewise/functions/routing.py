"""Output-topic routing and row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of output-topic partitions used by the cycle job's record encoder.
DEFAULT_PARTITIONS = 12


def string_hash32(s: Column) -> Column:
    """The 32-bit signed string hash ``h = 31*h + c`` over the UTF-16 code units of ``s``.

    Characters outside the Basic Multilingual Plane count as their two surrogate
    code units. Evaluated with Spark higher-order functions, no Python.
    """
    unsigned = F.aggregate(
        F.split(s, ""),
        F.lit(0).cast("long"),
        lambda h, ch: F.when(
            F.ascii(ch) > 65535,
            F.pmod(
                h * 961
                + (F.lit(0xD800) + F.shiftright(F.ascii(ch) - 0x10000, 10)) * 31
                + (F.lit(0xDC00) + (F.ascii(ch) - 0x10000).bitwiseAND(0x3FF)),
                F.lit(4294967296),
            ),
        ).otherwise(F.pmod(h * 31 + F.ascii(ch), F.lit(4294967296))),
    )
    return F.when(unsigned >= 2147483648, unsigned - 4294967296).otherwise(unsigned).cast("int")


def route_partition_of(h: Column, partitions: int = DEFAULT_PARTITIONS) -> Column:
    """Non-negative partition ``h mod partitions``."""
    return F.pmod(h, F.lit(partitions)).cast("int")


def row_key(time_second: Column, key: Column) -> Column:
    """Reversed digits of the epoch second, a vertical bar, then ``key`` (spreads writes by time)."""
    return F.concat(F.reverse(time_second.cast("string")), F.lit("|"), key)
