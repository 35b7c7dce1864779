"""Joins of readings with the equipment-standards dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is broadcast; larger ones use a shuffle join.
BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count runs once on the dimension only; beyond the bound the join is
    planned as a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach_standard(readings: DataFrame, standards: DataFrame) -> DataFrame:
    """Each reading's ST constant by exact equipment id; null for unlisted equipment."""
    dim = small_side(standards.select("eqp_id", "st"))
    return readings.select("seq", "prefix", "id", "eqp_id").join(dim, "eqp_id", "left").select(
        "seq", "prefix", "id", "eqp_id", "st"
    )


def unknown_equipment(readings: DataFrame, standards: DataFrame) -> DataFrame:
    """Equipment with readings but no ST constant: reading count and first/last seq."""
    dim = small_side(standards.select("eqp_id"))
    missing = readings.join(dim, "eqp_id", "left_anti")
    return missing.groupBy("eqp_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
