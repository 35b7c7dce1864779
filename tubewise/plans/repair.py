"""Messages set aside for wrong escapes, repaired and added to the readings they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubewise.functions.text import scrub
from tubewise.operators import readings as rd
from tubewise.operators.parse import numbers_as_strings, parse_messages, parse_object
from tubewise.plans import keyed
from tubewise.schema import READING_COLUMNS, ddl

ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'


def doubled_backslashes(text: Column) -> Column:
    """``text`` with every backslash doubled that starts no valid JSON escape, read from left to right."""
    return F.regexp_replace(text, rf"\G((?:[^\\]++|{ESCAPE})*+)\\", r"$1\\\\")


def repair_messages(messages: DataFrame, table: str) -> DataFrame:
    """Add the readings of repairable messages to the table in the folder ``table``, by day, and return them.

    ``messages`` are landed messages; those that parse as they are don't count. What
    can't be repaired, and bad readings of repaired messages, are written with a
    reason under ``<table>_rejects``. Readings that the table already holds aren't
    added again.
    """
    spark = messages.sparkSession
    broken = parse_messages(messages).filter(F.col("fields").isNull()).drop("fields")
    rows = rd.tube_records(rd.message_frame(parse_object(broken, numbers_as_strings(doubled_backslashes(scrub(F.col("value"))))))).persist()
    try:
        rd.rejected(rows).write.mode("overwrite").parquet(f"{table}_rejects")
        repaired = rd.accepted(rows.filter(F.col("prefix").isNotNull())).select(*READING_COLUMNS).distinct()
        there = _readings(spark, table)
        repaired.join(there.select("seq", "prefix"), ["seq", "prefix"], "left_anti").select(*READING_COLUMNS, F.col("ds").alias("day")).write.mode(
            "append").partitionBy("day").parquet(table)
        return _readings(spark, table).join(broken.select("seq").distinct(), "seq", "left_semi")
    finally:
        rows.unpersist()


def _readings(spark, table: str) -> DataFrame:
    if not keyed.exists(spark, table):
        return spark.createDataFrame([], ddl(READING_COLUMNS))
    return spark.read.schema(ddl(READING_COLUMNS) + ", day string").parquet(table).select(*READING_COLUMNS)
