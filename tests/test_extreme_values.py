"""Values beyond any calendar or number range are set aside; written fields keep their white space."""

from __future__ import annotations

from pyspark.sql import functions as F

from tubewise.functions.clock import clean_clock, clock_seconds, display_time
from tubewise.operators.readings import _number_or
from tubewise.plans.outputs import write_csv


def test_clocks_out_of_range_are_null(spark):
    clocks = ["203103031015", "203103031015" + "9" * 18, "203103031015" + "9" * 30, "203103031015\n", "2031030310153045"]
    rows = spark.createDataFrame(list(enumerate(clocks)), "i int, c string").select("i", clock_seconds(F.col("c")).alias("s"), clean_clock(F.col("c"), F.lit(True)).alias("clean")).orderBy("i").collect()
    assert [r.s is None for r in rows] == [False, True, True, True, False]
    assert rows[4].s - rows[0].s == 3045 and rows[3].clean != clocks[3]
    assert spark.range(1).select(display_time(F.lit(10**17)).alias("t")).first().t is None


def test_nan_is_not_a_gas_value(spark):
    value, bad = _number_or(F.col("v"), -1.0)
    rows = spark.createDataFrame([("NaN",), ("1.5",), (" ",)], "v string").select(value.alias("v"), bad.alias("bad")).collect()
    assert [tuple(r) for r in rows] == [(None, True), (1.5, False), (-1.0, False)]


def test_csv_fields_come_back_unchanged(spark, tmp_path):
    fields = ["r20-b ", " x", 'say "so"', "a,b", "back\\slash", "two\nlines"]
    back = write_csv(spark.createDataFrame([(i, f) for i, f in enumerate(fields)], "i int, f string"), str(tmp_path / "csv"))
    assert [r.f for r in back.orderBy(F.col("i").cast("int")).collect()] == fields
