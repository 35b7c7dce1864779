"""Every numeric measurement of every tube as one long table, whatever keys the machines send."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubewise.functions.clock import clean_clock, clock_seconds, day_key
from tubewise.functions.equipment import keep_model, normalize_equipment
from tubewise.functions.text import is_blank, lookup
from tubewise.operators.readings import CLOCK_KEY, model_of

SPACE = " \t\n\x0b\f\r"
NUMERIC_KEY = r"(?s)^Tube.*@.*%(Float|Double|Int)\z"


def number(text: Column) -> Column:
    """``text`` without outer ASCII white space as a double: a sign, digits with a decimal point, an exponent; null if it is anything else or not finite."""
    trimmed = F.btrim(text, F.lit(SPACE))
    value = F.when(trimmed.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), trimmed.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def tube_measurements(parsed: DataFrame) -> DataFrame:
    """Rows (seq, key, eqp_id, tube, path, number, ds, reason) of furnace messages with ``fields``.

    One row for each filled value under a numeric key of a tube, such as
    ``Tube3@Gas@O2@Flow%Float``: its tube is ``Tube3``, its path ``Gas@O2@Flow``.
    A value that isn't a number has the reason ``not_numeric``. A message that can't
    be read or dated gives one row without key, with ``bad_json`` or ``bad_clock``;
    other machines' messages give none.
    """
    fields = F.col("fields")
    kept = parsed.filter(fields.isNull() | keep_model(model_of(fields)))
    clock = clean_clock(lookup(fields, CLOCK_KEY), F.map_contains_key(fields, F.lit(CLOCK_KEY)))
    blank = F.col("clock").isNotNull() & is_blank(F.col("clock"))
    dated = kept.select("seq", "fields", normalize_equipment(model_of(fields))[0].alias("eqp_id"), clock.alias("clock")).withColumn(
        "ds", F.when(blank, F.lit("")).otherwise(day_key(clock_seconds(F.col("clock")))))
    fault = F.when(fields.isNull(), F.lit("bad_json")).when(F.col("ds").isNull(), F.lit("bad_clock"))
    filled = F.filter(F.map_entries(fields), lambda e: e["key"].rlike(NUMERIC_KEY) & ~is_blank(e["value"]))
    nothing = F.array(F.lit(None).cast("struct<key:string,value:string>"))
    rows = dated.select("seq", "eqp_id", "ds", fault.alias("fault"), F.explode(F.when(fault.isNull(), filled).otherwise(nothing)).alias("entry"))
    key, value = F.col("entry.key"), number(F.col("entry.value"))
    path = F.regexp_extract(key, r"(?s)^[^@]*@(.*)%[^%]*\z", 1)
    return rows.select(
        "seq", key.alias("key"), "eqp_id", F.substring_index(key, "@", 1).alias("tube"), path.alias("path"), value.alias("number"), "ds",
        F.coalesce("fault", F.when(value.isNull(), F.lit("not_numeric"))).alias("reason"))
