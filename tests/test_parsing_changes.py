"""Strict JSON objects, replaced days, busy time, and the history and changes of cells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tubewise import queries as q
from tubewise.operators import reports
from tubewise.operators.parse import json_object, parse_messages
from tubewise.plans.outputs import backfill_days, read_cycle_table


def test_only_whole_objects_parse(spark):
    texts = {'{"a":"1"}': {"a": "1"}, ' \n{"a":"1"}\r\n': {"a": "1"}, "{}": {}, '{"a":"1"}{"b":"2"}': None, '{"a":"1"},{}': None,
             '{"a":"1"} x': None, '[{"a":"1"}]': None, '{"a":"1"': None, "": None, "null": None, "7": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_object(F.col("t")).alias("m")).collect()
    assert {r.t: r.m for r in rows} == texts


def test_backfill_clears_days_without_cycles(spark, sf_small, tmp_path):
    target, cycles = str(tmp_path / "cycles"), q.cycle_times(spark, sf_small).persist()
    by_day = {r.ds: r["count"] for r in cycles.groupBy("ds").count().collect()}
    stored = backfill_days(cycles, target, "20310304", "20310307").groupBy("ds").count().collect()
    assert {r.ds: r["count"] for r in stored} == {d: n for d, n in by_day.items() if "20310304" <= d <= "20310307"}
    left = backfill_days(cycles.filter("ds != '20310307'"), target, "20310305", "20310307")
    assert {r.ds for r in left.select("ds").distinct().collect()} == {"20310305"}
    assert {r.ds for r in read_cycle_table(spark, target).select("ds").distinct().collect()} == {"20310304", "20310305"}


def test_busy_time_counts_once_and_splits_at_midnight(spark):
    day = 22_000 * 86400
    runs = [("a", day + 10, 100), ("a", day + 50, 20), ("a", day + 100, 30), ("a", day + 86400 - 5, 15), ("b", day, 86400),
            ("b", day, 90000), ("b", -1, 50)]
    rows = spark.createDataFrame([(i, s, c, "adjacent") for i, s, c in runs], "id string, time_second long, ct long, kind string")
    got = sorted((r.id, r.day, r.busy_seconds) for r in reports.tube_utilization_daily(rows).collect())
    first = dt.date(1970, 1, 1) + dt.timedelta(days=22_000)
    assert got == [("a", first, 125), ("a", first + dt.timedelta(days=1), 10), ("b", first, 86400)]


def test_quarantine_agrees_with_its_report(spark, sf_small):
    rows = q.quarantine_job(spark, sf_small)
    report = q.quarantine_report(spark, sf_small)
    counts = rows.filter("level != 'cycle'").groupBy("reason").count()
    assert {r.reason: r["count"] for r in counts.collect()} == {r[0]: r[1] for r in report.select("reason", report.columns[-1]).collect()}
    assert rows.count() == rows.select("seq", "prefix").distinct().count()


def test_numbers_keep_their_text(spark):
    texts = {
        '{"a": 1.50, "b":1E3 ,"c":-0, "d": "x\\": 1.50, y", "e": true, "f": 12345678901234567890.10}':
            {"a": "1.50", "b": "1E3", "c": "-0", "d": 'x": 1.50, y', "e": "true", "f": "12345678901234567890.10"},
        '{"a": 01}': None, '{"a": 1.}': None, '{"a": 1.50': None, '{"a": "1.50"}': {"a": "1.50"}, '{"a": {"b": 7}}': {"a": '{"b":7}'},
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "seq bigint, value string")
    assert {r.value: r.fields for r in parse_messages(rows).collect()} == texts
