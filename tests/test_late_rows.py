"""Rows that reach a stream late end up in its output or among its rejects."""

from __future__ import annotations

import datetime as dt
import json

from tubewise.operators.records import encode_records
from tubewise.plans.cycle_job import read_cycles, run_cycle_job
from tubewise.plans.export import export_records
from tubewise.schema import FURNACE_MESSAGE_SCHEMA
from tubewise.streaming.devices import read_first_seen, run_first_seen_job
from tubewise.streaming.readings import read_readings, read_rejects, run_readings_stream
from tubewise.streaming.windows import read_windows, run_sliding_min_job

START = dt.datetime(2031, 3, 3, 8)


def snapshot(i: int, clock: str | None = None) -> str:
    """A made-up message of one machine whose tube 1 starts a new run every time."""
    when = clock if clock is not None else (START + dt.timedelta(minutes=i)).strftime("%Y%m%d%H%M%S00")
    return json.dumps({"MDLN%String": "DF-00001", "Clock%String": when, "Recipe%String": "r1",
                       "Tube1@DataVar@All@RunCount%Double": str(i), "Tube1@DataVar@All@RunTime%Double": "60"})


def write_batches(spark, folder: str, batches: list, schema: str) -> str:
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return folder


def lagging(count: int = 24) -> list:
    """Three batches in which every second message is of a partition six hours behind."""
    rows = [(i, i % 2, START + dt.timedelta(minutes=10 * i) - dt.timedelta(hours=6) * (i % 2), snapshot(i))
            for i in range(1, count + 1)]
    return [rows[:8], rows[8:16] + rows[:1], rows[16:]]


def test_readings_of_a_lagging_partition_are_kept(spark, tmp_path):
    source = write_batches(spark, str(tmp_path / "in"), lagging(), FURNACE_MESSAGE_SCHEMA)
    out = str(tmp_path / "out")
    run_readings_stream(spark, source, out, max_files=1)
    assert sorted(r.seq for r in read_readings(spark, out).collect()) == list(range(1, 25))


def test_readings_behind_closed_windows_are_rejected(spark, tmp_path):
    source = write_batches(spark, str(tmp_path / "in"), lagging(), FURNACE_MESSAGE_SCHEMA)
    out = str(tmp_path / "out")
    run_sliding_min_job(spark, source, out, max_files=1)
    rejects = {r.seq: r.reason for r in read_rejects(spark, out).collect()}
    assert set(rejects.values()) == {"window_closed"} and {9, 11, 13, 15, 17, 19, 21, 23} <= set(rejects)
    shown = [(r.id, r.window_start) for r in read_windows(spark, out).collect()]
    assert len(shown) == len(set(shown))


def test_readings_behind_their_tube_are_rejected(spark, tmp_path):
    rows = [(i, 0, START + dt.timedelta(minutes=i), snapshot(i)) for i in range(1, 31)]
    source = write_batches(spark, str(tmp_path / "in"), [rows[:10], rows[20:], rows[10:20]], FURNACE_MESSAGE_SCHEMA)
    out = str(tmp_path / "out")
    run_cycle_job(spark, source, out, max_files=1, keep_readings=False)
    late = spark.read.parquet(f"{out}/cycle_rejects").filter("reason = 'late_reading'")
    assert sorted(r.pos for r in late.collect()) == list(range(11, 21))
    cycles = read_cycles(spark, out)
    assert sorted(r.pos for r in cycles.collect()) == [*range(2, 11), *range(21, 31)]
    exported = export_records(spark, f"{out}/records", f"{out}/export", f"{out}/positions")
    assert exported.count() == encode_records(cycles).count() == 19


def test_readings_without_a_day_keep_it_empty(spark, tmp_path):
    source = write_batches(spark, str(tmp_path / "in"), [[(1, 0, START, snapshot(1, clock=" "))]], FURNACE_MESSAGE_SCHEMA)
    out = str(tmp_path / "out")
    run_readings_stream(spark, source, out)
    assert [r.ds for r in read_readings(spark, out).collect()] == [""]


def test_a_clock_ahead_shuts_out_no_other_device(spark, tmp_path):
    def event(seq, device, days):
        at = int((START + dt.timedelta(days=days)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        value = {"type": "t", "gmtCreate": at, "data": json.dumps({"partner": "abc", "deviceId": device})}
        return seq, START, json.dumps(value)

    batches = [[event(1, "ahead", 900), event(2, "a", 0)], [event(3, "b", 0), event(4, "a", 0)], [event(5, "a", 1)]]
    source = write_batches(spark, str(tmp_path / "in"), batches, "seq bigint, ingest_ts timestamp, value string")
    out = str(tmp_path / "out")
    run_first_seen_job(spark, source, out, "abc", max_files=1)
    assert sorted(r.seq for r in read_first_seen(spark, out).collect()) == [1, 2, 3, 5]
