"""Streaming jobs equal their batch queries, however the input is cut into micro-batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tubewise import queries as q
from tubewise.plans.outputs import run_raw_archive
from tubewise.streaming.devices import read_first_seen, run_first_seen_job
from tubewise.streaming.sinks import hourly_counts, message_sizes, read_hourly_counts, run_hourly_counts
from tubewise.streaming.windows import read_windows, run_sliding_min_job

PIECES = 3


def _cut(spark, src: str, dst: str) -> str:
    """Copy the table at ``src`` into ``PIECES`` files in seq order, written one after another."""
    df = spark.read.parquet(src)
    bounds = df.approxQuantile("seq", [i / PIECES for i in range(1, PIECES)], 0.0)
    edges = [None] + bounds + [None]
    for lo, hi in zip(edges, edges[1:]):
        part = df
        if lo is not None:
            part = part.filter(F.col("seq") > lo)
        if hi is not None:
            part = part.filter(F.col("seq") <= hi)
        part.coalesce(1).write.mode("append").parquet(dst)
    return dst


@pytest.fixture(scope="module")
def cut_dir(spark, sf_small, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("cut"))
    for name in ("furnace_messages", "device_messages", "route_requests"):
        _cut(spark, os.path.join(sf_small, f"{name}.parquet"), os.path.join(d, name))
    return d


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _same(a, b):
    cols = b.columns
    assert _rows(a.select(*cols)) == _rows(b)


def test_raw_archive_repeats_no_line_after_a_restart(spark, cut_dir, tmp_path):
    source, target = os.path.join(cut_dir, "furnace_messages"), str(tmp_path / "archive")
    rows = spark.read.parquet(source)
    landing = str(tmp_path / "landing")
    for part in ("seq % 2 = 0", "seq % 2 = 1"):
        rows.filter(part).write.mode("append").parquet(landing)
        for _ in range(2):
            run_raw_archive(spark.readStream.schema(rows.schema).parquet(landing), target, str(tmp_path / "checkpoint"))
    _same(spark.read.text(target), rows.select(F.coalesce("value", F.lit("")).alias("value")))


def test_jobs_run_on_over_any_source(spark, sf_small, tmp_path):
    rows = spark.read.parquet(os.path.join(sf_small, "furnace_messages.parquet"))
    first, second = rows.filter("seq % 2 = 0"), rows.filter("seq % 2 = 1")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "counts")
    first.write.json(landing)
    query = run_hourly_counts(spark, spark.readStream.schema(rows.schema).json(landing), out, every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
        second.write.mode("append").json(landing)
        query.processAllAvailable()
    finally:
        query.stop()
    _same(read_hourly_counts(spark, out), hourly_counts(message_sizes(rows)))


def test_sliding_min_stream_equals_batch(spark, sf_small, cut_dir, tmp_path):
    out = str(tmp_path / "sliding")
    run_sliding_min_job(spark, os.path.join(cut_dir, "furnace_messages"), out, max_files=1)
    _same(read_windows(spark, out), q.sliding_min_run(spark, sf_small))


def test_sliding_min_goes_on_after_the_end(spark, sf_small, cut_dir, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    whole = spark.read.parquet(os.path.join(cut_dir, "furnace_messages"))
    middle = whole.select(F.median(F.unix_seconds("ingest_ts"))).first()[0]
    early = F.unix_seconds("ingest_ts") <= middle
    whole.filter(early).coalesce(1).write.parquet(source)
    run_sliding_min_job(spark, source, out)
    before = read_windows(spark, out).count()
    query = None
    try:
        query = run_sliding_min_job(spark, source, out, every="1 second")
        whole.filter(~early).coalesce(1).write.mode("append").parquet(source)
        query.processAllAvailable()
        assert query.isActive and query.exception() is None
    finally:
        if query:
            query.stop()
    run_sliding_min_job(spark, source, out)
    assert read_windows(spark, out).count() > before
    _same(read_windows(spark, out), q.sliding_min_run(spark, sf_small))


def test_hourly_counts_stream_equal_batch(spark, sf_small, cut_dir, tmp_path):
    from tubewise.streaming.sinks import hourly_counts, message_sizes
    from tubewise.sources import tables

    out = str(tmp_path / "hourly")
    run_hourly_counts(spark, os.path.join(cut_dir, "furnace_messages"), out, max_files=1)
    _same(read_hourly_counts(spark, out), hourly_counts(message_sizes(tables.furnace_messages(spark, sf_small))))


def test_device_first_seen_stream_equals_batch(spark, sf_small, cut_dir, tmp_path):
    out = str(tmp_path / "devices")
    run_first_seen_job(spark, os.path.join(cut_dir, "device_messages"), out, q.ALLOW_LIST, max_files=1)
    _same(read_first_seen(spark, out), q.daily_first_seen(spark, sf_small))


def test_session_stream_equals_batch(spark, sf_small, cut_dir, tmp_path):
    from tubewise.streaming.sessions import read_sessions, run_session_points

    out = str(tmp_path / "sessions")
    run_session_points(spark, os.path.join(cut_dir, "furnace_messages"), out, max_files=1)
    run_session_points(spark, os.path.join(cut_dir, "furnace_messages"), out, max_files=1)
    _same(read_sessions(spark, out), q.machine_sessions(spark, sf_small))
