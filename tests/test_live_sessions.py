"""Sessions that the stream puts out as they close, against plain Python, for any cut of the input and across a restart."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.test_late_rows import START, snapshot, write_batches
from tubewise import queries as q
from tubewise.schema import FURNACE_MESSAGE_SCHEMA
from tubewise.streaming.live_sessions import read_late_messages, read_live_sessions, run_live_sessions
from tubewise.streaming.sessions import timed_points


def plain_sessions(points: list, last_arrival: float) -> tuple[set, set]:
    """(closed sessions, late messages) of (seq, machine, machine time, arrival)."""
    late = {p[0] for p in points if p[3] - p[2] > 3600}
    closed, open_ = set(), {}
    for _, machine, at in sorted({p[:3] for p in points if p[0] not in late}, key=lambda p: p[2]):
        if machine in open_ and at - open_[machine][1] <= 600:
            open_[machine][1:] = [at, open_[machine][2] + 1]
        else:
            if machine in open_:
                closed.add((machine, *open_[machine]))
            open_[machine] = [at, at, 1]
    closed |= {(machine, *s) for machine, s in open_.items()}
    return {s for s in closed if last_arrival > s[2] + 4200}, late


@pytest.fixture(scope="module")
def messages():
    """Made-up arrivals in order, some behind their clock, some landed twice, one with a clock far ahead."""
    rng, rows = random.Random(9), []
    for i in range(150):
        arrival = 4 * i + (i // 25) * 20
        behind = rng.choice([0, 0, 0, 5, 50, 59, 61, 300])
        clock = START + dt.timedelta(minutes=arrival - behind if i != 40 else 5000)
        rows.append((i, 0, START + dt.timedelta(minutes=arrival), snapshot(i, clock.strftime("%Y%m%d%H%M%S")).replace("DF-00001", f"DF-{i % 2}")))
        if i % 9 == 0:
            rows.append(rows[-1])
    rows.append((999, 0, rows[-1][2] + dt.timedelta(minutes=1), "{not a message"))
    return rows


@pytest.mark.parametrize("cuts", [[], [60], [10, 11, 40, 41, 42, 90, 130]])
def test_sessions_for_any_cut(spark, tmp_path, messages, cuts):
    batches = [messages[a:b] for a, b in zip([0, *cuts], [*cuts, None])]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for batch in batches:  # a restart after every file
        write_batches(spark, source, [batch], FURNACE_MESSAGE_SCHEMA)
        already = read_live_sessions(spark, out).collect() if os.path.exists(f"{out}/sessions") else []
        run_live_sessions(spark, source, out, max_files=1)
        assert set(already) <= set(read_live_sessions(spark, out).collect())
    raw = spark.createDataFrame(messages, FURNACE_MESSAGE_SCHEMA)
    points = [tuple(r) for r in timed_points(q.parse_values(raw), keep=("ingest_ts",)).select(
        "seq", "eqp_id", "time_second", F.unix_timestamp("ingest_ts")).distinct().collect()]
    want, late = plain_sessions(points, raw.agg(F.unix_timestamp(F.max("ingest_ts"))).first()[0])
    got = read_live_sessions(spark, out).select("eqp_id", F.unix_timestamp("session_start"), F.unix_timestamp("session_end"), "messages").collect()
    assert sorted(tuple(r) for r in got) == sorted(want) and len(want) > 5
    assert {r.seq for r in read_late_messages(spark, out).collect()} == late and late


def test_sessions_of_landed_messages(spark, sf_small):
    raw = q.messages(spark, sf_small)
    points = [tuple(r) for r in timed_points(raw, keep=("ingest_ts",)).select("seq", "eqp_id", "time_second", F.col("ingest_ts").cast("double")).collect()]
    want, _ = plain_sessions(points, raw.agg(F.max("ingest_ts").cast("double")).first()[0])
    got = q.stream_machine_sessions_live(spark, sf_small).select("eqp_id", F.unix_timestamp("session_start"), F.unix_timestamp("session_end"), "messages").collect()
    assert sorted(tuple(r) for r in got) == sorted(want) and want
