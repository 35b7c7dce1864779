"""Sliding arg-min, running minimum, sessions and boat-tube components on small made-up tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st

from tubewise.operators import windows
from tubewise.operators.graph import boat_tube_components, connected_components
from tubewise.operators.sessions import sessions
from tubewise.schema import READING_COLUMNS, ddl


def _reading(seq, tube, count, t, time_second=0):
    row = dict.fromkeys(READING_COLUMNS)
    row.update(seq=seq, prefix="Tube1", id=tube, run_count=count, time_second=time_second)
    return tuple(row[c] for c in READING_COLUMNS) + (t,)


def _frame(spark, rows):
    return spark.createDataFrame(rows, ddl(READING_COLUMNS) + ", ingest_ts timestamp")


def test_sliding_min_worked_example(spark):
    day = dt.datetime(2020, 6, 22)
    rows = [_reading(1, "a", 7, day.replace(hour=10, minute=1)), _reading(2, "a", 6, day.replace(hour=10, minute=7)),
            _reading(3, "a", 6, day.replace(hour=10, minute=8))]
    out = windows.sliding_min_run(_frame(spark, rows)).collect()
    got = {r.window_start.strftime("%H:%M"): r.seq for r in out}
    assert len(got) == 13
    assert got["09:05"] == 1
    assert all(seq == 2 for start, seq in got.items() if start != "09:05")


def test_earliest_updates_for_any_block_width(spark):
    # Made-up machine times for one tube and counter, in arrival order.
    times = [50, 60, 40, 40, 45, 30, 70, 10]
    rows = [_reading(i + 1, "a", 3, dt.datetime(2020, 1, 1), t) for i, t in enumerate(times)]
    want = [1, 3, 6, 8]
    for width in (1, 2, 3, 1 << 62):
        got = sorted(r.seq for r in windows.earliest_updates(_frame(spark, rows), width).collect())
        assert got == want, width


def brute_sessions(rows, gap=600):
    out = []
    by = {}
    for eqp, t, seq in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by.setdefault(eqp, []).append(t)
    for eqp, ts in by.items():
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((eqp, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((eqp, start, prev, n))
    return sorted(out)


@settings(max_examples=8, deadline=None)
@given(gaps=st.lists(st.sampled_from([0, 30, 599, 600, 601, 5000]), min_size=1, max_size=30),
       width=st.sampled_from([1, 700, 1 << 40]))
def test_sessions_match_brute_force(spark, gaps, width):
    t, rows = 1_700_000_000, []
    for i, g in enumerate(gaps):
        t += g
        rows.append(("m1" if i % 3 else "m2", t, i))
    df = spark.createDataFrame(rows, "eqp_id string, time_second bigint, seq bigint")
    got = sorted((r.eqp_id, int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp()),
                  int(r.session_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.messages)
                 for r in sessions(df, width=width).collect())
    assert got == brute_sessions(rows)


def brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for boat, tube in edges:
        parent[find(("boat", boat))] = find(("tube", tube))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = set()
    for members in groups.values():
        tubes = sorted(n for k, n in members if k == "tube")
        for k, n in members:
            out.add((k, n, tubes[0], len(tubes)))
    return out


@settings(max_examples=8, deadline=None)
@given(edges=st.lists(st.tuples(st.sampled_from(["B1", "B2", "B3", "B4", "T-1"]),
                                st.sampled_from(["T-1", "T-2", "T-3", "T-4", "T-5"])), min_size=1, max_size=12))
def test_components_match_union_find(spark, edges):
    df = spark.createDataFrame(edges, "boat_id string, id string")
    got = {(r.kind, r.name, r.component, r.size) for r in boat_tube_components(df).collect()}
    assert got == brute_components(edges)


def test_a_long_chain_ends_in_few_rounds(spark, monkeypatch):
    from tubewise.operators import graph

    rounds, save = [], graph._checkpoint
    monkeypatch.setattr(graph, "_checkpoint", lambda edges: rounds.append(1) or save(edges))
    order = [(i * 379) % 1000 for i in range(1000)]
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(5000, 5000), (None, 7)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(1000), 0), 5000: 5000}
    assert len(rounds) <= 14
