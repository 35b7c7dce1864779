"""Run transitions and cycle times: the worked example, a brute-force model and the streaming rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st

from tubewise.functions.clock import SENTINEL_END_TIME
from tubewise.operators import runs
from tubewise.schema import READING_COLUMNS, TRANSITION_COLUMNS, ddl
from tubewise.session import materialize
from tubewise.streaming.cycles import advance, last_transition_per_tube, split_late
from tubewise.streaming.readings import latest_per_tube

DAY = dt.datetime(2020, 6, 22, tzinfo=dt.timezone.utc)


def reading(tube, seq, hhmm, run_count, run_time, eqp="Z2-DF-01"):
    h, m = hhmm
    t = DAY + dt.timedelta(hours=h, minutes=m)
    secs = int(t.timestamp())
    row = dict.fromkeys(READING_COLUMNS)
    row.update(
        seq=seq, prefix=f"Tube{tube[-1]}", id=tube, eqp_id=eqp, site="Z2", clock=t.strftime("%Y%m%d%H%M%S00"),
        tube_id=tube[-1], text1="", text2="", text3="", text4="", boat_id="", gas_poci_bubb_leve=-100.0,
        gas_n2_poci3_volume_act=-100.0, gas_poci_bubb_temp_act=-100.0, recipe="R7", run_count=run_count,
        run_no_lef=-1, vacuum_door_Pressure="-1", run_time=run_time, time_second=secs,
        ds=t.strftime("%Y%m%d"), test_time=t.strftime("%Y-%m-%d %H:%M:%S"),
    )
    return row


# Two made-up tube series that reach every transition and cycle rule.
SERIES = [
    ("a", 1, (10, 0), 5, "100"), ("a", 2, (10, 10), 5, "700"), ("a", 3, (10, 20), 6, "3600"),
    ("a", 4, (10, 30), 6, "600"), ("a", 5, (11, 20), 7, "3500.9"), ("a", 6, (12, 20), 9, "3400"),
    ("a", 7, (12, 30), 8, "50"), ("a", 8, (12, 40), 9, "1200"), ("a", 9, (13, 20), 10, "-100"),
    ("a", 10, (14, 20), 11, "-1"), ("a", 11, (14, 30), 0, "0"), ("a", 12, (15, 30), 1, "3000"),
    ("b", 1, (10, 0), 6, "10"), ("b", 2, (10, 10), 7, "2000"), ("b", 3, (10, 20), 5, "30"),
    ("b", 4, (10, 30), 6, "40"),
]


def _readings(spark, rows):
    # Series "a" and "b" share seq numbers; give "b" its own range so (seq, prefix) stays a key.
    return spark.createDataFrame([tuple(r[c] for c in READING_COLUMNS) for r in rows], ddl(READING_COLUMNS))


def _series_rows():
    rows = []
    for tube, seq, hhmm, count, rt in SERIES:
        rows.append(reading(tube, seq + (100 if tube == "b" else 0), hhmm, count, rt))
    return rows


def _cycles(spark, rows, width=1 << 62):
    t = runs.run_transitions(_readings(spark, rows), width)
    return runs.cycle_rows(runs.cycle_times(t))


def test_worked_example(spark):
    got = {(r.id, r.pos): r for r in _cycles(spark, _series_rows()).collect()}
    want = {
        ("a", 3): (3, "first", -1, SENTINEL_END_TIME, ""),
        ("a", 5): (3, "adjacent", 3500, "2020-06-22 10:20:03", "0021282951|Z2-DF-01"),
        ("a", 6): (5, "gap", -1, SENTINEL_END_TIME, None),
        ("a", 10): (9, "adjacent", -1, "2020-06-22 13:19:59", None),
        ("a", 12): (12, "gap", -1, SENTINEL_END_TIME, None),
        ("b", 102): (102, "first", -1, SENTINEL_END_TIME, ""),
        ("b", 104): (104, "adjacent", 2000, "2020-06-22 10:30:02", None),
    }
    assert set(got) == set(want)
    for k, (seq, kind, ct, end, key) in want.items():
        r = got[k]
        assert (r.seq, r.kind, r.ct, r.end_time) == (seq, kind, ct, end), k
        if key is not None:
            assert r.rowkey == key
        elif kind != "first":
            assert r.rowkey.endswith("|Z2-DF-01") and r.rowkey[::-1].split("|")[-1].isdigit()


def test_corrected_options(spark):
    t = runs.run_transitions(_readings(spark, _series_rows()), 1 << 62)
    rows = runs.cycle_rows(runs.cycle_times(t, end_time_unit="s", rowkey_with_tube=True)).collect()
    r = next(x for x in rows if x.id == "a" and x.pos == 5)
    assert r.end_time == "2020-06-22 11:18:20"
    assert r.rowkey == "0021282951|a"


def brute_force(rows):
    """Plain-Python transitions and cycles, straight from the rules."""
    out = []
    by_id = {}
    for r in sorted(rows, key=lambda x: (x["seq"], x["prefix"])):
        by_id.setdefault(r["id"], []).append(r)
    for tube, series in by_id.items():
        trans = []
        for v1, v2 in zip(series, series[1:]):
            if v2["run_count"] > v1["run_count"]:
                trans.append((v2["seq"], v2))
            elif v2["run_count"] < v1["run_count"]:
                trans.append((v2["seq"], v1))
        if trans:
            out.append((tube, trans[0][0], trans[0][1]["seq"], "first", -1))
        for (p1, t1), (p2, t2) in zip(trans, trans[1:]):
            d = abs(t2["run_count"] - t1["run_count"])
            if d == 0:
                continue
            lo, hi = (t1, t2) if t1["run_count"] < t2["run_count"] else (t2, t1)
            if d > 1:
                out.append((tube, p2, lo["seq"], "gap", -1))
                continue
            ct = int(float(hi["run_time"]))
            if ct == -100:
                continue
            out.append((tube, p2, lo["seq"], "adjacent", ct))
    return sorted(out)


series_strategy = st.lists(
    st.tuples(st.sampled_from(["x", "y"]), st.integers(-1, 6), st.sampled_from(["10", "-100", "-1", "2500.5"])),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None)
@given(series=series_strategy, width=st.sampled_from([1, 3, 7, 1 << 62]))
def test_matches_brute_force_for_any_block_width(spark, series, width):
    rows = [reading(t, i + 1, (10, i % 60), c, rt) for i, (t, c, rt) in enumerate(series)]
    got = sorted((r.id, r.pos, r.seq, r.kind, r.ct) for r in _cycles(spark, rows, width).collect())
    assert got == brute_force(rows)


@settings(max_examples=4, deadline=None)
@given(series=series_strategy, cut=st.integers(1, 20))
def test_stream_steps_match_brute_force_however_cut(spark, series, cut):
    rows = [reading(t, i + 1, (10, i % 60), c, rt) for i, (t, c, rt) in enumerate(series)]
    last = spark.createDataFrame([], ddl(READING_COLUMNS))
    transitions = spark.createDataFrame([], ddl(TRANSITION_COLUMNS))
    got = []
    for part in (rows[:cut], rows[cut:], rows[:cut]):  # the last part replays a batch
        new = spark.createDataFrame([tuple(r[c] for c in READING_COLUMNS) for r in part], ddl(READING_COLUMNS))
        fresh, _ = split_late(new, last)
        cycles, changed = advance(fresh, last, transitions)
        got.extend((r.id, r.pos, r.seq, r.kind, r.ct) for r in cycles.collect())
        last = materialize(latest_per_tube(last.unionByName(fresh)))
        transitions = materialize(last_transition_per_tube(transitions.unionByName(changed)))
    assert sorted(got) == brute_force(rows)
