"""Run profiles, the measurement table and cycle-time forecasts against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
import re
from itertools import groupby

import pytest
from tubewise import queries as q
from tubewise.operators.cycle_forecast import forecast_cycle_times
from tubewise.operators.run_profile import run_profile

SENSOR_COLUMNS = ["gas_poci_bubb_leve", "gas_n2_poci3_volume_act", "gas_poci_bubb_temp_act"]


@pytest.mark.parametrize("width", [None, 1, 7, 50, 100_000])
def test_run_profile_for_any_block_width(spark, width):
    rng = random.Random(6)
    rows = []
    for tube in ("Tube1", "Tube10", "Tube2"):
        count = 5
        for i in range(120):
            count = rng.choice([count] * 8 + [count + 1, 3])
            rows.append((f"DF-{rng.randint(1, 2)}", tube, 1_900_000_000 + rng.choice([i, i * 3]), len(rows), count, *(rng.choice([-100.0, -100.0, rng.random()]) for _ in range(3))))
    table = spark.createDataFrame(rows, "eqp_id string, prefix string, time_second bigint, seq bigint, run_count int, " + ", ".join(f"{c} double" for c in SENSOR_COLUMNS))
    got = {(r.first_seq, r.prefix): r for r in run_profile(table, width).collect()}
    runs = [list(g) for _, g in groupby(sorted(rows), key=lambda r: (r[0], r[1], r[4]))]
    assert len(got) == len(runs) and sum(r.readings for r in got.values()) == len(rows)
    for run in runs:
        r = got[run[0][3], run[0][1]]
        assert (r.eqp_id, r.run_count, r.readings) == (run[0][0], run[0][4], len(run))
        assert (r.start_time, r.end_time) == tuple(dt.datetime.fromtimestamp(run[i][2]) for i in (0, -1))
        for at, name in enumerate(("level", "volume", "temp"), 5):
            values = [x[at] for x in run if x[at] != -100.0]
            assert (r[f"{name}_min"], r[f"{name}_max"]) == (min(values, default=None), max(values, default=None))
            assert r[f"{name}_avg"] == (pytest.approx(sum(values) / len(values)) if values else None)


def test_forecasts_beat_the_mean_threefold(spark, data_root):
    rows = q.cycle_time_model(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(rows) > 50 and all(math.isfinite(r.predicted) and r.ds >= "20310313" for r in rows)
    error = sum(abs(r.ct - r.predicted) for r in rows)
    assert error <= sum(abs(r.ct - r.baseline) for r in rows) / 3


def test_later_readings_change_no_forecast(spark):
    rng = random.Random(3)
    at = dt.datetime(2031, 3, 10)
    readings = [(f"t{i % 3}", i, "Tube1", rng.choice(["A ", "a", "B", None]), rng.choice([-100.0, 20 + rng.random()]), at + dt.timedelta(hours=i)) for i in range(160)]
    cycles = [(r[1], r[2], r[0], r[3], r[5].strftime("%Y%m%d"), 3000 + rng.randint(0, 900), r[1], r[2], "adjacent") for r in readings]

    def forecasts(changed_from: int) -> dict:
        moved = [r if r[1] < changed_from else (r[0], r[1], r[2], "new", 99.0, r[5]) for r in readings]
        found = forecast_cycle_times(
            spark.createDataFrame(cycles, "pos bigint, pos_prefix string, id string, recipe string, ds string, ct bigint, seq bigint, prefix string, kind string"),
            spark.createDataFrame(moved, "id string, seq bigint, prefix string, recipe string, gas_poci_bubb_temp_act double, ingest_ts timestamp"), "20310313")
        return {r.pos: r.predicted for r in found.collect()}

    before, after = forecasts(1000), forecasts(120)
    assert len(before) == len(after) == 160 - 72
    assert all(before[i] == pytest.approx(after[i]) for i in range(72, 120)) and any(before[i] != pytest.approx(after[i]) for i in range(120, 160))
