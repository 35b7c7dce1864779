"""Bubbler alerts and cycle-time drivers against plain Python."""

from __future__ import annotations

import json
import os
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean, median

import pytest

from tests.conftest import FURNACE_DDL, furnace_rows
from tests.test_late_rows import write_batches
from tubewise import queries as q
from tubewise.operators.cycle_drivers import cycle_drivers
from tubewise.streaming.alerts import read_alerts, read_late_levels, run_level_alerts


def plain_alerts(readings: list) -> list:
    """(seq, prefix, machine, event, level) of readings (seq, prefix, machine, level), one at a time."""
    state = defaultdict(lambda: [False, 0])
    found = []
    for seq, prefix, machine, level in sorted(set(readings)):
        if level == -100:
            continue
        tube = state[machine, prefix]
        tube[1] = tube[1] + 1 if (level < 65) != tube[0] else 0
        if tube[1] == 3:
            tube[:] = [not tube[0], 0]
            found.append((seq, prefix, machine, "raised" if tube[0] else "cleared", level))
    return found


def level_messages(count: int = 160) -> list:
    """Made-up messages of two machines whose tubes stay low or full for a few readings, some without a level."""
    rng, low, texts = random.Random(4), defaultdict(bool), []
    for i in range(count):
        fields = {"MDLN%String": f"DF-0000{min(i % 5, 1)}", "Clock%String": "2031030308000000", "Recipe%String": "r"}
        for tube in ("Tube1", "Tube10"):
            key = fields["MDLN%String"], tube
            low[key] ^= rng.random() < 0.25
            fields[f"{tube}@DataVar@All@RunCount%Double"] = "1"
            if rng.random() < 0.9:
                fields[f"{tube}@Gas@POClBubb@Level%Float"] = rng.choice([64.9, 10]) if low[key] else rng.choice([65, 80])
        texts.append(json.dumps(fields))
    return furnace_rows(texts)


@pytest.mark.parametrize("cuts, width", [([], None), ([], 1), ([80], 7), ([1, 2, 3, 50, 51, 120], 3)])
def test_alerts_for_any_cut(spark, tmp_path, cuts, width):
    rows = level_messages()
    readings = [(r.seq, r.prefix, r.eqp_id, r.gas_poci_bubb_leve) for r in q.rd.accepted(
        q.rd.extract(q.parse_values(spark.createDataFrame(rows, FURNACE_DDL)))[0]).collect()]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    seen = set()
    for a, b in zip([0, *cuts], [*cuts, None]):  # a restart after every file; each begins with a copy of the row before it
        write_batches(spark, source, [rows[max(a - 1, 0):b] + rows[a:a + 1]], FURNACE_DDL)
        run_level_alerts(spark, source, out, max_files=1, width=width)
        found = [tuple(r) for r in read_alerts(spark, out).collect()]
        assert len(found) == len(set(found)) and seen <= set(found)
        seen = set(found)
    want = plain_alerts(readings)
    assert sorted(found) == sorted(want) and {"raised", "cleared"} == {w[3] for w in want}
    assert {r.seq for r in read_late_levels(spark, out).collect()} <= set(cuts)


def ranks(values: list) -> list:
    order = sorted(values)
    return [(bisect_left(order, x) + bisect_right(order, x) + 1) / 2 for x in values]


def spearman(pairs: list) -> float | None:
    x, y = (ranks(list(side)) for side in zip(*pairs))
    dx, dy = [v - mean(x) for v in x], [v - mean(y) for v in y]
    scale = (sum(v * v for v in dx) * sum(v * v for v in dy)) ** 0.5
    return sum(a * b for a, b in zip(dx, dy)) / scale if scale else None


def plain_drivers(cycles: list, measurements: list) -> dict:
    """path -> (cycles, correlation) of cycles (pos, pos_prefix, eqp_id, prefix, seq, recipe, ct) and (seq, eqp_id, tube, path, number)."""
    by_recipe, by_tube, found = defaultdict(list), defaultdict(list), defaultdict(list)
    for c in cycles:
        by_recipe[c[5].strip().lower()].append(c[6])
    for m in measurements:
        by_tube[m[1], m[2]].append(m)
    for c in cycles:
        taken = defaultdict(list)
        for seq, _, _, path, number in by_tube[c[2], c[3]]:
            if c[4] <= seq < c[0]:
                taken[path].append(number)
        for path, numbers in taken.items():
            found[path].append((median(numbers), c[6] - median(by_recipe[c[5].strip().lower()])))
    return {path: (len(pairs), spearman(pairs)) for path, pairs in found.items()}


def same_drivers(got: list, want: dict) -> None:
    assert {r.path: r.cycles for r in got} == {path: n for path, (n, _) in want.items()}
    for r in got:
        assert r.correlation == (None if want[r.path][1] is None else pytest.approx(want[r.path][1], abs=1e-9))


def test_drivers_of_cycles_of_any_length(spark):
    rng = random.Random(8)
    cycles, measurements = [], []
    for tube in ("Tube1", "Tube10"):
        at = end = 0
        while at < 900:
            end = max(end + 1, at + rng.choice([1, 2, 5, 40, 200]))
            cycles.append((end, tube, "DF-1", tube, at, rng.choice(["A", " a ", "b"]), rng.choice([100, 200, 300])))
            at = end - rng.randint(0, 1)
        for seq in range(0, 1000, 3):
            measurements += [(seq, "DF-1", tube, "level", float(rng.randint(0, 3))), (seq, "DF-1", tube, "constant", 4.0)]
    measurements.append((5, "DF-1", "Tube1", "once", 1.0))
    got = cycle_drivers(
        spark.createDataFrame([(*c, "adjacent") for c in cycles] + [(5, "x", "DF-1", "Tube1", 0, "A", 9, "gap")],
                              "pos bigint, pos_prefix string, eqp_id string, prefix string, seq bigint, recipe string, ct bigint, kind string"),
        spark.createDataFrame(measurements, "seq bigint, eqp_id string, tube string, path string, number double")).collect()
    want = plain_drivers(cycles, measurements)
    assert want["constant"][1] is None and want["once"][1] is None
    same_drivers(got, want)


def test_drivers_of_landed_messages(spark, sf_small):
    from tubewise.operators.measurements import tube_measurements
    from tubewise.sources import tables

    raw = tables.recipe_messages(spark, sf_small).distinct()
    cycles = q._recipe_cycles(raw)[0].filter("kind = 'adjacent' and ct > 0").select("pos", "pos_prefix", "eqp_id", "prefix", "seq", "recipe", "ct")
    measured = tube_measurements(q.parse_values(raw)).filter("reason is null").select("seq", "eqp_id", "tube", "path", "number")
    want = plain_drivers([tuple(r) for r in cycles.collect()], [tuple(r) for r in measured.collect()])
    assert want
    same_drivers(q.cycle_driver_job(spark, sf_small).collect(), want)
