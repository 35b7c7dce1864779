"""Approximate reports within their stated bounds, tester day counts, and the output-record round trip."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tubewise import queries as q
from tubewise.operators.records import TESTER_FIELDS


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def _within_rank(values, v, quantile):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - quantile * n) <= 0.01 * n + 1 for r in ranks)


def test_cycle_time_quantiles_within_rank_bounds(spark, sf01):
    done = q.cycle_times(spark, sf01).filter("kind = 'adjacent' and ct >= 0").select("recipe", "ct").collect()
    groups = {}
    for r in done:
        groups.setdefault(r.recipe, []).append(r.ct)
    for r in q.cycle_time_quantiles(spark, sf01).collect():
        vals = groups[r.recipe]
        assert r.cycles == len(vals)
        assert _within_rank(vals, r.ct_p50, 0.5) and _within_rank(vals, r.ct_p95, 0.95)


def test_records_round_trip(spark, sf01):
    cycles = q.cycle_times(spark, sf01)
    records = q.encode_records(spark, sf01)
    decoded = q.decode_cycle_records(spark, sf01)
    by_pos = {(r.pos, r.pos_prefix): r for r in cycles.collect()}
    for r in records.collect():
        c = by_pos[(r.pos, r.pos_prefix)]
        body = json.loads(r.value)
        assert r.key == c.id and body["firstStatus"] == 1 and body["eqpID"] == c.eqp_id
        assert ("site" in body) == (c.site is not None)
        assert 0 <= r.partition < 12
    for d in decoded.collect():
        c = by_pos[(d.pos, d.pos_prefix)]
        assert d.first_status == 1 and d.site == (c.site or "") and d.ct == c.ct and d.rowkey == c.rowkey
        assert d.run_count == c.run_count and d.end_time == c.end_time and d.prefix == "" and d.kind == ""
    first = [(r.pos, r.pos_prefix) for r in q.first_records(spark, sf01).collect()]
    assert first == sorted(by_pos)[:3000]
