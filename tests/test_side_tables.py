"""Device events, tester records and routed JSON rows against plain-Python readings of the rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from tubewise import queries as q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _distinct(folder, name):
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return list(seen.values())


class _Pairs(list):
    """Key-value pairs of one JSON object, in text order."""


def _obj(text, pairs=False):
    if text is None:
        return None
    t = text.strip(" ")
    if not (t.startswith("{") and t.endswith("}")):
        return None
    hook = _Pairs if pairs else None
    try:
        o = json.loads(text, object_pairs_hook=hook, parse_float=str, parse_int=str)
    except ValueError:
        return None
    return o if isinstance(o, (dict, _Pairs)) else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def _blank(v):
    return v is None or not re.search(r"[^ \t\n\x0b\f\r]", v)


def test_daily_first_seen_matches_the_rules(spark, folder):
    allow = "abc,kestrel"
    first = {}
    for r in sorted(_distinct(folder, "device_messages"), key=lambda r: r["seq"]):
        env = _obj(r["value"])
        if env is None or _blank(r["value"]):
            continue
        gmt = _text(env.get("gmtCreate"))
        if gmt is None or not re.fullmatch(r"-?[0-9]+", gmt):
            continue
        data_text = _text(env.get("data"))
        data = {}
        if data_text not in (None, ""):
            data = _obj(data_text)
            if data is None:
                continue
        partner, device = _text(data.get("partner")), _text(data.get("deviceId"))
        if int(gmt) == 0 or _blank(partner) or _blank(device) or partner not in allow:
            continue
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(gmt))).strftime("%Y%m%d")
        first.setdefault((device, day, partner), (r["seq"], partner, device, int(gmt), day))
    got = sorted(tuple(r) for r in q.daily_first_seen(spark, folder).collect())
    assert got == sorted(first.values())
