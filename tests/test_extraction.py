"""Tube extraction against a plain-Python reading of the same rules, over whole landed tables."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from tubewise import queries as q

SCRUB = "C:\\CIMConnectProjects\\CMI4\\Nvs"
SENTINEL = "1970010101010100"
NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?\s*$")
TEXT_KEYS = [f"@Memory@All@Text{i}%String" for i in range(1, 5)]


def _first_wins(pairs):
    out = {}
    for k, v in pairs:
        out.setdefault(k, v)
    return out


def _scalar(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return v


def parse(value):
    if value is None:
        return None
    text = value.replace(SCRUB, "")
    t = text.strip(" ")
    if not (t.startswith("{") and t.endswith("}")):
        return None
    try:
        obj = json.loads(text, object_pairs_hook=_first_wins, parse_float=str, parse_int=str,
                         parse_constant=lambda s: s)
    except ValueError:
        return None
    if not isinstance(obj, dict) or any(isinstance(v, (dict, list)) for v in obj.values()):
        return None
    return {k: _scalar(v) for k, v in obj.items()}


def blank(v):
    return v is None or not re.search(r"[^ \t\n\x0b\f\r]", v)


def number(v):
    if not NUMBER.match(v):
        return None
    return float(v.strip().rstrip("dDfF"))


def clock_seconds(clock, exact=False):
    if exact:
        if not re.fullmatch(r"[0-9]{14,}", clock):
            return None
        try:
            t = dt.datetime.strptime(clock[:14], "%Y%m%d%H%M%S")
        except ValueError:
            return None
        return calendar.timegm(t.timetuple()) if clock[:14] == t.strftime("%Y%m%d%H%M%S") else None
    if not re.fullmatch(r"[0-9]{12,}", clock):
        return None
    try:
        base = dt.datetime.strptime(clock[:12], "%Y%m%d%H%M")
    except ValueError:
        return None
    if clock[:12] != base.strftime("%Y%m%d%H%M"):
        return None
    rest = int(clock[12:]) if clock[12:] else 0
    return calendar.timegm(base.timetuple()) + rest


def show(seconds, fmt):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)).strftime(fmt)


def extract(fields, seq, monitor=False, exact=False):
    """(readings, message_reason) of one parsed message, in the cycle or monitor profile."""
    model = fields.get("MDLN%String")
    parts = re.sub("-+$", "", model).split("-")
    eqp, site = (f"Z2-{model}", "Z2") if len(parts) == 2 else (model, None)
    if "Clock%String" not in fields:
        clock = "" if monitor else SENTINEL
    else:
        raw = fields["Clock%String"]
        if raw is None:
            return [], "bad_clock"
        clock = raw if monitor or blank(raw) or re.fullmatch(r"[0-9]+", raw) else SENTINEL
    if blank(clock):
        secs, ds, tt = -1, "", ""
    else:
        secs = clock_seconds(clock, exact)
        if secs is None:
            return [], "bad_clock"
        ds, tt = show(secs, "%Y%m%d"), show(secs, "%Y-%m-%d %H:%M:%S")
    if "Recipe%String" in fields and fields["Recipe%String"] is None:
        return [], "null_recipe"
    recipe = fields.get("Recipe%String", "")
    boats = {}
    for k, v in fields.items():
        if k.startswith("Boat") and "@Tube%String" in k and v is not None and "-" in v:
            tok = v.split("-")[1]
            if not re.fullmatch(r"[+-]?[0-9]+", tok) or not -(2**31) <= int(tok) < 2**31:
                return [], "bad_boat"
            prefix = k.split("@")[0]
            n = int(tok)
            if n not in boats or prefix > boats[n][0]:
                boats[n] = (prefix, fields.get(prefix + "@BoatID%String"))
    prefixes = []
    for k in fields:
        if k.startswith("Tube") and k != "TubeID%String":
            p = k.split("@")[0]
            if p not in prefixes:
                prefixes.append(p)
    out = []
    for p in prefixes:
        tube = p[4:5]
        reason = None
        if not re.fullmatch("[0-9]", tube):
            out.append(((seq, p), "bad_tube", None))
            continue

        def gas(suffix):
            v = fields.get(p + suffix)
            if blank(v):
                return -100.0, False
            n = number(v)
            return n, n is None

        def counter(suffix):
            v = fields.get(p + suffix)
            if blank(v):
                return -1, False
            n = number(v)
            if n is None or n != n or abs(n) == float("inf"):
                return None, True
            t = int(n)
            return (t, False) if -(2**31) <= t < 2**31 else (None, True)

        (lv, b1), (vo, b2), (te, b3) = (gas("@Gas@POClBubb@Level%Float"), gas("@Gas@N2_POCl3@VolumeAct%Double"),
                                        gas("@Gas@POClBubb@TempAct%Float"))
        (rc, b4), (rn, b5) = counter("@DataVar@All@RunCount%Double"), counter("@DataVar@All@RunNoLef%Double")
        if b1 or b2 or b3 or b4 or b5:
            reason = "bad_number"
        boat = boats.get(int(tube))
        pressure = fields.get(p + "@Vacuum@Door@Pressure%Float")
        run_time = fields.get(p + "@DataVar@All@RunTime%Double")
        if monitor:
            pressure = pressure if (p + "@Vacuum@Door@Pressure%Float") in fields else "-1"
            run_time = run_time if (p + "@DataVar@All@RunTime%Double") in fields else "-1"
        else:
            pressure = "-1" if blank(pressure) else pressure
            run_time = "-1" if blank(run_time) else run_time
        row = (seq, p, f"{eqp}-{tube}", eqp, site, clock, tube,
               *[fields.get(p + s, "") if (p + s) in fields else "" for s in TEXT_KEYS],
               "" if boat is None else boat[1], lv, vo, te, recipe, rc, rn, pressure, run_time, secs, ds, tt)
        out.append(((seq, p), reason, row))
    return out, None


def model_of_table(folder, monitor=False, exact=False):
    rows = pq.read_table(os.path.join(folder, "furnace_messages.parquet"), columns=["seq", "value"]).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r["value"])
    readings, reasons = [], {}
    for seq, value in seen.items():
        fields = parse(value)
        if fields is None:
            reasons["bad_json"] = reasons.get("bad_json", 0) + 1
            continue
        model = fields.get("MDLN%String")
        if model is None or not (monitor or model.startswith("DF")):
            continue
        out, why = extract(fields, seq, monitor, exact)
        if why:
            reasons[why] = reasons.get(why, 0) + 1
        for _, reason, row in out:
            if reason:
                reasons[reason] = reasons.get(reason, 0) + 1
            else:
                readings.append(row)
    return readings, reasons


def _key(row):
    return tuple("<null>" if v is None else (round(v, 9) if isinstance(v, float) else v) for v in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_quarantine_counts_match_the_rules(spark, folder):
    _, want = model_of_table(folder)
    got = {r.reason: r.cases for r in q.quarantine_report(spark, folder).collect()}
    assert got == want


COLS = ["seq", "prefix", "id", "eqp_id", "site", "clock", "tube_id", "text1", "text2", "text3", "text4",
        "boat_id", "gas_poci_bubb_leve", "gas_n2_poci3_volume_act", "gas_poci_bubb_temp_act", "recipe",
        "run_count", "run_no_lef", "vacuum_door_Pressure", "run_time", "time_second", "ds", "test_time"]


def cycles_of(readings, corrected=False):
    """Cycle rows by the transition and cycle rules, from plain-Python readings."""
    by_id = {}
    if corrected:
        readings = [r for r in readings if r[COLS.index("run_count")] != -1]
    for row in sorted(readings, key=lambda r: (r[0], r[1])):
        by_id.setdefault(row[2], []).append(dict(zip(COLS, row)))
    out = []
    for series in by_id.values():
        trans = []
        for v1, v2 in zip(series, series[1:]):
            if v2["run_count"] != v1["run_count"]:
                trans.append((v2["seq"], v2["prefix"], v2 if v2["run_count"] > v1["run_count"] else v1))
        for i, (pos, pos_prefix, t) in enumerate(trans):
            if i == 0:
                out.append(tuple(t[c] for c in COLS) + ("", -1, "1970-01-01 01:01:00", "first", pos, pos_prefix))
                continue
            prev = trans[i - 1][2]
            d = abs(t["run_count"] - prev["run_count"])
            if d == 0:
                continue
            lo, hi = (prev, t) if prev["run_count"] < t["run_count"] else (t, prev)
            key = str(lo["time_second"])[::-1] + "|" + (lo["id"] if corrected else lo["eqp_id"])
            base = tuple(lo[c] for c in COLS)
            if d > 1:
                out.append(base + (key, -1, "1970-01-01 01:01:00", "gap", pos, pos_prefix))
                continue
            n = number(hi["run_time"])
            if n is None or n != n or abs(n) == float("inf") or not lo["test_time"].strip():
                continue  # quarantined
            ct = int(n)
            if ct == -100:
                continue
            end = show(lo["time_second"] + (ct if corrected else ct // 1000), "%Y-%m-%d %H:%M:%S")
            out.append(base + (key, ct, end, "adjacent", pos, pos_prefix))
    return out


def test_cycle_times_match_the_rules(spark, folder):
    readings, _ = model_of_table(folder)
    want = cycles_of(readings)
    got = [tuple(r) for r in q.cycle_times(spark, folder).collect()]
    assert sorted(map(_key, got)) == sorted(map(_key, want))


def test_corrected_cycles_match_the_rules(spark, folder):
    readings, _ = model_of_table(folder, exact=True)
    want = cycles_of(readings, corrected=True)
    got = [tuple(r) for r in q.cycle_times_corrected(spark, folder).collect()]
    assert sorted(map(_key, got)) == sorted(map(_key, want))


def _parsed_df_messages(folder):
    rows = pq.read_table(os.path.join(folder, "furnace_messages.parquet"), columns=["seq", "value"]).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r["value"])
    return {seq: f for seq, f in ((s, parse(v)) for s, v in seen.items())
            if f is not None and (f.get("MDLN%String") or "").startswith("DF")}
