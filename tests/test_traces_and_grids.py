"""Key catalogue, sensor grid, partner counts, contamination traces and repaired messages against plain Python."""

from __future__ import annotations

import json
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import FURNACE_DDL, furnace_rows, write_table
from tubewise import queries as q
from tubewise.operators.contamination import contamination
from tubewise.operators.partner_spread import partner_spread
from tubewise.operators.sensor_grid import sensor_grid
from tubewise.plans.repair import doubled_backslashes

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def test_key_catalogue(spark, sf_small):
    want = defaultdict(lambda: [0, 0, 0, set(), []])
    for r in q.messages(spark, sf_small).collect():
        for key, value in (r.fields or {}).items():
            entry, text = want[key], (value or "").strip(" \t\n\r\f\v")
            entry[0] += 1
            entry[1] += not text
            entry[2] += bool(text and NUMBER.fullmatch(text) and abs(float(text)) < float("inf"))
            entry[3] |= {r.fields.get("MDLN%String")} - {None}
            entry[4].append(r.ingest_ts)
    got = {r.key: (r.messages, r.blank, r.numeric, r.models, r.first_ts, r.last_ts) for r in q.message_key_catalog(spark, sf_small).collect()}
    assert got == {k: (n, b, num, len(models), min(at), max(at)) for k, (n, b, num, models, at) in want.items()}


def test_sensor_grid(spark):
    rng = random.Random(5)
    times = [1_900_000_200 + rng.choice([0, 300, 600 * i, 7 * i, 40 * i]) for i in range(150)]
    rows = [(f"DF-{i % 2}", "Tube1" if i % 3 else "Tube10", t, i, *(rng.choice([-100.0, rng.random()]) for _ in range(3))) for i, t in enumerate(times)]
    table = spark.createDataFrame(rows, "eqp_id string, prefix string, time_second bigint, seq bigint, gas_poci_bubb_leve double, gas_n2_poci3_volume_act double, gas_poci_bubb_temp_act double")
    want = {}
    for tube in {r[:2] for r in rows}:
        for grid in range(1_899_999_600, max(times) + 2400, 600):
            near = sorted((r for r in rows if r[:2] == tube and grid - 1800 <= r[2] <= grid), key=lambda r: r[2:4])
            if near:
                want[*tube, grid] = (grid - near[-1][2], *([r[c] for r in near if r[c] != -100.0] or [None] for c in (4, 5, 6)))
    got = {(r.eqp_id, r.prefix, r.at): (r.age_seconds, r.level, r.volume, r.temp) for r in sensor_grid(table).withColumn("at", F.unix_timestamp("grid_time")).collect()}
    assert got == {k: (v[0], *(values[-1] for values in v[1:])) for k, v in want.items()}


@pytest.mark.parametrize("blocks", ["1", "8"])
def test_partners_of_the_week_before(spark, blocks):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "a", "a", "b"]), rng.choice(["x", "X", "y", "z "]), rng.choice([0, 100, rng.randint(0, 900)])) for i in range(200)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", blocks)
    try:
        got = {r.seq: (r.events, r.partners) for r in partner_spread(spark.createDataFrame(rows, "seq bigint, device_id string, partner string, gmt_create bigint"), 50).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    near = {r[0]: [o[2] for o in rows if o[1] == r[1] and r[3] - 50 < o[3] <= r[3]] for r in rows}
    assert got == {seq: (len(found), len(set(found))) for seq, found in near.items()}


def test_contamination_spreads_through_time(spark):
    rng = random.Random(4)
    rows = [(f"b{rng.randint(0, 14)}", f"t{rng.randint(0, 14)}", rng.randint(0, 60)) for _ in range(70)] + [(f"c{i // 2}", f"u{(i + 1) // 2}", 30) for i in range(12)] + [("c0", "t0", 29)]
    at = {("tube", "t0"): 10}
    for _ in range(len(rows)):
        for boat, tube, time in rows:
            for one, other in ((("tube", tube), ("boat", boat)), (("boat", boat), ("tube", tube))):
                if at.get(one, 99) <= time < at.get(other, 99):
                    at[other] = time
    found = contamination(spark.createDataFrame(rows, "boat_id string, id string, time_second bigint"), "t0", 10)
    assert {(r.kind, r.item): r.at for r in found.withColumn("at", F.unix_timestamp("exposed_at")).collect()} == at
    assert ("tube", "u6") in at and len(at) > 15


def test_repaired_messages_are_added_once(spark, table_dir):
    texts = {r"D:\agent": r"D:\\agent", r"D:\\agent": r"D:\\agent", r"\\\x": r"\\\\x", r"\u12g4 \u12aF \n": r"\\u12g4 \u12aF \n", "\\": "\\\\", "plain": "plain", "": ""}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.d for r in rows.select("t", doubled_backslashes(F.col("t")).alias("d")).collect()} == texts

    good = {"MDLN%String": "DF-1", "Clock%String": "2031030408000000", "Recipe%String": "r", "Tube1@DataVar@All@RunCount%Double": "4"}
    whole = json.dumps(good)
    wrong = whole.replace('"r"', r'"D:\agent\x"')  # made-up messages: fine, wrongly escaped, with a bad reading, truncated, null
    values = [whole, wrong, wrong.replace('"4"', '"four"'), wrong[:-9], None]
    write_table(spark, table_dir, "furnace_messages", furnace_rows(values) + furnace_rows(values)[1:2], FURNACE_DDL)
    table = f"{table_dir}/readings"
    for _ in range(2):
        assert [(r.seq, r.prefix, r.recipe, r.run_count) for r in q.message_repair_job(spark, table_dir, table).collect()] == [(2, "Tube1", r"D:\agent\x", 4)]
        assert spark.read.parquet(table).count() == 1
        assert {(r.seq, r.reason) for r in spark.read.parquet(f"{table}_rejects").collect()} == {(3, "bad_number"), (4, "bad_json"), (5, "bad_json")}
