"""Column functions: clocks, equipment ids, the topic-partition hash, row keys, key names."""

from __future__ import annotations

from pyspark.sql import functions as F

from tubewise.functions.clock import SENTINEL_CLOCK, clean_clock, clock_seconds, clock_seconds_exact, display_time
from tubewise.functions.equipment import keep_model, normalize_equipment
from tubewise.functions.routing import route_partition_of, row_key, string_hash32
from tubewise.functions.text import clean_key, cut_key, is_blank, scrub


def _one(spark, col, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("r")).first().r


def test_clock_readings(spark):
    def shown(c, exact=False):
        secs = (clock_seconds_exact if exact else clock_seconds)(F.col("s"))
        return _one(spark, display_time(secs), c)

    assert shown("2020062210301545") == "2020-06-22 10:55:45"
    assert shown("2020062210301545", exact=True) == "2020-06-22 10:30:15"
    assert shown("20200622103015") == "2020-06-22 10:30:15"
    assert shown(SENTINEL_CLOCK) == "1970-01-01 01:02:40"
    assert shown(SENTINEL_CLOCK, exact=True) == "1970-01-01 01:01:01"
    assert shown("2020062210") is None
    assert shown("2020132210300000") is None


def test_clean_clock(spark):
    present = F.lit(True)
    assert _one(spark, clean_clock(F.col("s"), present), "2.02E15") == SENTINEL_CLOCK
    assert _one(spark, clean_clock(F.col("s"), present), "abc") == SENTINEL_CLOCK
    assert _one(spark, clean_clock(F.col("s"), present), "") == ""
    assert _one(spark, clean_clock(F.col("s"), F.lit(False)), None) == SENTINEL_CLOCK
    assert _one(spark, clean_clock(F.col("s"), present), None) is None


def test_equipment_ids(spark):
    def ids(model):
        eqp, site = normalize_equipment(F.col("s"))
        r = spark.createDataFrame([(model,)], "s string").select(eqp.alias("e"), site.alias("t"),
                                                                 keep_model(F.col("s")).alias("k")).first()
        return r.e, r.t, r.k

    assert ids("DF-01") == ("Z2-DF-01", "Z2", True)
    assert ids("DF-01-") == ("Z2-DF-01-", "Z2", True)
    assert ids("DF01") == ("DF01", None, True)
    assert ids("DF-A-01") == ("DF-A-01", None, True)
    assert ids("Z1-DF-01")[2] is False and ids("df-01")[2] is False
    assert ids(None)[2] is False


def test_partition_hash(spark):
    h = string_hash32(F.col("s"))
    assert _one(spark, h, "Z2-DF-01") == 717892663
    assert _one(spark, route_partition_of(h, 11), "Z2-DF-01") == 4
    assert _one(spark, h, "DF-A-01") == -2026678920
    assert _one(spark, route_partition_of(h, 11), "DF-A-01") == 9


def test_hash_matches_java_rule_on_unicode(spark):
    def java_hash(s):
        h = 0
        data = s.encode("utf-16-be")
        for i in range(0, len(data), 2):
            h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
        return h - (1 << 32) if h >= 1 << 31 else h

    # Made-up ids with accents, CJK and a character outside the basic plane.
    for s in ["Z2-DF-07731", "é-ü", "炉-12", "DF-\U0001F600", ""]:
        assert _one(spark, string_hash32(F.col("s")), s) == java_hash(s), s


def test_row_key(spark):
    df = spark.createDataFrame([(1592821200, "Z2-DF-01")], "t bigint, e string")
    assert df.select(row_key(F.col("t"), F.col("e"))).first()[0] == "0021282951|Z2-DF-01"


def test_text_helpers(spark):
    assert _one(spark, is_blank(F.col("s")), " \t") is True
    assert _one(spark, is_blank(F.col("s")), "\u00a0") is False
    assert _one(spark, scrub(F.col("s")), 'a"C:\\CIMConnectProjects\\CMI4\\Nvs"b') == 'a""b'
    assert _one(spark, clean_key(F.col("s")), "Tube1@Gas@Level%Float[a](b)/c\\d") == "Tube1_Gas_Level__Floatabcd"
    assert _one(spark, cut_key(F.col("s")), "Tube1@Gas%Float%x") == "Tube1@Gas"
