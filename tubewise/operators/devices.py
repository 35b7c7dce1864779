"""Mobile device events: decoding, partner allow-list and daily first-seen devices.

An event is a JSON envelope ``{type, sessionId, trueIp, gmtCreate, data}``
whose ``data`` is itself a JSON object held as a string. Events without a
usable partner, device or time are kept as invalid rows (the job drops
them); events whose ``gmtCreate`` is missing or not an integer cannot be
placed in time and go to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubewise.functions.text import is_blank, lookup
from tubewise.operators.parse import json_object

# The device attributes an event's data object may carry, in the order the
# device record lists them; partner and deviceId become their own columns.
DATA_FIELDS = [
    "brand", "partner", "deviceId", "carrier", "networkType", "installedPackages", "abnormalTags",
    "errorCore", "releaseVersion", "apkVersion", "fmVersion", "root", "proxyInfo", "vpnIp", "signMD5",
    "installedDangerApps", "locationOfGPS", "locationOfWifi", "locationOfCell", "emulatorType", "model",
]
OTHER_FIELDS = [f for f in DATA_FIELDS if f not in ("partner", "deviceId")]

DECODED_COLUMNS = ["seq", "valid", "partner", "device_id", "type", "session_id", "true_ip", "gmt_create", "fields"]


def event_records(raw: DataFrame) -> DataFrame:
    """Device messages (seq, value) decoded, one row per input row, with a ``reason`` when set aside.

    ``valid`` is false, and every other column null, for blank values, unparsable
    envelopes or data, a zero time, or a blank partner or device. Events without
    an integer time have the reason ``bad_gmt_create``.
    """
    env = raw.select("seq", "value", F.explode(F.array(json_object(F.col("value")))).alias("_e"))
    e = F.col("_e")
    gmt_text = lookup(e, "gmtCreate")
    gmt_ok = gmt_text.rlike(r"^-?[0-9]+\z") & gmt_text.try_cast("long").isNotNull()
    data_text = lookup(e, "data")
    has_data = data_text.isNotNull() & (data_text != "")
    env = env.select(
        "seq", "_e", gmt_ok.alias("_gmt_ok"), gmt_text.try_cast("long").alias("_gmt"), has_data.alias("_has_data"),
        F.explode(F.array(F.when(has_data, json_object(data_text)))).alias("_d"),
    )
    d = F.col("_d")
    partner = lookup(d, "partner")
    device = lookup(d, "deviceId")
    envelope_bad = F.col("_e").isNull()
    quarantined = ~envelope_bad & ~F.col("_gmt_ok")
    valid = (
        ~envelope_bad & F.col("_gmt_ok")
        & ~(F.col("_has_data") & d.isNull())
        & (F.col("_gmt") != 0)
        & ~is_blank(partner)
        & ~is_blank(device)
    )
    fields = F.map_filter(d, lambda k, v: k.isin(*OTHER_FIELDS) & v.isNotNull())
    out = env.select(
        "seq", quarantined.alias("_q"), valid.alias("valid"),
        partner.alias("partner"), device.alias("device_id"),
        lookup(e, "type").alias("type"), lookup(e, "sessionId").alias("session_id"),
        lookup(e, "trueIp").alias("true_ip"), F.col("_gmt").alias("gmt_create"), fields.alias("fields"),
    )
    return out.select(
        "seq", "valid", *[F.when(F.col("valid"), F.col(c)).alias(c) for c in DECODED_COLUMNS[2:]],
        F.when(F.col("_q"), F.lit("bad_gmt_create")).alias("reason"),
    )


def decode_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded, rejects) of device messages: :func:`event_records` split by ``reason``."""
    rows = event_records(raw)
    return rows.filter(F.col("reason").isNull()).drop("reason"), rows.filter(F.col("reason").isNotNull()).select("seq", "reason")


def event_day(gmt_ms: Column) -> Column:
    """``yyyyMMdd`` of an epoch-millisecond time, in UTC."""
    from tubewise.functions.clock import day_key

    return day_key(F.floor(gmt_ms / 1000))


def allowed(partner: Column, allow_list: str) -> Column:
    """True when the allow-list is blank or contains the partner as a substring (so ``ab`` passes ``abc``)."""
    if not allow_list.strip():
        return F.lit(True)
    return F.instr(F.lit(allow_list), partner) > 0


def filter_partners(decoded: DataFrame, allow_list: str) -> DataFrame:
    """Valid events whose partner passes the allow-list: seq, partner, device_id, gmt_create, day."""
    v = decoded.filter(F.col("valid") & allowed(F.col("partner"), allow_list))
    return v.select("seq", "partner", "device_id", "gmt_create", event_day(F.col("gmt_create")).alias("day"))


def daily_first_seen(events: DataFrame) -> DataFrame:
    """The first event (smallest seq) per (device_id, day, partner).

    A grouped minimum, combined map-side, so a device sending millions of
    events a day never concentrates in one task.
    """
    g = events.groupBy("device_id", "day", "partner").agg(F.min(F.struct("seq", "gmt_create")).alias("_f"))
    return g.select(
        F.col("_f")["seq"].alias("seq"), "partner", "device_id", F.col("_f")["gmt_create"].alias("gmt_create"), "day"
    )


def seen_set(first_seen: DataFrame) -> DataFrame:
    """The seen-set: (device_id + '_' + day, partner) of first-seen events."""
    return first_seen.select(F.concat("device_id", F.lit("_"), "day").alias("key"), "partner").distinct()


def purge_seen_days(seen: DataFrame, days: list[str]) -> DataFrame:
    """The seen-set without keys that end in '_' followed by one of ``days``."""
    ends = F.lit(False)
    for d in days:
        ends = ends | F.col("key").endswith("_" + d)
    return seen.filter(~ends)


def partner_daily_counts(events: DataFrame) -> DataFrame:
    """Per (partner, day): allowed events and newly seen devices."""
    return events.groupBy("partner", "day").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("device_id").alias("first_seen")
    )


def approx_devices_daily(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (partner, day) of valid events: approximate distinct devices."""
    v = decoded.filter("valid").select("partner", "device_id", event_day(F.col("gmt_create")).alias("day"))
    return v.groupBy("partner", "day").agg(F.approx_count_distinct("device_id", rsd).alias("devices"))


# Valid, allowed device events stated in SQL over ``device_messages`` (allow-list 'abc,kestrel').
_ALLOWED_EVENTS_SQL = r"""
WITH landed AS (SELECT DISTINCT seq, value FROM device_messages),
envelopes AS (
    SELECT seq,
        CASE WHEN starts_with(trim(value), '{') AND ends_with(trim(value), '}') AND json_valid(value)
             THEN value END AS env
    FROM landed
),
fields AS (
    SELECT seq, json_extract_string(env, '$.gmtCreate') AS gmt, json_extract_string(env, '$.data') AS data_text
    FROM envelopes WHERE env IS NOT NULL
),
timed AS (
    SELECT seq, CAST(gmt AS BIGINT) AS gmt_create, coalesce(data_text <> '', false) AS has_data,
        CASE WHEN starts_with(trim(data_text), '{') AND ends_with(trim(data_text), '}') AND json_valid(data_text)
             THEN data_text END AS data
    FROM fields
    WHERE regexp_full_match(gmt, '-?[0-9]+') AND TRY_CAST(gmt AS BIGINT) IS NOT NULL
),
valid AS (
    SELECT seq, gmt_create, json_extract_string(data, '$.partner') AS partner,
           json_extract_string(data, '$.deviceId') AS device_id
    FROM timed WHERE NOT (has_data AND data IS NULL) AND gmt_create <> 0
),
allowed AS (
    SELECT seq, partner, device_id, gmt_create, strftime(make_timestamp(gmt_create * 1000), '%Y%m%d') AS day
    FROM valid
    WHERE regexp_matches(partner, '[^ \t\n\x0b\f\r]') AND regexp_matches(device_id, '[^ \t\n\x0b\f\r]')
      AND contains('abc,kestrel', partner)
)
"""

# Allowed events: seq, partner, device_id, gmt_create, day.
ALLOWED_EVENTS_SQL = _ALLOWED_EVENTS_SQL + "SELECT * FROM allowed"

# The first allowed event per device, day and partner.
FIRST_SEEN_SQL = _ALLOWED_EVENTS_SQL + """
SELECT seq, partner, device_id, gmt_create, day FROM allowed
QUALIFY row_number() OVER (PARTITION BY device_id, day, partner ORDER BY seq) = 1
"""

# Per partner and day: allowed events and newly seen devices.
PARTNER_DAY_COUNTS_SQL = _ALLOWED_EVENTS_SQL + """
SELECT partner, day, count(*) AS events, count(DISTINCT device_id) AS first_seen FROM allowed GROUP BY partner, day
"""
