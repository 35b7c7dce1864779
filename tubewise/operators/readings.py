"""Extraction of typed per-tube readings from parsed furnace snapshots.

One snapshot carries keys such as ``Tube3@DataVar@All@RunCount%Double`` for
each tube of a machine, plus ``Boat<b>@Tube%String`` positions placing boats
on tubes. Extraction builds one struct per tube inside each message (no
shuffle), then explodes them.

Two profiles exist. ``cycle`` keeps only furnace models (``DF`` prefix),
substitutes a sentinel clock when the clock is missing or not numeric, and
turns blank pressure and run-time values into ``"-1"``. ``monitor`` keeps
every model, quarantines non-numeric clocks and keeps blank strings as sent.

Rows that cannot be extracted are not dropped silently: they carry a
``reason`` and are split off with :func:`accepted` / :func:`rejected`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubewise.functions.clock import (
    SENTINEL_CLOCK,
    SENTINEL_END_TIME,
    clean_clock,
    clock_seconds,
    clock_seconds_exact,
    day_key,
    display_time,
)
from tubewise.functions.equipment import FURNACE_PREFIX, keep_model, normalize_equipment
from tubewise.functions.text import is_blank, lookup
from tubewise.schema import READING_COLUMNS

MODEL_KEY = "MDLN%String"
CLOCK_KEY = "Clock%String"
RECIPE_KEY = "Recipe%String"
TUBE_ID_KEY = "TubeID%String"

# Key suffixes, after the tube prefix, of the values a reading carries.
TEXT_SUFFIXES = [f"@Memory@All@Text{i}%String" for i in range(1, 5)]
LEVEL_SUFFIX = "@Gas@POClBubb@Level%Float"
VOLUME_SUFFIX = "@Gas@N2_POCl3@VolumeAct%Double"
TEMP_SUFFIX = "@Gas@POClBubb@TempAct%Float"
RUN_COUNT_SUFFIX = "@DataVar@All@RunCount%Double"
RUN_NO_LEF_SUFFIX = "@DataVar@All@RunNoLef%Double"
PRESSURE_SUFFIX = "@Vacuum@Door@Pressure%Float"
RUN_TIME_SUFFIX = "@DataVar@All@RunTime%Double"

CYCLE = "cycle"
MONITOR = "monitor"


def model_of(fields: Column) -> Column:
    return lookup(fields, MODEL_KEY)


def tube_prefixes(fields: Column) -> Column:
    """Distinct text before the first '@' of keys starting with 'Tube' (except 'TubeID%String')."""
    keys = F.filter(F.map_keys(fields), lambda k: k.startswith("Tube") & (k != TUBE_ID_KEY))
    return F.array_distinct(F.transform(keys, lambda k: F.substring_index(k, "@", 1)))


def boats(fields: Column) -> Column:
    """Boat placements of one message: array of (prefix, tube_no, boat_id).

    A boat is a key ``Boat<b>@Tube%String`` whose value contains '-'; its tube
    number is the integer second '-'-separated token (null when not an
    integer), its id the value of ``<prefix>@BoatID%String`` (null if absent).
    """
    entries = F.filter(
        F.map_entries(fields),
        lambda e: e["key"].startswith("Boat")
        & e["key"].contains("@Tube%String")
        & F.coalesce(e["value"].contains("-"), F.lit(False)),
    )

    def placement(e):
        prefix = F.substring_index(e["key"], "@", 1)
        token = F.get(F.split(e["value"], "-"), 1)
        tube_no = F.when(token.rlike(r"^[+-]?[0-9]+\z"), token.try_cast("int"))
        boat_id = lookup(fields, F.concat(prefix, F.lit("@BoatID%String")))
        return F.struct(prefix.alias("prefix"), tube_no.alias("tube_no"), boat_id.alias("boat_id"))

    return F.transform(entries, placement)


def boat_on_tube(boat_list: Column, tube_no: Column) -> Column:
    """The boat placed on ``tube_no``: when several claim it, the greatest prefix wins.

    Returns a struct (prefix, boat_id), null when no boat claims the tube.
    """
    claims = F.filter(boat_list, lambda b: b["tube_no"] == tube_no)
    return F.array_max(
        F.transform(claims, lambda b: F.struct(b["prefix"].alias("prefix"), b["boat_id"].alias("boat_id")))
    )


def boat_records(parsed: DataFrame) -> DataFrame:
    """Per furnace message and tube number claimed by a boat: boat_prefix and boat_id.

    A message that doesn't parse or has a boat without a tube number gives one
    row with its ``reason`` and no tube.
    """
    f = F.col("fields")
    found = parsed.filter(f.isNull() | keep_model(model_of(f))).select("seq", f.isNull().alias("_bad"), boats(f).alias("boats"))
    reason = F.when(F.col("_bad"), F.lit("bad_json")).when(F.exists("boats", lambda b: b["tube_no"].isNull()), F.lit("bad_boat"))
    tubes = F.array_distinct(F.transform("boats", lambda b: b["tube_no"]))
    found = found.withColumn("reason", reason)
    found = found.select(
        "seq", "boats", "reason",
        F.explode(F.when(F.col("reason").isNull(), tubes).otherwise(F.array(F.lit(None).cast("int")))).alias("tube_no"))
    boat = boat_on_tube(F.col("boats"), F.col("tube_no"))
    return found.select("seq", "tube_no", boat["prefix"].alias("boat_prefix"), boat["boat_id"].alias("boat_id"), "reason")


def message_frame(parsed: DataFrame, profile: str = CYCLE, model_prefix: str = FURNACE_PREFIX,
                  clock_mode: str = "historical") -> DataFrame:
    """Per-message columns shared by every tube: model, equipment, clock, recipe, boats and a reason.

    ``reason`` is the first message-level failure: ``bad_json``, ``bad_clock``,
    ``null_recipe`` or ``bad_boat``; null when the message is accepted. In the
    cycle profile non-furnace models are dropped (not quarantined).
    """
    f = F.col("fields")
    model = model_of(f)
    if profile == CYCLE:
        parsed = parsed.filter(F.col("fields").isNull() | keep_model(model, model_prefix))
    else:
        parsed = parsed.filter(F.col("fields").isNull() | model.isNotNull())
    eqp_id, site = normalize_equipment(model)
    clock_present = F.map_contains_key(f, F.lit(CLOCK_KEY))
    raw_clock = lookup(f, CLOCK_KEY)
    if profile == CYCLE:
        clock = clean_clock(raw_clock, clock_present)
    else:
        clock = F.when(~clock_present, F.lit("")).otherwise(raw_clock)
    seconds_of = clock_seconds if clock_mode == "historical" else clock_seconds_exact
    blank_clock = is_blank(F.col("clock"))
    recipe_present = F.map_contains_key(f, F.lit(RECIPE_KEY))
    frame = parsed.select(
        "*",
        model.alias("model"),
        eqp_id.alias("eqp_id"),
        site.alias("site"),
        clock.alias("clock"),
        F.when(recipe_present, lookup(f, RECIPE_KEY)).otherwise(F.lit("")).alias("recipe"),
        boats(f).alias("boats"),
        tube_prefixes(f).alias("prefixes"),
    )
    time_second = F.when(F.col("clock").isNull(), F.lit(None)).when(blank_clock, F.lit(-1)).otherwise(
        seconds_of(F.col("clock"))
    ).cast("long")
    frame = frame.withColumn("time_second", time_second)
    reason = (
        F.when(F.col("fields").isNull(), F.lit("bad_json"))
        .when(F.col("time_second").isNull(), F.lit("bad_clock"))
        .when(recipe_present & F.col("recipe").isNull(), F.lit("null_recipe"))
        .when(F.exists("boats", lambda b: b["tube_no"].isNull()), F.lit("bad_boat"))
    )
    blank_ts = F.col("time_second") == -1
    return frame.select(
        "*",
        reason.alias("reason"),
        F.when(blank_ts & blank_clock, F.lit("")).otherwise(day_key(F.col("time_second"))).alias("ds"),
        F.when(blank_ts & blank_clock, F.lit("")).otherwise(display_time(F.col("time_second"))).alias("test_time"),
    )


def _number_or(raw: Column, default: float) -> tuple[Column, Column]:
    """(value, bad) of a gas value: blank -> default; bad when non-blank and not a number (``NaN`` included)."""
    d = F.nanvl(raw.try_cast("double"), F.lit(None).cast("double"))
    blank = is_blank(raw)
    return F.when(blank, F.lit(default)).otherwise(d), ~blank & d.isNull()


def _counter_or(raw: Column) -> tuple[Column, Column]:
    """(value, bad) of a counter: blank -> -1; the number truncated toward zero; bad when not a
    number or beyond the 32-bit range."""
    n = raw.try_cast("double").try_cast("int")
    blank = is_blank(raw)
    return F.when(blank, F.lit(-1)).otherwise(n), ~blank & n.isNull()


def tube_records(frame: DataFrame, profile: str = CYCLE) -> DataFrame:
    """Explode accepted messages of a :func:`message_frame` into one row per tube prefix.

    Returns every reading column plus ``reason`` (``bad_tube``, ``bad_number`` or null).
    A quarantined message gives one row with a null ``prefix`` and the
    message's reason, so readings and rejects come out of one pass. The
    prefixes are exploded first, so every per-tube value is an ordinary
    expression over ``fields`` and ``prefix`` that runs in generated code.
    ``reason`` comes out of a generator: a filter on it then compares the finished
    value, instead of being rewritten into one that looks up every value again.
    """
    f = F.col("fields")
    p = F.col("prefix")

    def val(suffix):
        return lookup(f, F.concat(p, F.lit(suffix)))

    def present(suffix):
        return F.map_contains_key(f, F.concat(p, F.lit(suffix)))

    shared = ["seq", "eqp_id", "site", "clock", "recipe", "time_second", "ds", "test_time"]
    extra = [c for c in ("ingest_ts", "kafka_partition") if c in frame.columns]
    none = F.array(F.lit(None).cast("string"))
    tubes = frame.select(
        *shared, *extra, "fields", "boats", F.col("reason").alias("_message_reason"),
        F.explode(F.when(F.col("reason").isNull(), F.col("prefixes")).otherwise(none)).alias("prefix"),
    )
    tube_id = F.substring(p, 5, 1)
    digit = tube_id.rlike(r"^[0-9]\z")
    boat = boat_on_tube(F.col("boats"), F.when(digit, tube_id.cast("int")))
    level, bad_level = _number_or(val(LEVEL_SUFFIX), -100.0)
    volume, bad_volume = _number_or(val(VOLUME_SUFFIX), -100.0)
    temp, bad_temp = _number_or(val(TEMP_SUFFIX), -100.0)
    run_count, bad_count = _counter_or(val(RUN_COUNT_SUFFIX))
    run_no_lef, bad_lef = _counter_or(val(RUN_NO_LEF_SUFFIX))
    if profile == CYCLE:
        pressure = F.when(is_blank(val(PRESSURE_SUFFIX)), F.lit("-1")).otherwise(val(PRESSURE_SUFFIX))
        run_time = F.when(is_blank(val(RUN_TIME_SUFFIX)), F.lit("-1")).otherwise(val(RUN_TIME_SUFFIX))
    else:
        pressure = F.when(present(PRESSURE_SUFFIX), val(PRESSURE_SUFFIX)).otherwise(F.lit("-1"))
        run_time = F.when(present(RUN_TIME_SUFFIX), val(RUN_TIME_SUFFIX)).otherwise(F.lit("-1"))
    texts = [F.when(present(s), val(s)).otherwise(F.lit("")) for s in TEXT_SUFFIXES]
    reason = F.when(F.col("_message_reason").isNotNull(), F.col("_message_reason")).when(
        ~digit, F.lit("bad_tube")
    ).when(bad_level | bad_volume | bad_temp | bad_count | bad_lef, F.lit("bad_number"))
    out = tubes.select(
        *[F.col(c) for c in shared + extra],
        p.alias("prefix"),
        tube_id.alias("tube_id"),
        *[t.alias(f"text{i + 1}") for i, t in enumerate(texts)],
        F.when(boat.isNull(), F.lit("")).otherwise(boat["boat_id"]).alias("boat_id"),
        level.alias("gas_poci_bubb_leve"),
        volume.alias("gas_n2_poci3_volume_act"),
        temp.alias("gas_poci_bubb_temp_act"),
        run_count.alias("run_count"),
        run_no_lef.alias("run_no_lef"),
        pressure.alias("vacuum_door_Pressure"),
        run_time.alias("run_time"),
        reason.alias("_found"),
    ).withColumn("id", F.concat(F.col("eqp_id"), F.lit("-"), F.col("tube_id")))
    return out.select(*READING_COLUMNS, *extra, F.explode(F.array("_found")).alias("reason"))


def extract(parsed: DataFrame, profile: str = CYCLE, clock_mode: str = "historical",
            model_prefix: str = FURNACE_PREFIX) -> tuple[DataFrame, DataFrame]:
    """(readings, message_rejects) of parsed messages (with a ``fields`` column).

    ``readings`` holds every tube row with its ``reason`` (null when accepted);
    ``message_rejects`` holds (seq, reason) of quarantined messages.
    """
    rows = tube_records(message_frame(parsed, profile, model_prefix, clock_mode), profile)
    rejects = rows.filter(F.col("prefix").isNull()).select("seq", "prefix", "reason")
    return rows.filter(F.col("prefix").isNotNull()), rejects


def accepted(df: DataFrame) -> DataFrame:
    """Rows without a quarantine reason, without the ``reason`` column."""
    return df.filter(F.col("reason").isNull()).drop("reason")


def rejected(df: DataFrame) -> DataFrame:
    """Quarantined rows: seq, prefix, reason."""
    return df.filter(F.col("reason").isNotNull()).select("seq", "prefix", "reason")


__all__ = [
    "CYCLE", "MONITOR", "SENTINEL_CLOCK", "extract", "accepted", "rejected", "message_frame",
    "tube_records", "boats", "boat_on_tube", "tube_prefixes", "model_of",
]


def _sql_blank(v: str) -> str:
    return f"({v} IS NULL OR NOT regexp_matches({v}, '[^ \\t\\n\\x0b\\f\\r]'))"


def _sql_number(v: str) -> str:
    """A string as a double the way Spark's cast reads it (spaces, a trailing d or f, inf and nan allowed)."""
    t = f"trim({v}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    pattern = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?|(?i:inf|infinity|nan))"
    return (f"CASE WHEN regexp_full_match({t}, '{pattern}') "
            f"THEN TRY_CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE) END")


def _sql_value(suffix: str) -> str:
    return f"json_extract_string(text, '$.\"' || prefix || '{suffix}\"')"


def _sql_present(suffix: str) -> str:
    return f"json_exists(text, '$.\"' || prefix || '{suffix}\"')"


def _reading_sql() -> str:
    level, volume, temp = (_sql_value(s) for s in (LEVEL_SUFFIX, VOLUME_SUFFIX, TEMP_SUFFIX))
    count, lef = _sql_value(RUN_COUNT_SUFFIX), _sql_value(RUN_NO_LEF_SUFFIX)
    pressure, run_time = _sql_value(PRESSURE_SUFFIX), _sql_value(RUN_TIME_SUFFIX)

    def gas(v):
        return f"CASE WHEN {_sql_blank(v)} THEN -100.0 ELSE {_sql_number(v)} END"

    def bad_gas(v):
        return f"(NOT {_sql_blank(v)} AND {_sql_number(v)} IS NULL)"

    def counter(v):
        n = _sql_number(v)
        return (f"CASE WHEN {_sql_blank(v)} THEN -1 WHEN isfinite({n}) AND trunc({n}) BETWEEN -2147483648 AND 2147483647 "
                f"THEN CAST(trunc({n}) AS INTEGER) END")

    texts = ",\n        ".join(
        f"CASE WHEN {_sql_present(s)} THEN {_sql_value(s)} ELSE '' END AS text{i + 1}"
        for i, s in enumerate(TEXT_SUFFIXES)
    )
    return rf"""
WITH landed AS (SELECT DISTINCT seq, ingest_ts, value FROM furnace_messages),
scrubbed AS (SELECT seq, ingest_ts, replace(value, 'C:\CIMConnectProjects\CMI4\Nvs', '') AS text FROM landed),
objects AS (
    SELECT * FROM scrubbed
    WHERE starts_with(trim(text), '{{') AND ends_with(trim(text), '}}')
      AND CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END
),
furnaces AS (
    SELECT *, json_extract_string(text, '$."{MODEL_KEY}"') AS model,
        json_exists(text, '$."{CLOCK_KEY}"') AS clock_present, json_extract_string(text, '$."{CLOCK_KEY}"') AS raw_clock,
        json_exists(text, '$."{RECIPE_KEY}"') AS recipe_present, json_extract_string(text, '$."{RECIPE_KEY}"') AS raw_recipe
    FROM objects WHERE starts_with(json_extract_string(text, '$."{MODEL_KEY}"'), 'DF')
),
clocked AS (
    SELECT *,
        CASE WHEN len(string_split(rtrim(model, '-'), '-')) = 2 THEN 'Z2-' || model ELSE model END AS eqp_id,
        CASE WHEN len(string_split(rtrim(model, '-'), '-')) = 2 THEN 'Z2' END AS site,
        CASE WHEN NOT clock_present THEN '{SENTINEL_CLOCK}'
             WHEN raw_clock IS NULL THEN NULL
             WHEN {_sql_blank('raw_clock')} OR regexp_full_match(raw_clock, '[0-9]+') THEN raw_clock
             ELSE '{SENTINEL_CLOCK}' END AS clock,
        CASE WHEN recipe_present THEN raw_recipe ELSE '' END AS recipe
    FROM furnaces
),
timed AS (
    SELECT *,
        CASE WHEN clock IS NULL THEN NULL
             WHEN {_sql_blank('clock')} THEN -1
             WHEN regexp_full_match(clock, '[0-9]{{12,}}')
                THEN CAST(epoch(try_strptime(substr(clock, 1, 12), '%Y%m%d%H%M')) AS BIGINT)
                     + CASE WHEN length(clock) > 12 THEN TRY_CAST(substr(clock, 13) AS BIGINT) ELSE 0 END
        END AS time_second
    FROM clocked
),
boat_keys AS (
    SELECT t.seq, k AS key, json_extract_string(t.text, '$."' || k || '"') AS position
    FROM timed t, unnest(json_keys(t.text)) AS u(k)
    WHERE starts_with(k, 'Boat') AND contains(k, '@Tube%String')
),
boats AS (
    SELECT seq, split_part(key, '@', 1) AS boat_prefix, split_part(position, '-', 2) AS token,
        json_extract_string((SELECT text FROM timed x WHERE x.seq = b.seq), '$."' || split_part(key, '@', 1) || '@BoatID%String"') AS boat_id
    FROM boat_keys b WHERE contains(position, '-')
),
placed AS (
    SELECT seq, boat_prefix, boat_id,
        CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS INTEGER) END AS tube_no
    FROM boats
),
messages AS (
    SELECT t.*,
        CASE WHEN t.time_second IS NULL THEN 'bad_clock'
             WHEN t.recipe_present AND t.raw_recipe IS NULL THEN 'null_recipe'
             WHEN EXISTS (SELECT 1 FROM placed p WHERE p.seq = t.seq AND p.tube_no IS NULL) THEN 'bad_boat'
        END AS message_reason
    FROM timed t
),
tubes AS (
    SELECT DISTINCT m.seq, split_part(k, '@', 1) AS prefix
    FROM messages m, unnest(json_keys(m.text)) AS u(k)
    WHERE m.message_reason IS NULL AND starts_with(k, 'Tube') AND k <> '{TUBE_ID_KEY}'
),
winners AS (
    SELECT seq, tube_no, boat_id FROM placed
    QUALIFY row_number() OVER (PARTITION BY seq, tube_no ORDER BY boat_prefix DESC) = 1
),
fields AS (
    SELECT m.seq, m.ingest_ts, m.eqp_id, m.site, m.clock, m.recipe, m.time_second, m.text, t.prefix,
        substr(t.prefix, 5, 1) AS tube_id
    FROM messages m JOIN tubes t ON m.seq = t.seq
),
readings AS (
    SELECT f.seq, f.prefix, f.eqp_id || '-' || f.tube_id AS id, f.eqp_id, f.site, f.clock, f.tube_id,
        {texts.replace("text,", "f.text,").replace("(text,", "(f.text,")},
        CASE WHEN w.seq IS NULL THEN '' ELSE w.boat_id END AS boat_id,
        {gas(level)} AS gas_poci_bubb_leve,
        {gas(volume)} AS gas_n2_poci3_volume_act,
        {gas(temp)} AS gas_poci_bubb_temp_act,
        f.recipe,
        {counter(count)} AS run_count,
        {counter(lef)} AS run_no_lef,
        CASE WHEN {_sql_blank(pressure)} THEN '-1' ELSE {pressure} END AS vacuum_door_Pressure,
        CASE WHEN {_sql_blank(run_time)} THEN '-1' ELSE {run_time} END AS run_time,
        f.time_second,
        CASE WHEN f.time_second = -1 THEN '' ELSE strftime(make_timestamp(f.time_second * 1000000), '%Y%m%d') END AS ds,
        CASE WHEN f.time_second = -1 THEN '' ELSE strftime(make_timestamp(f.time_second * 1000000), '%Y-%m-%d %H:%M:%S') END
            AS test_time,
        f.ingest_ts,
        CASE WHEN NOT regexp_full_match(f.tube_id, '[0-9]') THEN 'bad_tube'
             WHEN {bad_gas(level)} OR {bad_gas(volume)} OR {bad_gas(temp)}
               OR (NOT {_sql_blank(count)} AND ({counter(count)}) IS NULL)
               OR (NOT {_sql_blank(lef)} AND ({counter(lef)}) IS NULL) THEN 'bad_number'
        END AS reading_reason
    FROM fields f LEFT JOIN winners w ON w.seq = f.seq AND w.tube_no = TRY_CAST(f.tube_id AS INTEGER)
        AND regexp_full_match(f.tube_id, '[0-9]')
),
accepted AS (SELECT * FROM readings WHERE reading_reason IS NULL)
"""


# Accepted cycle-profile readings stated in SQL over ``furnace_messages``: a CTE ``accepted``
# with every reading column plus ``ingest_ts``, and ``readings`` with ``reading_reason``.
READINGS_CTE_SQL = _reading_sql()

# Typed tube readings (cycle profile), one per (seq, prefix).
TUBE_READINGS_SQL = READINGS_CTE_SQL + "SELECT " + ", ".join(READING_COLUMNS) + " FROM accepted"

_R = ", ".join(READING_COLUMNS)

# Hourly gas-sensor means per tube, ignoring the -100 fallback.
SENSOR_HOURLY_SQL = READINGS_CTE_SQL + """
SELECT id, make_timestamp((time_second - time_second % 3600) * 1000000) AS hour, count(*) AS readings,
    avg(CASE WHEN gas_poci_bubb_leve <> -100 THEN gas_poci_bubb_leve END) AS level_avg,
    avg(CASE WHEN gas_n2_poci3_volume_act <> -100 THEN gas_n2_poci3_volume_act END) AS volume_avg,
    avg(CASE WHEN gas_poci_bubb_temp_act <> -100 THEN gas_poci_bubb_temp_act END) AS temp_avg
FROM accepted WHERE time_second >= 0 GROUP BY 1, 2
"""

# Daily counts of missing-value fallbacks per machine.
SENTINEL_COUNTS_SQL = READINGS_CTE_SQL + f"""
SELECT eqp_id, ds, count(*) AS readings,
    count(*) FILTER (WHERE gas_poci_bubb_leve = -100) AS no_level,
    count(*) FILTER (WHERE gas_n2_poci3_volume_act = -100) AS no_volume,
    count(*) FILTER (WHERE gas_poci_bubb_temp_act = -100) AS no_temp,
    count(*) FILTER (WHERE run_count = -1) AS no_count,
    count(*) FILTER (WHERE run_time = '-1') AS no_run_time,
    count(*) FILTER (WHERE boat_id = '') AS no_boat,
    count(*) FILTER (WHERE clock = '{SENTINEL_CLOCK}') AS sentinel_clock
FROM accepted GROUP BY eqp_id, ds
"""

# Each reading's equipment constant (null when unlisted).
READING_STANDARDS_SQL = READINGS_CTE_SQL + """
SELECT a.seq, a.prefix, a.id, a.eqp_id, s.st FROM accepted a LEFT JOIN equipment_standards s ON s.eqp_id = a.eqp_id
"""

# Equipment with readings but no constant.
UNLISTED_EQUIPMENT_SQL = READINGS_CTE_SQL + """
SELECT eqp_id, count(*) AS readings, min(seq) AS first_seq, max(seq) AS last_seq FROM accepted
WHERE eqp_id NOT IN (SELECT eqp_id FROM equipment_standards) GROUP BY eqp_id
"""

# Event time and arrival lag of each reading (late beyond 3 s).
READING_LAGS_SQL = READINGS_CTE_SQL + """
SELECT seq, prefix, id,
    CASE WHEN time_second <> -1 THEN make_timestamp(time_second * 1000000) END AS event_time, ingest_ts,
    CASE WHEN time_second <> -1 THEN epoch_us(ingest_ts) / 1e6 - time_second END AS lag_seconds,
    CASE WHEN time_second <> -1 THEN epoch_us(ingest_ts) / 1e6 - time_second > 3 END AS late
FROM accepted
"""

# Run transitions: per tube in (seq, prefix) order, the newer reading on a rise, the older on a fall.
TRANSITIONS_CTE_SQL = READINGS_CTE_SQL + f""",
pairs AS (
    SELECT {_R}, struct_pack({_R}) AS cur,
        lag(struct_pack({_R})) OVER (PARTITION BY id ORDER BY seq, prefix) AS prev
    FROM accepted
),
transitions AS (
    SELECT seq AS pos, prefix AS pos_prefix,
        unnest(CASE WHEN run_count > prev.run_count THEN cur ELSE prev END)
    FROM pairs WHERE prev IS NOT NULL AND run_count <> prev.run_count
)
"""

RUN_TRANSITIONS_SQL = TRANSITIONS_CTE_SQL + f"SELECT pos, pos_prefix, {_R} FROM transitions"

# Cycles: of two consecutive transitions, the lower counter with the higher's run time.
CYCLES_CTE_SQL = TRANSITIONS_CTE_SQL + f""",
tpairs AS (
    SELECT pos, pos_prefix, run_count, struct_pack({_R}) AS cur,
        lag(struct_pack({_R})) OVER (PARTITION BY id ORDER BY pos, pos_prefix) AS prev
    FROM transitions
),
shaped AS (
    SELECT pos, pos_prefix, prev IS NULL AS is_first,
        CASE WHEN prev IS NULL THEN 0 ELSE abs(CAST(run_count AS BIGINT) - prev.run_count) END AS diff,
        CASE WHEN prev IS NULL OR prev.run_count >= run_count THEN cur ELSE prev END AS lo,
        CASE WHEN prev IS NOT NULL AND prev.run_count < run_count THEN cur ELSE prev END AS hi
    FROM tpairs
),
costed AS (
    SELECT *, CAST(trunc({_sql_number('hi.run_time')}) AS BIGINT) AS adj_ct FROM shaped
    WHERE is_first OR diff <> 0
),
cycles AS (
    SELECT unnest(lo),
        CASE WHEN is_first THEN '' ELSE reverse(CAST(lo.time_second AS VARCHAR)) || '|' || lo.eqp_id END AS rowkey,
        CASE WHEN is_first OR diff > 1 THEN -1 ELSE adj_ct END AS ct,
        CASE WHEN is_first OR diff > 1 THEN '{SENTINEL_END_TIME}'
             ELSE strftime(make_timestamp((lo.time_second + CAST(floor(adj_ct / 1000) AS BIGINT)) * 1000000),
                           '%Y-%m-%d %H:%M:%S') END AS end_time,
        CASE WHEN is_first THEN 'first' WHEN diff = 1 THEN 'adjacent' ELSE 'gap' END AS kind,
        pos, pos_prefix
    FROM costed
    WHERE is_first OR diff > 1
       OR (adj_ct IS NOT NULL AND trim(lo.test_time) <> '' AND adj_ct <> -100)
)
"""

CYCLE_TIMES_SQL = CYCLES_CTE_SQL + "SELECT " + _R + ", rowkey, ct, end_time, kind, pos, pos_prefix FROM cycles"

# Daily cycle-time statistics per machine tube.
CYCLE_DAILY_STATS_SQL = CYCLES_CTE_SQL + """
SELECT eqp_id, tube_id, ds, count(*) AS cycles, min(ct) AS ct_min, max(ct) AS ct_max, CAST(sum(ct) AS BIGINT) AS ct_sum,
    sum(ct) / count(*) AS ct_avg
FROM cycles WHERE kind = 'adjacent' AND ct >= 0 GROUP BY eqp_id, tube_id, ds
"""

# Cycle-time statistics per recipe.
RECIPE_STATS_SQL = CYCLES_CTE_SQL + """
SELECT recipe, count(*) AS cycles, count(DISTINCT id) AS tubes, min(ct) AS ct_min, max(ct) AS ct_max,
    avg(ct) AS ct_avg, stddev_samp(ct) AS ct_stddev
FROM cycles WHERE kind = 'adjacent' AND ct >= 0 GROUP BY recipe
"""

# Tubes each boat ran in, from the cycle rows.
BOAT_HISTORY_SQL = CYCLES_CTE_SQL + """
SELECT boat_id, id, count(*) AS cycles, min(time_second) FILTER (WHERE time_second >= 0) AS first_time_second,
    max(time_second) FILTER (WHERE time_second >= 0) AS last_time_second
FROM cycles WHERE boat_id IS NOT NULL AND boat_id <> '' GROUP BY boat_id, id
"""

# Counter rises and falls per tube and day.
RUNS_DAILY_SQL = TRANSITIONS_CTE_SQL + """
SELECT id, ds, count(*) FILTER (WHERE seq = pos AND prefix = pos_prefix) AS rises,
    count(*) FILTER (WHERE NOT (seq = pos AND prefix = pos_prefix)) AS falls
FROM transitions GROUP BY id, ds
"""

# Messages and readings set aside, by reason.
QUARANTINE_COUNTS_SQL = READINGS_CTE_SQL + """
SELECT reason, level, count(*) AS cases FROM (
    SELECT 'bad_json' AS reason, 'message' AS level FROM scrubbed
    WHERE NOT (starts_with(trim(text), '{') AND ends_with(trim(text), '}')
               AND CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END)
       OR text IS NULL
    UNION ALL SELECT message_reason, 'message' FROM messages WHERE message_reason IS NOT NULL
    UNION ALL SELECT reading_reason, 'reading' FROM readings WHERE reading_reason IS NOT NULL
) GROUP BY reason, level
"""

# Per tube, counter and sliding hour of arrival: the reading earliest by machine time.
RUN_START_WINDOWS_SQL = READINGS_CTE_SQL + f""",
slots AS (SELECT *, CAST(floor(epoch_us(ingest_ts) / 300000000) AS BIGINT) AS slot FROM accepted),
spread AS (SELECT s.*, w FROM slots s, unnest(range(s.slot - 11, s.slot + 1)) AS u(w))
SELECT make_timestamp(w * 300000000) AS window_start, make_timestamp(w * 300000000 + 3600000000) AS window_end, {_R}
FROM spread
QUALIFY row_number() OVER (PARTITION BY id, run_count, w ORDER BY time_second, seq, prefix) = 1
"""

# Readings first, or earlier by machine time than all before, for their tube and counter.
EARLIEST_UPDATES_SQL = READINGS_CTE_SQL + f"""
SELECT {_R} FROM (
    SELECT *, min(time_second) OVER (PARTITION BY id, run_count ORDER BY seq, prefix
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM accepted
) WHERE prior IS NULL OR time_second < prior
"""

# Activity sessions per machine: snapshots more than 600 s apart in machine time start a new one.
MACHINE_SESSIONS_SQL = READINGS_CTE_SQL + """,
points AS (SELECT DISTINCT seq, eqp_id, time_second FROM timed WHERE time_second >= 946684800),
flagged AS (
    SELECT *, CASE WHEN lag(time_second) OVER w IS NULL OR time_second - lag(time_second) OVER w > 600
                   THEN 1 ELSE 0 END AS starts
    FROM points WINDOW w AS (PARTITION BY eqp_id ORDER BY time_second, seq)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY eqp_id ORDER BY time_second, seq ROWS UNBOUNDED PRECEDING) AS session
    FROM flagged
)
SELECT eqp_id, make_timestamp(min(time_second) * 1000000) AS session_start,
    make_timestamp(max(time_second) * 1000000) AS session_end, count(*) AS messages
FROM numbered GROUP BY eqp_id, session
"""
