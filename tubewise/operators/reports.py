"""Aggregate reports over readings, transitions, cycles and raw messages.

Every report is a grouped aggregation, so Spark combines partial results
map-side before the shuffle: a busy machine or tube adds rows to the partial
aggregates, not to a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubewise.functions.clock import SENTINEL_CLOCK, clock_seconds_exact, utc_date

# Relative standard deviation used for approximate distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of approximate percentiles (relative rank error about 1 / accuracy).
PERCENTILE_ACCURACY = 10000


def completed_cycles(cycles: DataFrame) -> DataFrame:
    """Adjacent cycles with a known, non-negative cycle time."""
    return cycles.filter((F.col("kind") == "adjacent") & (F.col("ct") >= 0))


def cycle_time_daily_stats(cycles: DataFrame) -> DataFrame:
    """Per (eqp_id, tube_id, ds): cycles, min, max, sum and mean cycle time."""
    g = completed_cycles(cycles).groupBy("eqp_id", "tube_id", "ds").agg(
        F.count(F.lit(1)).alias("cycles"),
        F.min("ct").alias("ct_min"),
        F.max("ct").alias("ct_max"),
        F.sum("ct").cast("long").alias("ct_sum"),
    )
    return g.withColumn("ct_avg", F.col("ct_sum") / F.col("cycles"))


def recipe_cycle_stats(cycles: DataFrame) -> DataFrame:
    """Per exact recipe: cycles, distinct tubes, min, max, mean and sample deviation of cycle time."""
    return completed_cycles(cycles).groupBy("recipe").agg(
        F.count(F.lit(1)).alias("cycles"),
        F.countDistinct("id").alias("tubes"),
        F.min("ct").alias("ct_min"),
        F.max("ct").alias("ct_max"),
        F.avg("ct").alias("ct_avg"),
        F.stddev_samp("ct").alias("ct_stddev"),
    )


def cycle_time_quantiles(cycles: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per recipe: exact cycle count and approximate median and 95th percentile of cycle time."""
    g = completed_cycles(cycles).groupBy("recipe").agg(
        F.count(F.lit(1)).alias("cycles"),
        F.percentile_approx("ct", [0.5, 0.95], accuracy).alias("q"),
    )
    return g.select("recipe", "cycles", F.col("q")[0].alias("ct_p50"), F.col("q")[1].alias("ct_p95"))


def boat_run_history(cycles: DataFrame) -> DataFrame:
    """Per (boat_id, id): cycles run and first/last known start time."""
    known = F.when(F.col("time_second") >= 0, F.col("time_second"))
    return (
        cycles.filter(F.col("boat_id").isNotNull() & (F.col("boat_id") != ""))
        .groupBy("boat_id", "id")
        .agg(
            F.count(F.lit(1)).alias("cycles"),
            F.min(known).alias("first_time_second"),
            F.max(known).alias("last_time_second"),
        )
    )


def tube_runs_daily(transitions: DataFrame) -> DataFrame:
    """Per (id, ds of the emitted reading): counter rises and falls."""
    rise = (F.col("seq") == F.col("pos")) & (F.col("prefix") == F.col("pos_prefix"))
    return transitions.groupBy("id", "ds").agg(
        F.sum(F.when(rise, 1).otherwise(0)).cast("long").alias("rises"),
        F.sum(F.when(rise, 0).otherwise(1)).cast("long").alias("falls"),
    )


def sensor_hourly_profile(readings: DataFrame) -> DataFrame:
    """Per (id, UTC hour): readings and gas-sensor means ignoring the -100 sentinel."""
    def mean(c):
        return F.avg(F.when(F.col(c) != -100, F.col(c)))

    r = readings.filter(F.col("time_second") >= 0)
    hour = F.timestamp_seconds(F.col("time_second") - F.pmod(F.col("time_second"), F.lit(3600)))
    return r.groupBy("id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        mean("gas_poci_bubb_leve").alias("level_avg"),
        mean("gas_n2_poci3_volume_act").alias("volume_avg"),
        mean("gas_poci_bubb_temp_act").alias("temp_avg"),
    )


def sensor_sentinel_report(readings: DataFrame) -> DataFrame:
    """Per (eqp_id, ds): readings and how many carry each missing-value sentinel."""
    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return readings.groupBy("eqp_id", "ds").agg(
        F.count(F.lit(1)).alias("readings"),
        n(F.col("gas_poci_bubb_leve") == -100).alias("no_level"),
        n(F.col("gas_n2_poci3_volume_act") == -100).alias("no_volume"),
        n(F.col("gas_poci_bubb_temp_act") == -100).alias("no_temp"),
        n(F.col("run_count") == -1).alias("no_count"),
        n(F.col("run_time") == "-1").alias("no_run_time"),
        n(F.col("boat_id") == "").alias("no_boat"),
        n(F.col("clock") == SENTINEL_CLOCK).alias("sentinel_clock"),
    )


def sensor_quantiles(readings: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per tube: readings with a bubbler temperature and its approximate 1st, 50th and 99th percentiles."""
    g = readings.filter(F.col("gas_poci_bubb_temp_act") != -100).groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("gas_poci_bubb_temp_act", [0.01, 0.5, 0.99], accuracy).alias("q"),
    )
    return g.select("id", "readings", *[F.col("q")[i].alias(n) for i, n in enumerate(["p01", "p50", "p99"])])


def approx_distinct_boats_daily(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per ds: approximate number of distinct non-empty boat ids."""
    return (
        readings.filter(F.col("boat_id").isNotNull() & (F.col("boat_id") != ""))
        .groupBy("ds")
        .agg(F.approx_count_distinct("boat_id", rsd).alias("boats"))
    )


DAY_S = 86400


def tube_utilization_daily(cycles: DataFrame, min_time: int = 946684800) -> DataFrame:
    """Seconds and share of each UTC day that a tube was busy with runs.

    Runs are adjacent cycles of 1 to 86,400 s that start in the year 2000 or
    later. Time that several runs cover counts once; a run over midnight counts
    in each day with its part.
    """
    run = cycles.filter(
        (F.col("kind") == "adjacent") & (F.col("time_second") >= min_time) & F.col("ct").between(1, DAY_S)
    ).select("id", F.col("time_second").alias("start"), (F.col("time_second") + F.col("ct")).alias("end"))
    first, last = (F.floor(c / F.lit(DAY_S)).cast("long") for c in (F.col("start"), F.col("end") - 1))
    part = run.select("*", F.explode(F.sequence(first, last)).alias("d")).select(
        "id", "d", F.greatest("start", F.col("d") * DAY_S).alias("start"), F.least("end", (F.col("d") + 1) * DAY_S).alias("end")
    )
    before = Window.partitionBy("id", "d").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0).cast("long"), F.col("end") - F.greatest(F.col("start"), F.max("end").over(before)))
    busy = part.select("id", "d", new.alias("new")).groupBy("id", "d").agg(F.sum("new").alias("busy_seconds"))
    return busy.select(
        "id", F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "busy_seconds",
        (F.col("busy_seconds") / F.lit(DAY_S)).alias("utilization"),
    )


def quarantine_counts(rejects: DataFrame) -> DataFrame:
    """Per reason: level ('message' when no prefix, else 'reading') and number of cases."""
    level = F.when(F.col("prefix").isNull(), F.lit("message")).otherwise(F.lit("reading"))
    return rejects.groupBy("reason").agg(F.first(level).alias("level"), F.count(F.lit(1)).alias("cases"))


def late_message_report(messages: DataFrame, raw_clock: str = "raw_clock", lateness_s: int = 300) -> DataFrame:
    """Per (eqp_id, UTC arrival day): messages, late messages and the largest delay behind the clock.

    ``messages`` holds one row per seq with ``eqp_id``, ``ingest_ts`` and the raw clock.
    """
    clock_time = clock_seconds_exact(F.col(raw_clock))
    delay = F.unix_micros(F.col("ingest_ts")) / 1e6 - clock_time
    m = messages.select("seq", "eqp_id", "ingest_ts", delay.alias("delay")).filter(F.col("delay").isNotNull())
    return m.groupBy("eqp_id", utc_date(F.col("ingest_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("delay") > lateness_s, 1).otherwise(0)).cast("long").alias("late"),
        F.max("delay").alias("max_delay"),
    )


def duplicate_message_report(raw_with_model: DataFrame) -> DataFrame:
    """Per raw model: landed rows, deliveries (distinct seq), payloads (distinct text) and the differences.

    Distinct payloads are counted on SHA-256 digests so the shuffle carries
    32-byte keys instead of whole messages.
    """
    g = raw_with_model.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("seq").alias("deliveries"),
        F.countDistinct(F.sha2(F.col("value"), 256)).alias("payloads"),
    )
    return g.select(
        "model", "rows", "deliveries", "payloads",
        (F.col("rows") - F.col("deliveries")).alias("landed_twice"),
        (F.col("deliveries") - F.col("payloads")).alias("redelivered"),
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Per topic partition of distinct messages with their ``bytes``: deliveries, distinct models, bytes and ingest range."""
    return messages.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("model").alias("models"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.min("ingest_ts").alias("first_ingest"),
        F.max("ingest_ts").alias("last_ingest"),
    )


def busiest_models(messages: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` models by distinct messages (ties by model), with rank and share of all counted messages.

    The top-k is a distributed ordered limit; the total is a scalar subquery.
    """
    counts = messages.filter(F.col("model").isNotNull()).groupBy("model").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.select(F.sum("messages")).scalar()
    best = counts.orderBy(F.desc("messages"), F.asc("model")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("model")))
    return best.select(
        rank.cast("int").alias("rank"), "model", "messages", (F.col("messages") / total).cast("double").alias("share")
    )


def late_readings(readings: DataFrame, lag_s: float = 3.0) -> DataFrame:
    """Per reading: event time from the machine clock, lag behind arrival, and whether it exceeds ``lag_s``."""
    event_time = F.when(F.col("time_second") != -1, F.timestamp_seconds(F.col("time_second")))
    lag = F.when(
        event_time.isNotNull(), F.unix_micros(F.col("ingest_ts")) / 1e6 - F.col("time_second").cast("double")
    )
    return readings.select(
        "seq", "prefix", "id", event_time.alias("event_time"), "ingest_ts", lag.alias("lag_seconds")
    ).withColumn("late", F.col("lag_seconds") > lag_s)


def clean_key_names(parsed: DataFrame) -> DataFrame:
    """Per distinct key of parsed messages: both column-safe renderings and the number of messages."""
    from tubewise.functions.text import clean_key, cut_key

    keys = parsed.select("seq", F.explode(F.map_keys("fields")).alias("key"))
    g = keys.groupBy("key").agg(F.countDistinct("seq").alias("messages"))
    return g.select("key", clean_key(F.col("key")).alias("cleaned"), cut_key(F.col("key")).alias("cut"), "messages")


# Messages without landed copies, scrubbed, with their raw model when the text is a JSON object.
_MESSAGE_MODELS_SQL = r"""
WITH scrubbed AS (
    SELECT seq, kafka_partition, ingest_ts, value,
           replace(value, 'C:\CIMConnectProjects\CMI4\Nvs', '') AS text
    FROM furnace_messages
),
parsed AS (
    SELECT *,
        CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS is_object
    FROM scrubbed
),
landed AS (
    SELECT *, CASE WHEN is_object THEN json_extract_string(text, '$."MDLN%String"') END AS model FROM parsed
)
"""

# Deliveries, models, bytes and ingest range per topic partition.
PARTITION_LOAD_SQL = _MESSAGE_MODELS_SQL + """
, messages AS (SELECT DISTINCT seq, kafka_partition, ingest_ts, value, model FROM landed)
SELECT kafka_partition, count(*) AS deliveries, count(DISTINCT model) AS models,
       CAST(sum(coalesce(strlen(value), 0)) AS BIGINT) AS bytes,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM messages GROUP BY kafka_partition
"""

# Landed rows, deliveries and distinct payloads per raw model.
DUPLICATE_COUNTS_SQL = _MESSAGE_MODELS_SQL + """
SELECT model, count(*) AS rows, count(DISTINCT seq) AS deliveries, count(DISTINCT value) AS payloads,
       count(*) - count(DISTINCT seq) AS landed_twice, count(DISTINCT seq) - count(DISTINCT value) AS redelivered
FROM landed GROUP BY model
"""

# The ten models sending the most messages.
TOP_MODELS_SQL = _MESSAGE_MODELS_SQL + """
, counts AS (
    SELECT model, count(DISTINCT seq) AS messages FROM landed WHERE is_object AND model IS NOT NULL GROUP BY model
)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, model) AS INTEGER) AS rank, model, messages,
       messages / sum(messages) OVER () AS share
FROM counts QUALIFY rank <= 10
"""

# Per raw model: whether the cycle job keeps it, its equipment id, site and distinct messages.
EQUIPMENT_IDS_SQL = _MESSAGE_MODELS_SQL + """
SELECT model, coalesce(starts_with(model, 'DF'), false) AS keep,
       CASE WHEN len(string_split(rtrim(model, '-'), '-')) = 2 THEN 'Z2-' || model ELSE model END AS eqp_id,
       CASE WHEN len(string_split(rtrim(model, '-'), '-')) = 2 THEN 'Z2' END AS site,
       count(DISTINCT seq) AS messages
FROM landed WHERE is_object GROUP BY model
"""

# Arrival delay behind the machine clock, per machine and arrival day.
LATE_MESSAGES_SQL = _MESSAGE_MODELS_SQL + """
, furnaces AS (
    SELECT DISTINCT seq, ingest_ts, model, json_extract_string(text, '$."Clock%String"') AS clock
    FROM landed WHERE is_object AND starts_with(model, 'DF')
),
timed AS (
    SELECT seq, ingest_ts,
        CASE WHEN len(string_split(rtrim(model, '-'), '-')) = 2 THEN 'Z2-' || model ELSE model END AS eqp_id,
        epoch_us(ingest_ts) / 1e6 - epoch(try_strptime(substr(clock, 1, 14), '%Y%m%d%H%M%S')) AS delay
    FROM furnaces WHERE regexp_full_match(clock, '[0-9]{14,}')
)
SELECT eqp_id, CAST(timezone('UTC', ingest_ts) AS DATE) AS day, count(*) AS messages,
    count(*) FILTER (WHERE delay > 300) AS late, max(delay) AS max_delay
FROM timed WHERE delay IS NOT NULL GROUP BY 1, 2
"""
