"""Named queries over a folder of landed tables.

Each function takes a :class:`SparkSession` and the folder holding the
tables (``furnace_messages.parquet`` and friends) and returns a DataFrame.
They are thin compositions of the operators in :mod:`tubewise.operators`.
Those with an argument ``out`` write their table there, together with the input
they set aside and why (:mod:`tubewise.plans.checked`);
jobs with side effects live in :mod:`tubewise.plans` and
:mod:`tubewise.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubewise.functions.clock import clean_clock, clock_seconds, day_key, display_time
from tubewise.functions.equipment import keep_model, normalize_equipment
from tubewise.functions.text import lookup, utf8_length
from tubewise.functions.routing import route_partition_of, string_hash32
from tubewise.operators import devices, enrich, records, reports, runs, windows
from tubewise.operators import readings as rd
from tubewise.operators.ordered import block_width
from tubewise.operators.parse import parse_messages as parse_values
from tubewise.schema import READING_COLUMNS, TRANSITION_COLUMNS
from tubewise.session import materialize, stored
from tubewise.sources import tables


# ---------------------------------------------------------------- messages

def distinct_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed furnace messages without landed copies.

    Copies of a record are identical rows, so a plain ``distinct`` removes
    them: a hash aggregate that drops copies map-side, and that reuses the
    hash partitioning on ``seq`` when the reader already spread the table.
    """
    return tables.furnace_messages(spark, folder).distinct()


def messages_in_place(spark: SparkSession, folder: str, many: int = 2_000_000) -> DataFrame:
    """The rows of :func:`distinct_messages` for jobs that only pass the text on: texts stay in the task that reads them.

    Only messages whose seq landed more than once are shuffled to find copies. Should
    there be more than ``many`` of those, the whole table is.
    """
    landed = tables.furnace_messages(spark, folder, spread_out=False)
    repeated = stored(landed.groupBy("seq").count().filter("count > 1").select(F.col("seq").alias("again")), "repeated_seqs")
    if repeated.count() > many:
        return landed.distinct()
    again = F.broadcast(repeated), F.col("seq").eqNullSafe(F.col("again"))
    return landed.join(*again, "left_anti").unionByName(landed.join(*again, "left_semi").distinct())


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed furnace messages, one row per distinct seq, with parsed ``fields``."""
    return parse_values(distinct_messages(spark, folder))


def normalize_equipment_models(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct raw model: whether the cycle job keeps it, its equipment id and site, and its message count."""
    parsed = parse_values(tables.furnace_messages(spark, folder)).filter(F.col("fields").isNotNull())
    m = parsed.select("seq", rd.model_of(F.col("fields")).alias("model"))
    counts = m.groupBy("model").agg(F.countDistinct("seq").alias("messages"))
    eqp, site = normalize_equipment(F.col("model"))
    return counts.select(
        "model", keep_model(F.col("model")).alias("keep"), eqp.alias("eqp_id"), site.alias("site"), "messages"
    )


def parse_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct clock string of furnace messages: cleaned clock, validity, epoch seconds, day key and display time."""
    parsed = parse_values(tables.furnace_messages(spark, folder)).filter(F.col("fields").isNotNull())
    f = F.col("fields")
    parsed = parsed.filter(keep_model(rd.model_of(f)))
    clocks = parsed.select(
        lookup(f, rd.CLOCK_KEY).alias("raw_clock"),
        (~F.map_contains_key(f, F.lit(rd.CLOCK_KEY))).alias("absent"),
    ).distinct()
    clock = clean_clock(F.col("raw_clock"), ~F.col("absent"))
    out = clocks.withColumn("clock", clock)
    blank = F.col("clock").isNotNull() & ~F.col("clock").rlike(r"\S")
    seconds = F.when(blank, F.lit(-1).cast("long")).otherwise(clock_seconds(F.col("clock")))
    out = out.withColumn("time_second", seconds).withColumn("valid", F.col("time_second").isNotNull())
    return out.select(
        "raw_clock", "absent", "clock", "valid", "time_second",
        F.when(blank, F.lit("")).otherwise(day_key(F.col("time_second"))).alias("ds"),
        F.when(blank, F.lit("")).otherwise(display_time(F.col("time_second"))).alias("test_time"),
    )


# ---------------------------------------------------------------- readings

def _extract(spark: SparkSession, folder: str, profile: str = rd.CYCLE, clock_mode: str = "historical",
             distinct: bool = True):
    raw = distinct_messages(spark, folder) if distinct else tables.furnace_messages(spark, folder)
    return rd.extract(parse_values(raw), profile=profile, clock_mode=clock_mode)


def readings_with_reasons(spark: SparkSession, folder: str, profile: str = rd.CYCLE,
                          clock_mode: str = "historical", distinct: bool = True) -> DataFrame:
    """Every extracted tube row with its quarantine ``reason``.

    With ``distinct`` false, landed copies of a message are extracted too;
    the run-transition window skips such copies itself, which saves a
    shuffle of the raw messages.
    """
    return _extract(spark, folder, profile, clock_mode, distinct)[0]


# ---------------------------------------------------------------- runs and cycles

def seq_block_width(spark: SparkSession, folder: str, blocks: int | None = None) -> int:
    """Block width for ordered windows, from the seq range of the message table (reads one column)."""
    lo, hi = tables.furnace_messages(spark, folder).agg(F.min("seq"), F.max("seq")).first()
    return block_width(spark, lo, hi, blocks)


def _transitions_of(spark: SparkSession, folder: str, readings: DataFrame, skip_missing_counter: bool = False) -> DataFrame:
    return runs.run_transitions(rd.accepted(readings), seq_block_width(spark, folder), materialize, skip_missing_counter)


def transitions_frame(spark: SparkSession, folder: str, clock_mode: str = "historical",
                      skip_missing_counter: bool = False) -> DataFrame:
    readings = readings_with_reasons(spark, folder, clock_mode=clock_mode, distinct=False)
    return _transitions_of(spark, folder, readings, skip_missing_counter)


def run_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Readings at which a tube's run counter changed, keyed by their place in order (pos, pos_prefix)."""
    return transitions_frame(spark, folder).select(*TRANSITION_COLUMNS)


def cycles_with_reasons(spark: SparkSession, folder: str, corrected: bool = False) -> DataFrame:
    """Cycle rows with their quarantine ``reason`` (null when accepted)."""
    if corrected:
        t = transitions_frame(spark, folder, clock_mode="exact", skip_missing_counter=True)
        return runs.cycle_times(t, materialize, end_time_unit="s", rowkey_with_tube=True)
    return runs.cycle_times(transitions_frame(spark, folder), materialize)


def cycle_times(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle time, end time and row key of every run, as the cycle job computes them."""
    return runs.cycle_rows(cycles_with_reasons(spark, folder))


def cycle_times_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle times with true clock seconds, run time in seconds, tube in the row key and missing counters skipped."""
    return runs.cycle_rows(cycles_with_reasons(spark, folder, corrected=True))


# ---------------------------------------------------------------- reports

def _readings(spark: SparkSession, folder: str, profile: str = rd.CYCLE) -> DataFrame:
    """Accepted readings with ingest_ts, one per (seq, prefix)."""
    return rd.accepted(readings_with_reasons(spark, folder, profile))


_distinct_readings = _readings


def cycle_time_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cycle-time statistics per machine tube."""
    return reports.cycle_time_daily_stats(cycle_times(spark, folder))


def recipe_cycle_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle-time statistics per recipe across all machines."""
    return reports.recipe_cycle_stats(cycle_times(spark, folder))


def cycle_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of cycle time per recipe."""
    return reports.cycle_time_quantiles(cycle_times(spark, folder))


def boat_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which tubes each boat ran in and when, from the cycle rows."""
    return reports.boat_run_history(cycle_times(spark, folder))


def tube_runs_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per tube and day, how often the run counter rose and fell."""
    return reports.tube_runs_daily(transitions_frame(spark, folder))


def sensor_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly gas-sensor means per tube, ignoring missing-value sentinels."""
    return reports.sensor_hourly_profile(_distinct_readings(spark, folder))


def sensor_sentinel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of missing-value sentinels per machine."""
    return reports.sensor_sentinel_report(_distinct_readings(spark, folder))


def sensor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of bubbler temperature per tube."""
    return reports.sensor_quantiles(_distinct_readings(spark, folder))


def approx_distinct_boats_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct boats seen per day."""
    return reports.approx_distinct_boats_daily(_readings(spark, folder))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and readings the cycle job sets aside, counted by reason."""
    return reports.quarantine_counts(rd.rejected(rd.tube_records(rd.message_frame(messages(spark, folder)))))


def quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Everything the cycle job sets aside, with its reason and the message as landed, written as a table.

    Messages are parsed once, for the readings set aside and for the cycles. Their
    texts are joined to what was set aside before landed copies are dropped, so only
    the texts that are wanted take part in that.
    """
    landed = tables.furnace_messages(spark, folder)
    rows = stored(rd.tube_records(rd.message_frame(parse_values(landed))).select(*READING_COLUMNS, "reason"), "checked_readings")
    extracted = rd.rejected(rows).select(
        F.when(F.col("prefix").isNull(), F.lit("message")).otherwise(F.lit("reading")).alias("level"), "reason", "seq",
        F.coalesce("prefix", F.lit("")).alias("prefix"),
    ).distinct()
    reason = F.when(F.col("kind") == runs.FIRST, F.lit("no_rowkey")).when(
        F.col("reason") == "blank_test_time", F.when(F.col("ct") != -100, F.lit("no_test_time"))
    ).otherwise(F.col("reason"))
    transitions = _transitions_of(spark, folder, rows.filter(F.col("prefix").isNotNull()))
    cycles = runs.cycle_times(transitions, materialize).select(
        F.lit("cycle").alias("level"), reason.alias("reason"), F.col("pos").alias("seq"), F.col("pos_prefix").alias("prefix")
    ).filter(F.col("reason").isNotNull())
    found = stored(extracted.unionByName(cycles), "set_aside")
    texts = tables.furnace_messages(spark, folder).select("seq", "value")
    return stored(texts.join(found, "seq").select("level", "reason", "seq", "prefix", "value").distinct(), "quarantine")


def tube_utilization_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day that every tube was busy with runs."""
    return reports.tube_utilization_daily(cycle_times_corrected(spark, folder))


def _message_columns(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``columns`` of each distinct message, among them its model, equipment id and raw clock (null when unparsable).

    Messages are parsed where they are read, and only these columns are shuffled to remove landed copies.
    """
    m = parse_values(tables.furnace_messages(spark, folder))
    f = F.col("fields")
    eqp, _ = normalize_equipment(rd.model_of(f))
    named = m.select(
        "seq", "kafka_partition", "ingest_ts", utf8_length(F.col("value")).alias("bytes"),
        rd.model_of(f).alias("model"), eqp.alias("eqp_id"), lookup(f, rd.CLOCK_KEY).alias("raw_clock"),
    )
    return named.select("seq", *columns).distinct()


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late furnace messages arrive behind their machine clock, per machine and arrival day."""
    m = _message_columns(spark, folder, "ingest_ts", "model", "eqp_id", "raw_clock").filter(keep_model(F.col("model")))
    return reports.late_message_report(m)


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated landings and redeliveries per raw model."""
    raw = parse_values(tables.furnace_messages(spark, folder))
    return reports.duplicate_message_report(raw.select("seq", "value", rd.model_of(F.col("fields")).alias("model")))


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, models, bytes and ingest range per topic partition."""
    return reports.partition_load(_message_columns(spark, folder, "kafka_partition", "ingest_ts", "model", "bytes"))


def busiest_machines(spark: SparkSession, folder: str) -> DataFrame:
    """The ten models sending the most messages, with their share."""
    return reports.busiest_models(_message_columns(spark, folder, "model"))


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with event time, lag behind arrival, and a flag when the lag exceeds 3 s."""
    return reports.late_readings(_distinct_readings(spark, folder))


def clean_key_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw key name with its two column-safe renderings and message count."""
    return reports.clean_key_names(parse_values(tables.furnace_messages(spark, folder)))


def sliding_min_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per tube and sliding hour window (by arrival time): the reading with the lowest run counter."""
    return windows.sliding_min_run(_readings(spark, folder, rd.MONITOR))


def sliding_run_start(spark: SparkSession, folder: str) -> DataFrame:
    """Per tube, run counter and sliding hour window: the earliest reading by machine time."""
    return windows.sliding_run_start(_readings(spark, folder))


def earliest_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that are the first, or earlier than all before, for their tube and run counter."""
    return windows.earliest_updates(_readings(spark, folder), seq_block_width(spark, folder), materialize)


def attach_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's equipment ST constant (null when the equipment is not listed)."""
    return enrich.attach_standard(_distinct_readings(spark, folder), tables.equipment_standards(spark, folder))


def unknown_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment that reports readings but has no ST constant."""
    return enrich.unknown_equipment(_distinct_readings(spark, folder), tables.equipment_standards(spark, folder))


# ---------------------------------------------------------------- cell table


def _log_keys(spark: SparkSession, folder: str) -> DataFrame:
    return tables.cell_log(spark, folder).select("rowkey").distinct()


CHANGES_SINCE = 1930867200000000  # 2031-03-10 00:00 UTC in microseconds


# ---------------------------------------------------------------- devices

ALLOW_LIST = "abc,kestrel"


def _decoded_devices(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.device_messages(spark, folder).distinct()
    return devices.decode_events(raw)[0]


def filter_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Valid device events whose partner passes the allow-list."""
    return devices.filter_partners(_decoded_devices(spark, folder), ALLOW_LIST)


def daily_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First allowed event per device, day and partner."""
    return devices.daily_first_seen(filter_partners(spark, folder))


def purge_seen_days(spark: SparkSession, folder: str) -> DataFrame:
    """The device seen-set with two days purged."""
    return devices.purge_seen_days(devices.seen_set(daily_first_seen(spark, folder)), ["20310303", "20310304"])


def device_partner_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner and day: allowed events and newly seen devices."""
    return devices.partner_daily_counts(filter_partners(spark, folder))


def approx_distinct_devices_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct devices per partner and day."""
    return devices.approx_devices_daily(_decoded_devices(spark, folder))


# ---------------------------------------------------------------- tester, routing, output records


def tester_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily tested-cell volume per tester."""
    return records.tester_daily_counts(rd.accepted(records.tester_records(tables.tester_messages(spark, folder).distinct())))


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle rows as keyed JSON records with their output-topic partition."""
    return records.encode_records(cycle_times(spark, folder))


def route_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Output-topic partition of every equipment id of the cycle rows."""
    ids = cycle_times(spark, folder).select("eqp_id").distinct()
    h = string_hash32(F.col("eqp_id"))
    return ids.select("eqp_id", h.alias("hash"), route_partition_of(h, 12).alias("partition"))


def decode_cycle_records(spark: SparkSession, folder: str) -> DataFrame:
    """Output records decoded back into typed cycle rows."""
    return records.decode_records(encode_records(spark, folder))


def first_records(spark: SparkSession, folder: str, cap: int = 3000) -> DataFrame:
    """The first ``cap`` output records in topic order."""
    return encode_records(spark, folder).orderBy("pos", "pos_prefix").limit(cap)


# ---------------------------------------------------------------- jobs

def _messages_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/furnace_messages.parquet"


def cycle_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cycle job end to end as a stream; returns the cycle rows it wrote."""
    from tubewise.plans.cycle_job import read_cycles, run_cycle_job
    from tubewise.session import work_dir

    out = work_dir(spark, "cycle_time_job")
    run_cycle_job(spark, _messages_path(folder), out)
    return read_cycles(spark, out)


def stream_cycle_times(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle times computed incrementally from the message stream."""
    from tubewise.plans.cycle_job import read_cycles, run_cycle_job
    from tubewise.session import work_dir

    out = work_dir(spark, "stream_cycle_times")
    run_cycle_job(spark, _messages_path(folder), out, keep_readings=False)
    return read_cycles(spark, out)


# ---------------------------------------------------------------- folder outputs

BACKFILL_DAYS = ("20310305", "20310307")


def cycle_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute cycles over the whole history and replace only the chosen days of the cycle table."""
    from tubewise.plans.outputs import backfill_days
    from tubewise.session import work_dir

    return backfill_days(cycle_times(spark, folder), work_dir(spark, "cycle_backfill"), *BACKFILL_DAYS)


def archive_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Dump the raw message text to a text folder, one line per message."""
    from tubewise.plans.outputs import archive_raw
    from tubewise.session import work_dir

    return archive_raw(messages_in_place(spark, folder), work_dir(spark, "raw_archive"))


def publish_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the scrubbed message strings, unkeyed, as topic records in a folder."""
    from tubewise.plans.outputs import publish_raw
    from tubewise.session import work_dir

    return publish_raw(messages_in_place(spark, folder), work_dir(spark, "raw_topic"))


def write_csv_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle rows written as UTF-8 CSV without header, read back as strings."""
    from tubewise.plans.outputs import write_csv
    from tubewise.schema import CYCLE_COLUMNS
    from tubewise.session import work_dir

    return write_csv(cycle_times(spark, folder).select(*CYCLE_COLUMNS), work_dir(spark, "cycle_csv"))


# ---------------------------------------------------------------- streaming readings and state

def stream_tube_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Tube readings extracted from the message stream into day-partitioned files."""
    from tubewise.session import work_dir
    from tubewise.streaming.readings import read_readings, run_readings_stream

    out = work_dir(spark, "stream_readings")
    run_readings_stream(spark, _messages_path(folder), out)
    return read_readings(spark, out)


def latest_tube_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each tube's most recent reading, kept as a keyed table merged batch by batch from the stream."""
    from tubewise.session import work_dir
    from tubewise.streaming.readings import read_latest_state, run_latest_state

    out = work_dir(spark, "latest_tube_state")
    run_latest_state(spark, _messages_path(folder), f"{out}/table", f"{out}/_checkpoint")
    return read_latest_state(spark, f"{out}/table")


def device_first_seen_job(spark: SparkSession, folder: str) -> DataFrame:
    """The device-event job on the stream: each device's first allowed event per day and partner."""
    from tubewise.session import work_dir
    from tubewise.streaming.devices import read_first_seen, run_first_seen_job

    out = work_dir(spark, "device_first_seen")
    run_first_seen_job(spark, f"{folder.rstrip('/')}/device_messages.parquet", out, ALLOW_LIST)
    return read_first_seen(spark, out)


def stream_device_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Daily first-seen device events on the stream; each micro-batch looks up only the days of its events."""
    return device_first_seen_job(spark, folder)


def json_cell_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """Routing requests written from the stream as one keyed table of data cells per namespace:table."""
    from tubewise.session import work_dir
    from tubewise.streaming.sinks import read_json_cells, run_json_cell_sink

    out = work_dir(spark, "json_cell_sink")
    run_json_cell_sink(spark, f"{folder.rstrip('/')}/route_requests.parquet", out)
    return read_json_cells(spark, out)


def stream_hourly_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and bytes per model and arrival hour, counted on the stream."""
    from tubewise.session import work_dir
    from tubewise.streaming.sinks import read_hourly_counts, run_hourly_counts

    out = work_dir(spark, "hourly_message_counts")
    run_hourly_counts(spark, _messages_path(folder), out)
    return read_hourly_counts(spark, out)


# ---------------------------------------------------------------- sessions and components

MIN_SESSION_TIME = 946684800  # 2000-01-01 00:00:00 UTC


def stream_bubbler_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts raised and cleared by the stream as bubblers run low and are filled again."""
    from tubewise.session import work_dir
    from tubewise.streaming.alerts import read_alerts, run_level_alerts

    out = work_dir(spark, "bubbler_alerts")
    run_level_alerts(spark, _messages_path(folder), out)
    return read_alerts(spark, out)


def machine_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's activity sessions, in batch: snapshots separated by silences over ten minutes."""
    from tubewise.operators.sessions import sessions
    from tubewise.streaming.sessions import timed_points

    return sessions(timed_points(messages(spark, folder), MIN_SESSION_TIME), materialize=materialize)


def stream_machine_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's activity sessions from the message stream, final over everything delivered."""
    from tubewise.session import work_dir
    from tubewise.streaming.sessions import read_sessions, run_session_points

    out = work_dir(spark, "machine_sessions")
    run_session_points(spark, _messages_path(folder), out)
    return read_sessions(spark, out)


def stream_machine_sessions_live(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's activity sessions, put out by the stream as they close; late messages are written apart."""
    from tubewise.session import work_dir
    from tubewise.streaming.live_sessions import read_live_sessions, run_live_sessions

    out = work_dir(spark, "live_sessions")
    run_live_sessions(spark, _messages_path(folder), out)
    return read_live_sessions(spark, out)


def boat_tube_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Tubes and boats grouped into connected components of the boat-tube graph."""
    from tubewise.operators.graph import boat_tube_components

    r = _distinct_readings(spark, folder).filter(F.col("boat_id") != "")
    return boat_tube_components(r.select("boat_id", "id"))


# ---------------------------------------------------------------- sensor analytics

def reading_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each reading's gas-sensor values are for its tube (z-scores and their maximum)."""
    from tubewise.operators.analytics import anomaly_scores

    return anomaly_scores(_distinct_readings(spark, folder))


def sensor_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Daily tube sensor profiles clustered with k-means, flagging tubes that change cluster."""
    from tubewise.operators.analytics import sensor_clusters as clusters

    return clusters(_distinct_readings(spark, folder))


FORECAST_FROM = "20310313"


def _recipe_cycles(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cycle rows, stored readings) of furnace messages in arrival order."""
    readings = stored(rd.accepted(rd.extract(parse_values(raw))[0]), "recipe_readings")
    width = block_width(raw.sparkSession, *readings.agg(F.min("seq"), F.max("seq")).first())
    return runs.cycle_rows(runs.cycle_times(runs.run_transitions(readings, width, materialize), materialize)), readings


def cycle_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast cycle times of machines that change recipes, learned from the cycles before a day."""
    from tubewise.operators.cycle_forecast import forecast_cycle_times

    return forecast_cycle_times(*_recipe_cycles(tables.recipe_messages(spark, folder).distinct()), FORECAST_FROM)


def cycle_driver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which measurements go with longer or shorter runs of the same recipe."""
    from tubewise.operators.cycle_drivers import cycle_drivers
    from tubewise.operators.measurements import tube_measurements

    raw = tables.recipe_messages(spark, folder).distinct()
    measured = tube_measurements(parse_values(raw)).filter("reason is null")
    return cycle_drivers(_recipe_cycles(raw)[0], measured)


def run_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The gas sensors over each single run of each tube, by true machine time."""
    from tubewise.operators.run_profile import run_profile as profile

    return profile(_timed_readings(spark, folder).filter(F.col("run_count") != -1))


def message_key_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every key that furnace messages carry, with its use and kind of values."""
    from tubewise.operators.key_catalog import key_catalog

    return key_catalog(messages(spark, folder).filter(F.col("fields").isNotNull()))


def _timed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings by true machine time, without times before 2000."""
    readings = rd.accepted(readings_with_reasons(spark, folder, clock_mode="exact"))
    return readings.filter(F.col("time_second") >= MIN_SESSION_TIME)


def device_partner_spread(spark: SparkSession, folder: str) -> DataFrame:
    """For each device event, the events and partners that the device had in the week before."""
    from tubewise.operators.partner_spread import partner_spread

    return partner_spread(_decoded_devices(spark, folder).filter("valid"))


SUSPECT_TUBE, SUSPECT_SINCE = "Z2-DF-07731-1", 1930348800  # 2031-03-04 00:00:00 UTC


def contamination_trace_job(spark: SparkSession, folder: str, tube: str = SUSPECT_TUBE, since: int = SUSPECT_SINCE) -> DataFrame:
    """Every boat and tube that contamination can have reached from ``tube``, and since when."""
    from tubewise.functions.text import is_blank
    from tubewise.operators.contamination import contamination

    return contamination(_timed_readings(spark, folder).filter(~is_blank(F.col("boat_id"))), tube, since)


def message_repair_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Readings of messages that parse once their wrong escapes are repaired, added to a readings table by day."""
    from tubewise.plans.repair import repair_messages
    from tubewise.session import work_dir

    return repair_messages(distinct_messages(spark, folder), table or f"{work_dir(spark, 'repaired')}/readings")


def sliding_min_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sliding-minimum job on the stream: each tube's lowest-counter reading per closed hour window."""
    from tubewise.session import work_dir
    from tubewise.streaming.windows import read_windows, run_sliding_min_job

    out = work_dir(spark, "sliding_min")
    run_sliding_min_job(spark, _messages_path(folder), out)
    return read_windows(spark, out)


def stream_sliding_min(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding-window lowest-counter readings computed on the message stream."""
    return sliding_min_job(spark, folder)
