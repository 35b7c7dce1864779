"""Tester records, routed JSON rows, and the cycle job's keyed output records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewise.functions.clock import SENTINEL_END_TIME
from tubewise.functions.routing import DEFAULT_PARTITIONS, route_partition_of, string_hash32
from tubewise.operators.parse import parse_object
from tubewise.schema import COLUMN_TYPES, CYCLE_COLUMNS, RECORD_FIELDS

# Fields of a cell-tester record, in record order.
TESTER_FIELDS = ["Eqpid", "TestTime", "EndTime", "CellIDStr", "Comment", "Operator", "Title"]


def tester_records(raw: DataFrame) -> DataFrame:
    """The seven string fields of each tester message (seq, value), and the ``reason`` ``bad_json`` when it doesn't parse.

    Each field takes the value of the key equal to its name ignoring ASCII
    case; when several keys match, the last in the text wins.
    """
    parsed = parse_object(raw.select("seq", "value"), F.col("value"), "m", first_key_wins=False)
    entries = F.map_entries(F.col("m"))

    def field(name):
        hits = F.filter(entries, lambda e: F.lower(e["key"]) == name.lower())
        return F.get(hits, F.size(hits) - 1)["value"]

    return parsed.select("seq", *[field(n).alias(n) for n in TESTER_FIELDS], F.when(F.col("m").isNull(), F.lit("bad_json")).alias("reason"))


def tester_daily_counts(records: DataFrame) -> DataFrame:
    """Per (Eqpid, test day): records and distinct non-null cell ids (null keys are groups too)."""
    head = F.substring(F.col("TestTime"), 1, 10)
    day = F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_timestamp(head, F.lit("yyyy-MM-dd")).cast("date"))
    return records.groupBy("Eqpid", day.alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("CellIDStr").alias("cells")
    )


def routed_cells(requests: DataFrame) -> DataFrame:
    """Every cell that routing requests (seq, full_table, rowkey, data) write.

    ``full_table`` is ``namespace:table`` (a bare name is in namespace
    ``default``). Every top-level key of ``data`` becomes a cell; a JSON null
    gives none. A request without a row key or without an object gives one row
    with a ``reason`` and no cell.
    """
    ft = F.col("full_table")
    has_ns = F.instr(ft, ":") > 0
    r = requests.select(
        "seq", "rowkey",
        F.when(has_ns, F.substring_index(ft, ":", 1)).otherwise(F.lit("default")).alias("namespace"),
        F.when(has_ns, F.expr("substr(full_table, instr(full_table, ':') + 1)")).otherwise(ft).alias("table_name"),
        "data",
    )
    r = parse_object(r, F.col("data"), "m")
    reason = F.when(F.col("m").isNull(), F.lit("not_object")).when(F.col("rowkey").isNull() | (F.col("rowkey") == ""), F.lit("no_rowkey"))
    r = r.withColumn("reason", reason)
    none = F.create_map(F.lit(""), F.lit(None).cast("string"))
    cells = r.select(
        "seq", "namespace", "table_name", "rowkey", "reason",
        F.explode(F.when(F.col("reason").isNull(), F.col("m")).otherwise(none)).alias("qualifier", "value"),
    )
    return cells.filter(F.col("value").isNotNull() | F.col("reason").isNotNull())


def latest_cells(cells: DataFrame) -> DataFrame:
    """One row per cell of family ``data``; of several writes the greatest seq wins."""
    keys = ["namespace", "table_name", "rowkey", "qualifier"]
    won = cells.groupBy(*keys).agg(F.max(F.struct("seq", "value")).alias("_w"))
    return won.select(*keys[:3], F.lit("data").alias("family"), "qualifier",
                      F.col("_w")["value"].alias("value"), F.col("_w")["seq"].alias("seq"))


def route_json_rows(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cells, rejects) of routing requests: the latest value of every cell, and (seq, reason) of bad requests."""
    rows = routed_cells(requests)
    return latest_cells(rows.filter(F.col("reason").isNull())), rows.filter(F.col("reason").isNotNull()).select("seq", "reason")


def partition_of(eqp_id, partitions: int = DEFAULT_PARTITIONS):
    """Output-topic partition keeping all tubes of a machine together."""
    return route_partition_of(string_hash32(eqp_id), partitions)


def encode_records(cycles: DataFrame, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Keyed JSON records of cycle rows: pos, pos_prefix, key (tube id), value, partition.

    Null fields are left out of the JSON object.
    """
    body = F.struct(*[F.col(c).alias(n) for n, c in RECORD_FIELDS], F.lit(1).alias("firstStatus"))
    return cycles.select(
        "pos", "pos_prefix", F.col("id").alias("key"), F.to_json(body).alias("value"),
        partition_of(F.col("eqp_id"), partitions).alias("partition"),
    )


def record_schema() -> str:
    fields = [f"`{n}` {COLUMN_TYPES[c]}" for n, c in RECORD_FIELDS] + ["`firstStatus` int"]
    return "struct<" + ", ".join(f.replace("` ", "`: ", 1) for f in fields) + ">"


# Defaults of fields absent from a record.
RECORD_DEFAULTS = {"rowkey": "", "end_time": SENTINEL_END_TIME, "ct": -1, "time_second": -1, "first_status": 0}


def decode_records(records: DataFrame) -> DataFrame:
    """Typed cycle rows from output records (pos, pos_prefix, value); absent fields take defaults."""
    r = records.select("pos", "pos_prefix", F.from_json("value", record_schema()).alias("r"))
    by_col = {c: F.col("r")[n] for n, c in RECORD_FIELDS}
    by_col["first_status"] = F.col("r")["firstStatus"]
    cols = []
    for c in CYCLE_COLUMNS + ["first_status"]:
        if c in ("pos", "pos_prefix"):
            cols.append(F.col(c))
            continue
        v = by_col.get(c, F.lit(None).cast(COLUMN_TYPES[c]))
        if c in RECORD_DEFAULTS:
            v = F.coalesce(v, F.lit(RECORD_DEFAULTS[c]))
        elif COLUMN_TYPES[c] == "string":
            v = F.coalesce(v, F.lit(""))
        cols.append(v.cast(COLUMN_TYPES[c]).alias(c))
    return r.select(*cols)
