"""Column layouts of the tables the library produces, and the stored names of cells.

The cell qualifiers and JSON record names are the names the cycle job has
always written (misspellings included); consumers of the cell table and of
the output topic depend on them.
"""

from __future__ import annotations

# Columns of a typed tube reading, in output order.
READING_COLUMNS = [
    "seq", "prefix", "id", "eqp_id", "site", "clock", "tube_id",
    "text1", "text2", "text3", "text4", "boat_id",
    "gas_poci_bubb_leve", "gas_n2_poci3_volume_act", "gas_poci_bubb_temp_act",
    "recipe", "run_count", "run_no_lef", "vacuum_door_Pressure", "run_time",
    "time_second", "ds", "test_time",
]

# Columns of a run transition: its place in order, then the emitted reading.
TRANSITION_COLUMNS = ["pos", "pos_prefix"] + READING_COLUMNS

# Columns of a cycle row.
CYCLE_COLUMNS = READING_COLUMNS + ["rowkey", "ct", "end_time", "kind", "pos", "pos_prefix"]

# Stored cell qualifier -> cycle column, in the order the cycle job writes them (22 cells).
CELL_QUALIFIERS = [
    ("eqpID", "eqp_id"),
    ("site", "site"),
    ("clock", "clock"),
    ("tubeID", "tube_id"),
    ("text1", "text1"),
    ("text2", "text2"),
    ("text3", "text3"),
    ("text4", "text4"),
    ("boatID", "boat_id"),
    ("gasPOClBubbLeve", "gas_poci_bubb_leve"),
    ("gasN2_POCl3VolumeAct", "gas_n2_poci3_volume_act"),
    ("gasPOClBubbTempAct", "gas_poci_bubb_temp_act"),
    ("recipe", "recipe"),
    ("dataVarAllRunCount", "run_count"),
    ("dataVarAllRunNoLef", "run_no_lef"),
    ("vacuumDoorPressure", "vacuum_door_Pressure"),
    ("dataVarAllRunTime", "run_time"),
    ("timeSecond", "time_second"),
    ("ds", "ds"),
    ("testTime", "test_time"),
    ("endTime", "end_time"),
    ("ct", "ct"),
]

# JSON field name -> cycle column of an output-topic record (firstStatus is added separately).
RECORD_FIELDS = [("rowkey", "rowkey"), ("id", "id")] + CELL_QUALIFIERS[:20] + [
    ("endTime", "end_time"),
    ("ct", "ct"),
]

# Spark types of the reading and cycle columns.
COLUMN_TYPES = {
    "seq": "bigint", "prefix": "string", "id": "string", "eqp_id": "string", "site": "string",
    "clock": "string", "tube_id": "string", "text1": "string", "text2": "string",
    "text3": "string", "text4": "string", "boat_id": "string",
    "gas_poci_bubb_leve": "double", "gas_n2_poci3_volume_act": "double",
    "gas_poci_bubb_temp_act": "double", "recipe": "string", "run_count": "int",
    "run_no_lef": "int", "vacuum_door_Pressure": "string", "run_time": "string",
    "time_second": "bigint", "ds": "string", "test_time": "string", "rowkey": "string",
    "ct": "bigint", "end_time": "string", "kind": "string", "pos": "bigint",
    "pos_prefix": "string", "first_status": "int",
}


def ddl(columns: list[str]) -> str:
    """DDL schema string for ``columns``."""
    return ", ".join(f"`{c}` {COLUMN_TYPES[c]}" for c in columns)

# Declared schemas of the landed source tables.
FURNACE_MESSAGE_SCHEMA = "seq bigint, kafka_partition int, ingest_ts timestamp, value string"
TESTER_MESSAGE_SCHEMA = "seq bigint, ingest_ts timestamp, value string"
DEVICE_MESSAGE_SCHEMA = "seq bigint, ingest_ts timestamp, value string"
CELL_LOG_SCHEMA = "rowkey string, family string, qualifier string, value string, version bigint, op string"
ROUTE_REQUEST_SCHEMA = "seq bigint, full_table string, rowkey string, data string"
STANDARDS_SCHEMA = "eqp_id string, st int"
