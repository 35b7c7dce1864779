"""The cycle-time job: messages -> readings -> transitions -> cycles -> cells and records.

Runs as a Structured Streaming query. Each micro-batch's output is written
under a ``batch_id=N`` folder that a retry of the same batch overwrites, so
a replayed batch changes nothing and a restart from the checkpoint neither
loses nor repeats rows. The cells of each micro-batch are put into the keyed cell
table (:mod:`tubewise.plans.cell_table`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tubewise.operators import cells, records
from tubewise.operators import readings as rd
from tubewise.operators.parse import parse_messages
from tubewise.plans import keyed
from tubewise.plans.cell_table import ensure_table, upsert_cells
from tubewise.schema import CYCLE_COLUMNS, READING_COLUMNS, TRANSITION_COLUMNS, ddl
from tubewise.streaming.cycles import advance, last_transition_per_tube, split_late
from tubewise.streaming.readings import latest_per_tube, write_readings
from tubewise.streaming.sources import furnace_stream, run_stream


def _write_cycles(cycles: DataFrame, late: DataFrame, out: str, batch_id: int, partitions: int) -> None:
    cycles = cycles.persist()
    try:
        tag = f"batch_id={batch_id}"
        ok = cycles.filter(F.col("reason").isNull()).select(*CYCLE_COLUMNS)
        ok.write.mode("overwrite").parquet(f"{out}/cycles/{tag}")
        with_key = ok.filter(F.col("rowkey") != "")
        upsert_cells(cycles.sparkSession, f"{out}/cells", batch_id, cells.cycle_cells(with_key))
        records.encode_records(ok, partitions).write.mode("overwrite").parquet(f"{out}/records/{tag}")
        bad = cycles.filter(F.col("reason").isNotNull()).select("pos", "pos_prefix", "reason").unionByName(
            ok.filter(F.col("rowkey") == "").select("pos", "pos_prefix", F.lit("empty_rowkey").alias("reason"))
        )
        bad.unionByName(late).write.mode("overwrite").parquet(f"{out}/cycle_rejects/{tag}")
    finally:
        cycles.unpersist()


def run_cycle_job(spark: SparkSession, source: str | DataFrame, out: str, max_files: int | None = None,
                  partitions: int = 12, corrected: bool = False, keep_readings: bool = True,
                  every: str | None = None, catalogue: tuple[str, str] | None = None) -> list[StreamingQuery]:
    """Run the cycle job over the messages of ``source``, writing under ``out``.

    Outputs: ``readings`` (day-partitioned typed readings), ``rejects``
    (quarantined messages and readings with their reason), ``cycles``,
    ``cells`` (the keyed cell table), ``records`` (keyed JSON records with their
    topic partition, as the export job reads them) and
    ``cycle_rejects`` (cycles that can't be computed or stored, and readings
    behind their tube's last one). With ``keep_readings`` false only the cycle
    outputs are written. Each micro-batch is parsed once for all outputs. With ``every``,
    the query keeps running at that interval.
    ``catalogue``, a namespace and a name, makes the cell table known there.
    """
    clock_mode = "exact" if corrected else "historical"
    options = {"end_time_unit": "s" if corrected else "ms", "rowkey_with_tube": corrected}
    tables = {f"{out}/state/readings": READING_COLUMNS, f"{out}/state/transitions": TRANSITION_COLUMNS}

    def step(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        last_readings, last_transitions = (
            keyed.previous_version(s, table, batch_id, ddl(columns)) for table, columns in tables.items()
        )
        landed = parse_messages(df.distinct() if keep_readings else df)
        checked = rd.tube_records(rd.message_frame(landed, rd.CYCLE, clock_mode=clock_mode), rd.CYCLE)
        checked = checked.select(*READING_COLUMNS, "reason").persist()
        try:
            if keep_readings:
                write_readings(checked, out, batch_id)
            good = rd.accepted(checked.filter(F.col("prefix").isNotNull()))
            if corrected:
                good = good.filter(F.col("run_count") != -1)
            fresh, late = split_late(good, last_readings)
            cycles, transitions = advance(fresh, last_readings, last_transitions, **options)
            _write_cycles(cycles, late, out, batch_id, partitions)
            if catalogue:
                ensure_table(s, *catalogue, f"{out}/cells")
            for (table, columns), rows, fold in zip(
                tables.items(), (fresh, transitions), (latest_per_tube, last_transition_per_tube)
            ):
                keyed.merge_batch(s, table, batch_id, rows, ddl(columns), fold)
        finally:
            checked.unpersist()

    return [run_stream(furnace_stream(spark, source, max_files), f"{out}/_checkpoints/cycles", step, every)]


def read_cycles(spark: SparkSession, out: str) -> DataFrame:
    """Cycle rows written by :func:`run_cycle_job`."""
    return spark.read.parquet(f"{out}/cycles").select(*CYCLE_COLUMNS)
