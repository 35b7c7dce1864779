"""Physical plans: no Python in the batch cycle chain, pruned scans, and the carry join reads in place."""

from __future__ import annotations

import os

from tests.conftest import FURNACE_DDL, furnace_rows, write_table
from tubewise import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cycle_chain_runs_without_python(spark, data_root):
    plan = _plan(q.cycle_times(spark, os.path.join(data_root, "sf0.01")))
    for python_node in ("EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert python_node not in plan


def test_carry_join_reads_checkpoint_in_place(spark, data_root):
    plan = _plan(q.cycle_times(spark, os.path.join(data_root, "sf0.01")))
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    big_side = lines[join + 1: join + 4]
    assert not any("Exchange" in line for line in big_side[:1]), "\n".join(lines[join: join + 4])


def test_cycle_chain_input_reads_only_seq_and_value(spark, data_root):
    from tubewise.operators import readings as rd

    sf = os.path.join(data_root, "sf0.01")
    readings = rd.accepted(q.readings_with_reasons(spark, sf, distinct=False)).select("id", "seq", "run_count")
    plan = _plan(readings)
    schemas = {line.split("ReadSchema: ")[1].strip() for line in plan.splitlines() if "ReadSchema: " in line}
    assert schemas == {"struct<seq:bigint,value:string>"}


def test_filter_on_reason_looks_up_no_values_again(spark, data_root):
    from tubewise.operators import readings as rd

    rejected = rd.rejected(q.readings_with_reasons(spark, os.path.join(data_root, "sf0.001")))
    filters = [line for line in rejected._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert any("reason" in line for line in filters)
    assert not any(rd.LEVEL_SUFFIX in line for line in filters)


def test_texts_that_are_only_passed_on_stay_in_place(spark, tmp_path):
    rows = furnace_rows(["a", None, "b", "a"])
    write_table(spark, str(tmp_path), "furnace_messages", rows + rows[:2] + rows[:1], FURNACE_DDL)
    kept = q.messages_in_place(spark, str(tmp_path))
    assert sorted(r.seq for r in kept.collect()) == sorted(r[0] for r in rows)
    assert q.messages_in_place(spark, str(tmp_path), many=1).count() == len(rows)
    anti = _plan(kept).split("LeftAnti")[0]
    assert "BroadcastHashJoin" in anti and "Exchange hashpartitioning" not in anti
    assert q.archive_raw_messages(spark, str(tmp_path)).count() == len(rows)
