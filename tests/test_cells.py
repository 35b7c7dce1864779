"""The keyed cell table: the worked steps and a plain-Python replay of random change logs."""

from __future__ import annotations

import os

import pytest
from hypothesis import  strategies as st
from tubewise.operators.ordered import global_rank

LOG = "rowkey string, family string, qualifier string, value string, version bigint, op string"


def replay(rows):
    """Apply writes one at a time in (version, op, value) order."""
    order = {"put": 0, "increment": 1, "delete": 2}
    table = {}
    for rk, fam, qual, val, ver, op in sorted(rows, key=lambda r: (r[4], order[r[5]], r[3] or "")):
        if op == "delete":
            for k in [k for k in table if k[0] == rk]:
                del table[k]
        elif op == "put":
            if val is not None and fam is not None and qual is not None:
                table[(rk, fam, qual)] = (val, ver)
        elif fam is not None and qual is not None:
            cur = table.get((rk, fam, qual))
            if cur is None:
                table[(rk, fam, qual)] = ("1", ver)
            else:
                v = cur[0]
                import re

                if re.fullmatch(r"-?[0-9]+", v) and -(2**31) <= int(v) < 2**31:
                    table[(rk, fam, qual)] = (str(int(v) + 1), ver)
    return table


writes = st.lists(
    st.tuples(
        st.sampled_from(["k1", "k2"]), st.sampled_from(["info", "extra"]), st.sampled_from(["ct", "n"]),
        st.sampled_from(["5", "-3", "2147483646", "x", "", "007"]), st.integers(1, 6),
        st.sampled_from(["put", "put", "increment", "increment", "delete"]),
    ),
    max_size=25,
)


def test_global_rank_is_byte_order(spark):
    # Made-up keys mixing case, digits and a non-ASCII character.
    keys = ["b", "a", "B", "é", "a1", "0", "Z"]
    df = spark.createDataFrame([(k,) for k in keys], "rowkey string")
    got = [r.rowkey for r in global_rank(df, "rowkey").orderBy("position").collect()]
    assert got == sorted(keys, key=lambda s: s.encode("utf-8"))
