"""String helpers: blank tests, map lookups with fallbacks, scrubbing, key names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Windows path that machines embed unescaped in their snapshots; its single
# backslashes are invalid JSON escapes, so it is removed before parsing.
SCRUB_PATH = "C:\\CIMConnectProjects\\CMI4\\Nvs"


def is_blank(c: Column) -> Column:
    """True when ``c`` is null, empty or only ASCII whitespace (space, tab, CR, LF, VT, FF)."""
    return c.isNull() | ~c.rlike(r"\S")


def lookup(m: Column, key: Column | str) -> Column:
    """Value of ``key`` in map ``m`` (first occurrence when a key repeats); null when absent."""
    k = F.lit(key) if isinstance(key, str) else key
    return F.try_element_at(m, k)


def scrub(value: Column, path: str = SCRUB_PATH) -> Column:
    """Remove every literal occurrence of ``path`` from the raw message text."""
    return F.replace(value, F.lit(path), F.lit(""))


def clean_key(key: Column) -> Column:
    """Column-safe key name: ``%`` -> ``__``, ``@`` -> ``_``, brackets, parentheses and slashes removed."""
    return F.regexp_replace(
        F.regexp_replace(F.regexp_replace(key, "%", "__"), "@", "_"),
        r"[\[\]()/\\]",
        "",
    )


def cut_key(key: Column) -> Column:
    """Key name up to, not including, the first ``%`` (the whole key when there is none)."""
    return F.substring_index(key, "%", 1)


def utf8_length(value: Column) -> Column:
    """Length of the text in UTF-8 bytes; null text counts 0."""
    return F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
