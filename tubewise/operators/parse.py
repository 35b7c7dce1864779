"""Scrubbing and parsing of raw JSON snapshots into key/value maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubewise.functions.text import SCRUB_PATH, scrub

MAP_OF_STRINGS = "map<string,string>"


def dedupe_keys(m: Column) -> Column:
    """The map with each repeated key kept once, holding its first value.

    Spark's JSON reader keeps every occurrence of a repeated key; lookups
    already return the first, and this makes the stored map agree with them.
    Maps without repeats pass through untouched.
    """
    keys = F.array_distinct(F.map_keys(m))
    rebuilt = F.map_from_arrays(keys, F.transform(keys, lambda k: F.try_element_at(m, k)))
    return F.when(F.size(keys) == F.size(m), m).otherwise(rebuilt)


def json_object(text: Column) -> Column:
    """``text`` as a map when it is one JSON object, white space around it allowed; else null.

    Spark's JSON reader stops at the end of the first value, so text after an
    object would pass. Inside brackets the same text must be an array of exactly
    one object.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{MAP_OF_STRINGS}>")
    single = F.filter(F.array(listed), lambda found: F.size(found) == 1)
    return F.get(F.get(single, F.lit(0)), F.lit(0))


def numbers_as_strings(text: Column) -> Column:
    """The text of a flat JSON object with bare numbers put in quotes, so that parsing keeps them as written (``1.50``, ``1E3``).

    Texts without such numbers, or with nested values, come back unchanged.
    """
    pieces = F.regexp_extract_all(text, F.lit(r'"(?:[^"\\]++|\\.)*+"|[^"]++|"'), F.lit(0))
    outside = F.array_join(F.filter(pieces, lambda p: ~p.startswith('"')), "")
    number = r"(?<![\w.+-])-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?![\w.+-])"
    quoted = F.array_join(F.transform(pieces, lambda p: F.when(p.startswith('"'), p).otherwise(F.regexp_replace(p, number, '"$0"'))), "")
    flat = ~outside.contains("[") & (F.length(outside) - F.length(F.replace(outside, F.lit("{"))) == 1)
    # A search that starts at the colons is quick and settles most texts; one that starts at the quotes is slow.
    bare = text.rlike(r":\s*-?[0-9]") & text.rlike(r'"\s*:\s*-?[0-9]')
    return F.when(bare, F.when(flat, quoted).otherwise(text)).otherwise(text)


def parse_object(df: DataFrame, text: Column, name: str = "fields", first_key_wins: bool = True) -> DataFrame:
    """Add column ``name``: ``text`` parsed as a JSON object of strings (null when it is not one).

    Non-string values keep their JSON text and a JSON null stays a null value.
    With ``first_key_wins`` false, repeated keys are all kept in text order.
    The map is produced by a generator so that the parse runs once per row:
    filters and projections on the map are never rewritten into repeated
    ``from_json`` calls by predicate pushdown.
    """
    with_text = df.select("*", text.alias("_text"))
    t = F.col("_text")
    raw = json_object(t)
    once = with_text.select(*[F.col(c) for c in df.columns], F.explode(F.array(raw)).alias("_parsed"))
    if not first_key_wins:
        return once.withColumnRenamed("_parsed", name)
    return once.select(
        *[F.col(c) for c in df.columns], F.explode(F.array(dedupe_keys(F.col("_parsed")))).alias(name)
    )


def parse_messages(raw: DataFrame, value: str = "value", scrub_path: str = SCRUB_PATH) -> DataFrame:
    """Add ``fields``: the scrubbed message parsed as a map (null when it does not parse)."""
    return parse_object(raw, numbers_as_strings(scrub(F.col(value), scrub_path)))
