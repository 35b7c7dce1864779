"""Which keys machines send, how often, and with what kind of values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewise.functions.text import is_blank
from tubewise.operators.measurements import number
from tubewise.operators.readings import model_of


def key_catalog(parsed: DataFrame) -> DataFrame:
    """Per key of messages with ``fields``: messages, blank and numeric values, models that send it, first and last arrival.

    Counts are combined per key and model before they are per key, so a key that
    every message has is never gathered in one task.
    """
    entries = parsed.select(model_of(F.col("fields")).alias("model"), "ingest_ts", F.explode("fields").alias("key", "value"))
    blank = is_blank(F.col("value"))
    by_model = entries.groupBy("key", "model").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(blank).alias("blank"), F.count_if(~blank & number(F.col("value")).isNotNull()).alias("numeric"),
        F.min("ingest_ts").alias("first_ts"), F.max("ingest_ts").alias("last_ts"))
    return by_model.groupBy("key").agg(
        *[F.sum(c).alias(c) for c in ("messages", "blank", "numeric")], F.count("model").alias("models"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
