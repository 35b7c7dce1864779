"""The export job: read the cycle output topic up to its end, decode, cap and append as JSON lines.

The topic is read as a bounded batch: every record present when the job
starts, after the position committed by the previous run. The records are
decoded, the first ``cap`` in topic order kept, appended to the target
folder, and only then is the last exported position committed, so a crash
between the write and the commit repeats records instead of losing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubewise.operators.records import decode_records
from tubewise.plans.keyed import exists
from tubewise.session import materialize

RECORD_SCHEMA = "pos bigint, pos_prefix string, key string, value string, partition int"
POSITION_SCHEMA = "pos bigint, pos_prefix string"
EXPORT_CAP = 3000


def first_records(records: DataFrame, cap: int = EXPORT_CAP) -> DataFrame:
    """The first ``cap`` records in topic order (pos, pos_prefix); a distributed ordered limit."""
    return records.orderBy("pos", "pos_prefix").limit(cap)


def export_records(spark: SparkSession, topic: str, target: str, positions: str, cap: int = EXPORT_CAP) -> DataFrame:
    """Export the next ``cap`` records of the topic folder ``topic`` to ``target`` as JSON lines.

    ``positions`` holds the committed read position. Returns the decoded
    rows exported by this run.
    """
    records = spark.read.schema(RECORD_SCHEMA).parquet(topic)
    if exists(spark, positions):
        done = spark.read.schema(POSITION_SCHEMA).parquet(positions).first()
        if done is not None:
            after = (F.col("pos") > F.lit(done.pos)) | (
                (F.col("pos") == F.lit(done.pos)) & (F.col("pos_prefix") > F.lit(done.pos_prefix))
            )
            records = records.filter(after)
    decoded = materialize(decode_records(first_records(records, cap)))
    decoded.write.mode("append").json(target)
    last = decoded.agg(F.max(F.struct("pos", "pos_prefix")).alias("p")).select("p.pos", "p.pos_prefix")
    if last.filter(F.col("pos").isNotNull()).limit(1).count():
        last.coalesce(1).write.mode("overwrite").parquet(positions)
    return decoded
