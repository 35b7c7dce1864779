"""Exact de-duplication by a tree of merged digest runs.

Every document is reduced to the SHA-256 of its normalised text. The documents
are dealt over ``leaves`` runs by a hash of their id; a run holds each digest
once, with the number of its documents and the identifier that stays. Runs are
then merged ``fan_in`` at a time until one is left, keeping count and identifier
at every level. A text with a third of all rows thus enters every exchange as
one row per run, never as a group of documents, and the decision travels back
down through the leaf runs the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubewise.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """``text`` with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def text_groups(docs: DataFrame, keep: str = "largest", leaves: int = 256, fan_in: int = 16) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept, text_sha256 (lowercase hex), text_hash.

    Reads ``doc_id`` and ``text``. Of equal texts the document with the largest
    (or ``keep="smallest"``) id stays. Two texts are equal when digest and length
    both agree. Exactly one row of each text is ``kept``, also where rows repeat an
    id; a row without an id only if no equal text has one. Every row counts in
    ``group_size``. An empty table gives an empty result.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    behind = F.col("doc_id").isNull() == F.lit(keep == "smallest")  # rows without an id come last in either order
    text = normalised(F.col("text"))
    digests = stored(
        docs.select(
            "doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"),
            F.xxhash64("text").alias("text_hash"), F.pmod(F.xxhash64("doc_id"), F.lit(leaves)).cast("int").alias("run"),
            F.monotonically_increasing_id().alias("row"),
        ), "digests")
    level = runs = digests.groupBy("digest", "n_bytes", "run").agg(
        best(F.struct(behind.alias("behind"), "doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    width = leaves
    while width > 1:
        width = -(-width // fan_in)
        level = level.groupBy("digest", "n_bytes", F.floor(F.col("run") / fan_in).cast("int").alias("run")).agg(
            best("keep").alias("keep"), F.sum("group_size").alias("group_size"))
    shared = level.filter("group_size > 1").drop("run")
    decided = runs.select("digest", "n_bytes", "run").join(shared, ["digest", "n_bytes"])
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id"))
    return digests.join(decided, ["digest", "n_bytes", "run"], "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"), "text_hash")


def kept_rows(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs``, all columns, with only the rows that are ``kept`` in ``groups``.

    ``groups`` has doc_id, text_hash (xxhash64 of the text) and kept for every row
    of ``docs``, and keeps at most one of the rows that share an id and a text. Of
    those rows any one may stay. Null equals null.
    """
    rows = groups.groupBy(F.col("doc_id").alias("lost_id"), F.col("text_hash").alias("lost_hash")).agg(
        F.max("kept").alias("one_stays"), F.count(F.lit(1)).alias("n_rows"))
    lost = stored(rows.filter("not one_stays or n_rows > 1").drop("n_rows"), "lost_documents")
    same = docs["doc_id"].eqNullSafe(lost["lost_id"]) & (F.xxhash64(docs["text"]) == lost["lost_hash"])
    single = docs.join(lost, same, "left_anti")
    repeated = lost.filter("one_stays")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def one_of_each_text(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with one row of each text: one of the largest id among equal texts."""
    return kept_rows(docs, text_groups(docs))


def exact_duplicates(spark, folder: str) -> DataFrame:
    """Every document with the document that stays for its text: the largest id among equal texts."""
    return text_groups(spark.read.parquet(f"{folder}/documents.parquet")).drop("text_hash")
