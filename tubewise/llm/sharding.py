"""Sharding documents into files of equal bytes by histogram sort.

Documents are ordered by a hash of their text, then of their id, so equal texts
are neighbours. Every partition sorts its keys. The boundaries between shards come
from counting, not from a sample: each round counts the exact bytes in the cells
around every boundary still in doubt, all partitions at once, and looks more closely
only into those cells. Once each boundary is within the tolerance, the documents
move once, to the range that holds their key, and are put in order there, so that
the shards one after another are the whole table in order. A text with a third of
all rows is cut between ids like any other range.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubewise.session import stored

DIGITS = 3


def sort_key() -> Column:
    """32 hex digits that order documents: a hash of the text, then one of the id."""
    hashes = F.xxhash64(F.coalesce("text", F.lit(""))), F.xxhash64("doc_id")
    return F.concat(*[F.lpad(F.hex(h), 16, "0") for h in hashes])


def splitters(rows: DataFrame, shards: int, tolerance: float = 0.002) -> list[str]:
    """``shards`` - 1 ascending key prefixes; shard i holds the keys from splitter i up to the next.

    ``rows`` has ``key`` and ``size``. Each boundary lies within ``tolerance`` of
    a shard's bytes from its ideal place, or at the nearest key where single keys
    are larger than that. The driver sees at most 16**3 counts per boundary and round.
    """
    cut: dict[int, str] = {}
    cells, ideal, slack = {"": 0}, [], 0.0  # open cells by prefix, with the bytes before each
    depth = 0
    while len(cut) < shards - 1:
        depth += DIGITS
        cell = F.substring("key", 1, depth)
        seen = rows if "" in cells else rows.filter(F.substring("key", 1, len(next(iter(cells)))).isin(*cells))
        counts = sorted(seen.groupBy(cell.alias("cell")).agg(F.sum("size"), F.min("key"), F.max("key")).collect())
        if not ideal:
            total = sum(c[1] for c in counts)
            if not total:
                return ["g"] * (shards - 1)
            ideal, slack = [total * i / shards for i in range(1, shards)], tolerance * total / shards
        following: dict[str, int] = {}
        for parent, start in cells.items():
            inside = [c for c in counts if c[0].startswith(parent)]
            ends = list(accumulate((c[1] for c in inside), initial=start))
            for i, want in enumerate(ideal):
                if i in cut or not ends[0] <= want <= ends[-1]:
                    continue
                at = min(bisect_right(ends, want) - 1, len(inside) - 1)
                low, high = ends[at], ends[at + 1]
                name, _, first, last = inside[at]
                if min(want - low, high - want) <= slack or first == last:
                    after = inside[at + 1][0] if at + 1 < len(inside) else name + "g"  # "g" follows every hex digit
                    cut[i] = name if want - low <= high - want else after
                else:
                    following[name] = low
        cells = following
        if cells:
            shared = [len(commonprefix([c[2], c[3]])) for c in counts if c[0] in cells]
            depth = max(depth, min(shared) // DIGITS * DIGITS)
            if depth > len(next(iter(cells))):
                full = {c[0]: c[2][:depth] for c in counts if c[0] in cells}
                cells = {full[name]: start for name, start in cells.items()}
    return [cut[i] for i in range(shards - 1)]


def text_size() -> Column:
    """The text's UTF-8 bytes plus one; a null text counts as empty."""
    return (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long")


def sorted_keys(docs: DataFrame) -> DataFrame:
    """Key and size of every document, each partition in key order."""
    return stored(docs.select(sort_key().alias("key"), text_size().alias("size")).sortWithinPartitions("key"), "shard_keys")


def shard_of(key: Column, cuts: list[str]) -> Column:
    """The shard that holds ``key``: the number of splitters at or before it."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<string>"), lambda cut: cut <= key))


def sharded(docs: DataFrame, shards: int = 16, pieces: int = 16) -> DataFrame:
    """The documents, moved to their shards: all columns of ``docs``, then size, shard and slot.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.
    ``slot`` numbers a shard's documents from 0 without gaps, in key order. Each
    shard is sorted in about ``pieces`` ranges of keys, so that ``shards * pieces``
    tasks share the work. Repeated rows are numbered separately; an empty table
    gives an empty result. Columns of ``docs`` already named so are replaced.
    """
    keys = sorted_keys(docs)
    cuts = splitters(keys, shards)
    # Ranges only share out the sorting: one may be off by a quarter of a shard where a single text is that large.
    ranges = sorted({*cuts, *splitters(keys, shards * pieces, tolerance=pieces / 4)})
    key = F.col("key")
    placed = {"shard": shard_of(key, cuts), "range": shard_of(key, ranges)}
    counts = keys.withColumns(placed).groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(counts.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "shard_starts")
    moved = docs.select(F.struct("*").alias("doc"), text_size().alias("size"), sort_key().alias("key")).withColumns(placed)
    place = F.row_number().over(Window.partitionBy("range").orderBy("key", "size"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    return moved.withColumn("place", place).join(F.broadcast(starts), "range").select(
        *kept, "size", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = 16) -> None:
    """Write all columns of ``docs`` as Parquet under ``folder``/shard=0 to ``shards`` - 1, equal in text bytes and in key order.

    A column already named ``shard`` is replaced.
    """
    cuts = splitters(sorted_keys(docs), shards)
    placed = docs.select(F.struct("*").alias("doc"), sort_key().alias("key")).withColumn("shard", shard_of(F.col("key"), cuts))
    ordered = placed.repartitionById(shards, "shard").sortWithinPartitions("shard", "key")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "shard"]
    ordered.select(*kept, "shard").write.partitionBy("shard").parquet(folder)


def equal_byte_shards(spark, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, with their place in the shard."""
    found = sharded(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return found.select(
        "doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
