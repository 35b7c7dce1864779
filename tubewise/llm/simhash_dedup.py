"""Near-duplicate documents by SimHash and anchor-point covering.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles. Fingerprints that differ in few bits are found through anchors:
the codewords of a covering code. Two binary Golay codes cover 46 of the 64
bits, so every fingerprint lies within 3 bits of an anchor in each block, and
there are 2**24 anchors to spread the work. A pair within the threshold has a
midpoint that lies within half the threshold of both. Each fingerprint is
therefore replicated to every anchor within the covering radius plus half the
threshold in this sense, about ten of them, and any pair meets at its midpoint's
anchor, where the fingerprints are compared in full.

Equal fingerprints are compared once, whatever the number of their documents. An
anchor crowded with different fingerprints isn't compared pair by pair: its
members meet at the midpoints themselves, which is linear in their number and
finds the same components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewise.llm.exact_dedup import LOWER, UPPER, kept_rows
from tubewise.llm.worker_memory import release_memory
from tubewise.operators.graph import connected_components
from tubewise.session import stored

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
TO_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())
#: Generator polynomial of the binary Golay code of length 23, dimension 12 and covering radius 3.
GOLAY = 0b101011100011


def fingerprint(text: str | None, shingle: int = 3, block: int = 1 << 16) -> int:
    """Unsigned SimHash of ``text``; 0 without words. Bits are counted over ``block`` shingles at a time."""
    words = WORDS.findall((text or "").encode("utf-8", "surrogatepass").translate(TO_LOWER))
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), block):
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[at:at + block], ends[at:at + block])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def _signed(values) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


@cache
def _golay_errors() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of each of 23 bits modulo the generator, and for each remainder the nearest codeword's offset."""
    rest = []
    for bit in range(23):
        value = 1 << bit
        for high in range(22, 10, -1):
            if value >> high & 1:
                value ^= GOLAY << high - 11
        rest.append(value)
    offset = np.zeros(1 << 11, np.uint64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            offset[np.bitwise_xor.reduce([rest[b] for b in bits])] = sum(1 << b for b in bits)
    return np.array(rest, np.uint64), offset


def nearest_anchor(prints: np.ndarray) -> np.ndarray:
    """The anchor nearest to each unsigned fingerprint, as the 24 message bits of its two codewords."""
    rest, offset = _golay_errors()
    anchor = np.zeros(prints.shape, np.uint64)
    for shift in (0, 23):
        word = prints >> np.uint64(shift) & np.uint64((1 << 23) - 1)
        remainder = np.zeros(prints.shape, np.uint64)
        for bit in range(23):
            remainder ^= (word >> np.uint64(bit) & np.uint64(1)) * rest[bit]
        anchor = anchor << np.uint64(12) | (word ^ offset[remainder]) >> np.uint64(11)
    return anchor


def flips(width: int, most: int) -> np.ndarray:
    """All masks of ``width`` bits with at most ``most`` of them set."""
    return np.array([sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(width), n)], np.uint64)


def linked_fingerprints(prints: DataFrame, max_distance: int = 2, crowded: int = 64) -> DataFrame:
    """Pairs (a, b) of different fingerprints whose links join the same components as all pairs within ``max_distance`` bits.

    ``prints`` has one column of distinct signed 64-bit fingerprints. Anchors of
    more than ``crowded`` members are linked through midpoints.
    """
    half = (max_distance + 1) // 2
    (name,) = prints.columns

    @F.pandas_udf("array<bigint>")
    def anchors(values: pd.Series) -> pd.Series:
        near = nearest_anchor(values.to_numpy(np.int64).view(np.uint64)[:, None] ^ flips(46, half)[None, :])
        return pd.Series([np.unique(row).view(np.int64) for row in near])

    placed = stored(prints.select(F.col(name).alias("a"), F.explode(anchors(name)).alias("anchor")), "anchors")
    sizes = placed.groupBy("anchor").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    placed = stored(placed.join(sizes, "anchor"), "shared_anchors")
    few = placed.filter(F.col("members") <= crowded)
    pairs = few.join(few.select("anchor", F.col("a").alias("b")), "anchor").filter(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).select("a", "b")

    near = F.lit(max_distance // 2)
    masks = F.array(*[F.lit(int(m)) for m in _signed(flips(64, half))])
    many = placed.filter(F.col("members") > crowded).select("a").distinct()
    middles = many.select("a", F.explode(masks).alias("mask")).select(
        "a", F.col("a").bitwiseXOR(F.col("mask")).alias("middle"), (F.bit_count("mask") <= near).alias("close"))
    centres = middles.groupBy("middle").agg(F.min(F.when(F.col("close"), F.col("a"))).alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    stars = middles.join(centres, "middle").filter("a != b").select("a", "b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits), component_id, text_hash, kept.

    Reads ``doc_id`` and ``text``. Documents whose fingerprints differ in at most
    ``max_distance`` bits are linked; ``component_id`` is the smallest id that
    links lead to. Texts without words, null included, have fingerprint zero and
    are linked like any others. Null ids are passed over when the smallest is
    chosen; repeated rows each get a row. Exactly one row of each component is
    ``kept``, one of the smallest id.
    """

    @F.pandas_udf("bigint")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(_signed([fingerprint(t, shingle) for t in texts]))
            release_memory()

    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash("text").alias("print"), F.monotonically_increasing_id().alias("row")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("behind"), "doc_id", "row")).alias("first")
    distinct = stored(prints.groupBy("print").agg(first, F.count(F.lit(1)).alias("copies")), "distinct_fingerprints")
    found = stored(connected_components(linked_fingerprints(distinct.select("print"), max_distance)), "fingerprint_components")
    linked = found.join(distinct, F.col("node") == F.col("print"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("keep"))
    alone = distinct.filter("copies > 1").join(found, F.col("print") == F.col("node"), "left_anti")
    shared = linked.join(smallest, "component").select("print", "keep").union(alone.select("print", "first"))
    return prints.join(shared, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.coalesce("keep.doc_id", "doc_id").alias("component_id"), "text_hash",
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"))


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs``, all columns, with one row of each group of near-duplicates: one of the smallest id."""
    return kept_rows(docs, near_duplicates(docs, shingle, max_distance))


def simhash_groups(spark, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).drop("text_hash", "kept")
