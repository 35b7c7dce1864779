"""Removal of long repeated passages, found in sorted runs of sampled suffixes.

A byte goes when some string of ``length`` bytes around it also starts elsewhere.
Such a string is a window; every window is filed under one anchor inside it, the
position with the smallest hash of the next bytes. Equal windows have equal
anchors at equal distances, so only the suffixes that start at anchors need
sorting, about one in 150.

1. Neighbouring windows with one anchor form a piece. Pieces are counted by a
   hash of the anchor's bytes, then by a hash of all their bytes. An anchor seen
   once has no repeats. A piece seen twice is repeated throughout. What is left
   are the pieces where a repeated passage begins or ends.
2. For these, every task sorts the suffixes at their anchors and sends them as
   front-coded runs: the length of the prefix shared with the suffix before, and
   the rest.
3. A loser tree merges the runs. It carries for every suffix the prefix known to
   be shared with the last one put out, and compares only what follows. The
   merged order and its common prefixes show which windows are equal.

Anchors that stand in very many different contexts would make one group too large
for a task; their windows are counted by hash across all tasks instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubewise.session import stored

#: An odd multiplier for polynomial hashes modulo 2**64, and the largest stretch of text hashed at once.
BASE = 0x9E3779B97F4A7C15
STRETCH_BITS = 20


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def _powers(base: int, count: int) -> np.ndarray:
    found = np.full(count, base, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


class RollingHash:
    """64-bit hashes of substrings of texts of at most ``longest`` bytes."""

    def __init__(self, longest: int):
        self.powers, self.inverses = _powers(BASE, longest + 1), _powers(pow(BASE, -1, 1 << 64), longest + 1)

    def load(self, data: np.ndarray) -> RollingHash:
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * self.powers[:len(data)])))
        return self

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.inverses[start])


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` neighbours, the first of equal ones; the lowest 21 bits are ignored."""
    bits = np.uint64(STRETCH_BITS + 1)
    keyed = values >> bits << bits | np.arange(len(values), dtype=np.uint64)
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(values)] = keyed
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    count = len(values) - width + 1
    return (np.minimum(ahead[:count], behind[width - 1:width - 1 + count]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def pieces_of(text: bytes, length: int, gram: int, hashes: RollingHash) -> np.ndarray:
    """Rows (anchor hash, content hash, first window, last window, anchor) that cover all windows of ``text``."""
    found = []
    for at in range(0, len(text) - length + 1, 1 << STRETCH_BITS):
        data = np.frombuffer(text, np.uint8)[at:at + (1 << STRETCH_BITS) + length - 1].astype(np.uint64)
        rolling = hashes.load(data)
        starts = np.arange(len(data) - gram + 1)
        grams = rolling(starts, starts + gram)
        anchors = sliding_argmin(grams, length - gram + 1)
        first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        last = np.concatenate((first[1:], [len(anchors)])) - 1
        anchor = anchors[first]
        found.append(np.stack([grams[anchor].view(np.int64), rolling(first, last + length).view(np.int64), first + at, last + at, anchor + at], axis=1))
    return np.concatenate(found) if found else np.empty((0, 5), np.int64)


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known to agree."""
    most = min(len(a), len(b))
    differing = int.from_bytes(a[known:most], "big") ^ int.from_bytes(b[known:most], "big")
    return most - (differing.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[int, bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted front-coded runs of (shared prefix, rest, tag) into (shared prefix, whole string, tag)."""
    width = len(runs)
    text: list[bytes | None] = [b""] * width
    shared, tags = [0] * width, [0] * width

    def advance(i: int) -> None:
        head = next(runs[i], None)
        if head is None:
            text[i] = None
        else:
            shared[i], tags[i] = head[0], head[2]
            text[i] = text[i][:head[0]] + head[1]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; both prefixes are known against the last output, the loser's afterwards against the winner."""
        if text[a] is None or text[b] is None:
            return (b, a) if text[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        common = shared_prefix(text[a], text[b], shared[a])
        winner, loser = (a, b) if text[a][common:common + 1] <= text[b][common:common + 1] else (b, a)
        shared[loser] = common
        return winner, loser

    for i in range(width):
        advance(i)
    losers, winners = [0] * width, [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if width > 1 else 0
    while width and text[best] is not None:
        yield shared[best], text[best], tags[best]
        advance(best)
        node = (best + width) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def equal_windows(shared: np.ndarray, lefts: list[bytes], nearest: np.ndarray, farthest: np.ndarray, length: int) -> np.ndarray:
    """Which windows of sorted suffixes are repeated: rows by suffix, columns by the window's distance before the anchor.

    ``shared`` is each suffix's common prefix with the one before, ``lefts`` the
    bytes before each anchor. Suffix i has windows at distances ``nearest[i]`` to
    ``farthest[i]``.
    """
    most = int(farthest.max()) + 1
    before = np.zeros((len(lefts), most), np.uint64)
    for row, left in zip(before, lefts):
        row[1:len(left) + 1] = np.frombuffer(left, np.uint8)[::-1].astype(np.uint64) + np.uint64(1)
    before = _mix(np.cumsum(before * _powers(BASE, most), axis=1))
    repeated = np.zeros((len(lefts), most), bool)
    for distance in range(int(nearest.min()), most):
        rows = np.flatnonzero((nearest <= distance) & (distance <= farthest))
        group = np.cumsum(shared < length - distance)[rows].astype(np.uint64)
        _, place, count = np.unique(before[rows, distance] ^ _mix(group), return_inverse=True, return_counts=True)
        repeated[rows, distance] = count[place] > 1
    return repeated


def _document_key() -> Column:
    """128 bits that stand for a document: its id and text."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(" "), F.col("text"))))


def repeated_windows(texts: DataFrame, length: int = 400, gram: int = 48, crowded: int = 20_000, bucket_rows: int = 4000) -> DataFrame:
    """Rows (doc, first, last): the windows from ``first`` to ``last`` of a text also occur elsewhere.

    ``texts`` has a key ``doc`` and binary ``text``. The ends of repeated passages
    whose anchor has more than ``crowded`` contexts are counted by hash.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = RollingHash((1 << STRETCH_BITS) + length)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                found = [pieces_of(text, length, gram, hashes) for text in part.text]
                columns = np.concatenate(found).T
                yield pd.DataFrame({"doc": np.repeat(part.doc.to_numpy(), [len(f) for f in found])} | dict(zip(("anchor_hash", "content", "first", "last", "anchor"), columns)))

    places = "first int, last int, anchor int"
    long_enough = texts.filter(F.octet_length("text") >= length)
    pieces = stored(long_enough.mapInPandas(cut, f"doc binary, anchor_hash bigint, content bigint, {places}"), "pieces")
    anchors = stored(pieces.groupBy("anchor_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "shared_anchors")
    shared = stored(pieces.join(anchors, "anchor_hash", "left_semi"), "shared_pieces")
    contents = stored(shared.groupBy("anchor_hash", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "first", "last", "anchor")).alias("one")), "piece_contents")
    whole = shared.join(contents.filter("n > 1"), ["anchor_hash", "content"], "left_semi").select("doc", "first", "last")

    contexts = contents.groupBy("anchor_hash").agg(F.count(F.lit(1)).alias("contexts"), F.min("n").alias("fewest")).filter("contexts > 1 and fewest = 1")
    open_pieces = stored(contents.join(contexts, "anchor_hash").select("anchor_hash", "one.*", (F.col("n") > 1).alias("known"), "contexts"), "open_pieces")
    buckets = max(1, open_pieces.count() // bucket_rows)

    def with_texts(condition: Column) -> DataFrame:
        wanted = open_pieces.filter(condition).groupBy("doc").agg(*[F.collect_list(c).alias(c) for c in ("anchor_hash", "first", "last", "anchor", "known")])
        return long_enough.join(stored(wanted, "wanted_pieces"), "doc")

    def sorted_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = sorted(
                (kind % buckets, text[anchor:last + length], text[first:anchor], doc, first, last, anchor, known)
                for doc, text, *lists in batch.itertuples(index=False, name=None) for kind, first, last, anchor, known in zip(*lists))
            run = pd.DataFrame(rows, columns=["bucket", "suffix", "before", "doc", "first", "last", "anchor", "known"])
            prefix = [shared_prefix(a[1], b[1]) if a[0] == b[0] else 0 for a, b in zip(rows, rows[1:])]
            run["shared"] = ([0] + prefix)[:len(rows)]
            run["rest"] = [suffix[n:] for suffix, n in zip(run.suffix, run.shared)]
            yield run.drop(columns="suffix").assign(run=uuid.uuid4().int >> 65, place=range(len(run)))

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["run", "place"], ignore_index=True)
        runs = [zip(part.shared, part.rest, part.index) for _, part in group.groupby("run")]
        order = [(shared, tag) for shared, _, tag in merge_runs(runs)]
        rows = group.iloc[[tag for _, tag in order]]
        nearest, farthest = (rows.anchor - rows["last"]).to_numpy(), (rows.anchor - rows["first"]).to_numpy()
        repeated = equal_windows(np.array([shared for shared, _ in order]), list(rows.before), nearest, farthest, length)
        repeated[rows.known.to_numpy()] = False
        edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, start), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        anchor = rows.anchor.to_numpy()[row]
        return pd.DataFrame({"doc": rows.doc.to_numpy()[row], "first": anchor - end + 1, "last": anchor - start})

    runs = with_texts(F.col("contexts") <= crowded).mapInPandas(
        sorted_runs, f"bucket bigint, before binary, doc binary, {places}, known boolean, shared int, rest binary, run bigint, place int")
    ends = runs.groupBy("bucket").applyInPandas(merge, "doc binary, first int, last int")

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = RollingHash(2 * length)
        for batch in batches:
            for doc, text, *lists in batch.itertuples(index=False, name=None):
                for kind, first, last, anchor, _ in zip(*lists):
                    starts = np.arange(last - first + 1)
                    found = hashes.load(np.frombuffer(text[first:last + length], np.uint8).astype(np.uint64))(starts, starts + length)
                    yield pd.DataFrame({"doc": doc, "first": starts + first, "anchor_hash": kind, "window": found.view(np.int64)})

    single = stored(with_texts(F.col("contexts") > crowded).mapInPandas(windows, "doc binary, first int, anchor_hash bigint, window bigint"), "crowded_windows")
    several = single.groupBy("anchor_hash", "window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    counted = single.join(several, ["anchor_hash", "window"], "left_semi").select("doc", "first", F.col("first").alias("last"))
    return whole.union(ends).union(counted)


def without_repeats(docs: DataFrame, length: int = 400, **options: int) -> DataFrame:
    """Per document: doc_id, n_bytes, spans (start and end of each removed run of bytes), kept (the other bytes, joined).

    Reads ``doc_id`` and ``text`` as UTF-8, null as empty. Every byte of a
    ``length``-byte string that also starts at another place goes, in the same
    document or another, the first occurrence included; repeated rows are two
    places. Strings never cross documents and are judged on the input. Characters
    may be cut, so ``kept`` is binary. ``options`` are those of ``repeated_windows``.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = docs.select("doc_id", _document_key().alias("doc"), F.col("text").cast("binary").alias("text"))
    found = repeated_windows(texts.select("doc", "text"), length, **options)
    removed = stored(found.groupBy("doc").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last")), "repeated_windows")

    @F.pandas_udf("spans array<array<int>>, kept binary")
    def remove(text: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        spans, kept = [], []
        for data, starts, ends in zip(text, first, last):
            joined: list[list[int]] = []
            for start, end in sorted(zip(starts, ends)) if starts is not None else ():
                if joined and start <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], int(end) + length)
                else:
                    joined.append([int(start), int(end) + length])
            cuts = [0, *(edge for span in joined for edge in span), len(data)]
            spans.append(joined)
            kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
        return pd.DataFrame({"spans": spans, "kept": kept})

    return texts.join(removed, "doc", "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), remove("text", "first", "last").alias("done")).select("doc_id", "n_bytes", "done.*")


def document_repeats(spark, folder: str) -> DataFrame:
    """What stays of every document without the passages of 400 bytes or more that occur elsewhere."""
    done = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return done.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
