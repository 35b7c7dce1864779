"""Removal of word sequences that an earlier document already has, found through fixed blocks.

Reference texts are indexed by their non-overlapping blocks of seven words. Any 13
words in a row hold one such block whole, wherever they start, so a text that
repeats them meets it with one of its own rolling windows of seven words. Every
rolling window of every text is looked up; where one hits a block of another text,
it is extended to all the sequences of 13 words around it, which count as repeated
if the same words start in an earlier document. Neighbouring ones join to maximal
repeats.

Texts are dealt over packs of a few megabytes. A pack asks for each of its windows
once, so a passage that a third of all documents share comes as one question per
pack, and answers name windows, never pairs of documents. Questions are sorted and
sent in slices of the hash space. Block hashes are shortened to what a slice needs:
a false hit only costs a comparison by the full hash of 13 words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewise.llm.repeated_spans import RollingHash
from tubewise.llm.worker_memory import release_memory
from tubewise.session import stored

SPACE = re.compile(rb"[\x20\x09-\x0D]")
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
STRETCH = 1 << 18
#: Stands for a missing id: after all others.
LAST = (1 << 63) - 1


def mixed_bits(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit ``values`` over the others."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def word_hashes(text: bytes, rolling: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``text`` start, and their hashes; read a stretch at a time, cut at white space."""
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(text):
        space = SPACE.search(text, at + STRETCH)
        end = space.start() if space else len(text)
        data = np.frombuffer(text, np.uint8)[at:end]
        edges = np.flatnonzero(np.diff(~IS_SPACE[data], prepend=False, append=False))
        within = rolling if len(data) < len(rolling.powers) else RollingHash(len(data))
        starts.append(edges[::2] + at)
        hashes.append(within.load(data)(edges[::2], edges[1::2]))
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


class Pack:
    """The word hashes of a few texts in a row, with each word's text and the texts' first words."""

    def __init__(self, texts: pd.DataFrame):
        starts, self.words = word_hashes(b"\n".join(texts.text), RollingHash(2 * STRETCH))
        ends = np.cumsum([len(text) + 1 for text in texts.text])
        upto = np.searchsorted(starts, ends)
        self.sizes = np.diff(upto, prepend=0)
        self.starts = upto - self.sizes
        self.row = np.repeat(np.arange(len(ends)), self.sizes)
        self.order = texts.place.to_numpy()

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where ``length`` words of one text start, and their hashes."""
        count = max(0, len(self.words) - length + 1)
        value = np.zeros(count, np.uint64)
        for i in range(length):
            value = value * MULTIPLIER + self.words[i:i + count]
        at = np.flatnonzero(self.row[:count] == self.row[length - 1:]) if count else np.empty(0, np.int64)
        return at, mixed_bits(value[at])


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct ``keys``, ascending."""
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=~keys[:1]) != 0]


class Firsts:
    """The distinct ``keys``, ascending, each with the smallest ``order`` that it has."""

    def __init__(self, keys: np.ndarray, order: np.ndarray):
        self.place = np.argsort(keys)
        keys = keys[self.place]
        new = np.diff(keys, prepend=~keys[:1]) != 0
        self.keys, self.group = keys[new], np.cumsum(new) - 1
        self.order = np.minimum.reduceat(order[self.place], np.flatnonzero(new)) if len(keys) else order

    def lower(self, keys: np.ndarray, order: np.ndarray) -> None:
        """Take note of a smaller ``order`` for some of the keys."""
        at = np.searchsorted(self.keys, keys)
        np.minimum.at(self.order, at, order)

    def of_each(self) -> np.ndarray:
        """The smallest order for each of the keys as they were given."""
        found = np.empty_like(self.order, shape=len(self.place))
        found[self.place] = self.order[self.group]
        return found


def slices(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Where ascending 64-bit ``keys`` share their highest ``bits`` bits: that part, and the range."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
    borders = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    for a, b in zip(borders, borders[1:]):
        if b > a:
            yield int(part[a]), slice(a, b)


def _joined(blobs: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), kind)


def _freeing(function: Callable) -> Callable:
    """``function`` of one or two groups, after which the worker gives its memory back."""
    def run(*groups: pd.DataFrame) -> pd.DataFrame:
        found = function(*groups)
        release_memory()
        return found
    return (lambda one: run(one)) if function.__code__.co_argcount == 1 else (lambda one, other: run(one, other))


def without_repeated_words(docs: DataFrame, length: int = 13, pack_bytes: int = 8 << 20, slice_bytes: int = 16 << 20) -> DataFrame:
    """Per document: doc_id, n_words, spans (first word and end of each removed run), kept (the other words, single-spaced UTF-8).

    Reads ``doc_id`` (a whole number) and ``text``; words are runs of characters
    other than ASCII white space, compared unchanged. A word goes when ``length``
    words around it also start in a document with a smaller id. Null texts have no
    words. Rows without an id come after all others and, like rows that repeat an
    id, never remove words from each other. Sequences are judged on the input, by
    64-bit hashes.
    """
    block = (length + 1) // 2
    texts = docs.select(
        F.coalesce("doc_id", F.lit(LAST)).cast("long").alias("place"), F.col("doc_id").isNotNull().alias("named"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packs, bits = total // pack_bytes + 1, min(32, max(1, (total // slice_bytes).bit_length()))
    texts = texts.withColumn("pack", F.pmod(F.xxhash64("place", F.when(~F.col("named"), F.col("text"))), F.lit(packs)))

    def ask(group: pd.DataFrame) -> pd.DataFrame:
        pack = Pack(group)
        at, keys = pack.windows(block)
        fixed = distinct(keys[(at - pack.starts[pack.row[at]]) % block == 0])
        short = [np.uint64(bits), np.uint64(32)]
        indexed = {part: (fixed[where] << short[0] >> short[1]).astype(np.uint32).tobytes() for part, where in slices(fixed, bits)}
        keys = distinct(keys)
        rows = [(part, (keys[where] << short[0] >> short[1]).astype(np.uint32).tobytes(), indexed.get(part, b"")) for part, where in slices(keys, bits)]
        return pd.DataFrame(rows, columns=["part", "asked", "fixed"]).assign(pack=group.pack.iloc[0])

    def hit(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.sort(_joined(group.asked, np.uint32))
        several = distinct(keys[1:][keys[1:] == keys[:-1]])  # a pack asks for a key once
        shared = np.intersect1d(several, distinct(_joined(group.fixed, np.uint32)), assume_unique=True)
        found = [np.intersect1d(np.frombuffer(mine, np.uint32), shared, assume_unique=True) for mine in group.asked]
        return pd.DataFrame({"pack": group["pack"], "part": group.part, "hits": [f.tobytes() for f in found]})[[len(f) > 0 for f in found]]

    def extend(group: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"part": [], "pack": [], "keys": [], "firsts": []})
        if group.empty or hits.empty:
            return empty
        pack = Pack(group)
        at, keys = pack.windows(block)
        known = np.sort(np.concatenate([np.frombuffer(h, np.uint32).astype(np.uint64) | np.uint64(part) << np.uint64(32) for part, h in zip(hits.part, hits.hits)]))
        short = (keys >> np.uint64(64 - bits) << np.uint64(32)) | (keys << np.uint64(bits) >> np.uint64(32))
        hit_at = np.zeros(len(pack.words) + 1, np.int64)
        hit_at[at + 1] = known[np.minimum(np.searchsorted(known, short), len(known) - 1)] == short
        upto = np.cumsum(hit_at)
        at, keys = pack.windows(length)
        around = upto[at + length - block + 1] > upto[at]
        found = Firsts(keys[around], pack.order[pack.row[at[around]]])
        rows = [(part, found.keys[where].tobytes(), found.order[where].tobytes()) for part, where in slices(found.keys, bits)]
        return pd.DataFrame(rows, columns=["part", "keys", "firsts"]).assign(pack=group["pack"].iloc[0]) if rows else empty

    def earlier(group: pd.DataFrame) -> pd.DataFrame:
        every, rows = Firsts(_joined(group["keys"], np.uint64), _joined(group.firsts, np.int64)), []
        for pack, mine, own in zip(group["pack"], group["keys"], group.firsts):
            mine, own = np.frombuffer(mine, np.uint64), np.frombuffer(own, np.int64)
            first = every.order[np.searchsorted(every.keys, mine)]
            rows.append((pack, mine[first < own].tobytes(), first[first < own].tobytes()))
        return pd.DataFrame([r for r in rows if r[1]], columns=["pack", "keys", "firsts"])

    def remove(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        pack = Pack(group)
        at, keys = pack.windows(length)
        order = pack.order[pack.row[at]]
        found = Firsts(keys, order)
        found.lower(_joined(answers["keys"], np.uint64), _joined(answers.firsts, np.int64))
        again = at[found.of_each() < order]
        edges = np.zeros(len(pack.words) + 1, np.int64)
        edges[again] += 1
        edges[again + length] -= 1
        gone = np.cumsum(edges)[:-1] > 0
        spans, kept = [], []
        for text, start, size in zip(group.text, pack.starts, pack.sizes):
            steps = np.flatnonzero(np.diff(gone[start:start + size].astype(np.int8), prepend=0, append=0))
            words, cuts = text.split(), [0, *steps.tolist(), size]
            spans.append(steps.reshape(-1, 2).tolist())
            kept.append(b" ".join(word for a, b in zip(cuts[::2], cuts[1::2]) for word in words[a:b]))
        return pd.DataFrame({"place": group.place, "named": group.named, "n_words": pack.sizes, "spans": spans, "kept": kept})

    by_pack = texts.groupBy("pack")
    asked = by_pack.applyInPandas(_freeing(ask), "part bigint, asked binary, fixed binary, pack bigint")
    hits = stored(asked.groupBy("part").applyInPandas(_freeing(hit), "pack bigint, part bigint, hits binary"), "block_hits")
    windows = by_pack.cogroup(hits.groupBy("pack")).applyInPandas(_freeing(extend), "part bigint, pack bigint, keys binary, firsts binary")
    answers = stored(windows.groupBy("part").applyInPandas(_freeing(earlier), "pack bigint, keys binary, firsts binary"), "earlier_windows")
    done = by_pack.cogroup(answers.groupBy("pack")).applyInPandas(_freeing(remove), "place bigint, named boolean, n_words bigint, spans array<array<int>>, kept binary")
    return done.select(F.when(F.col("named"), F.col("place")).alias("doc_id"), "n_words", "spans", "kept")


def document_repeated_words(spark, folder: str) -> DataFrame:
    """What stays of every document without the sequences of 13 words that a document with a smaller id has."""
    done = without_repeated_words(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return done.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
