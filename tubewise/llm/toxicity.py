"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its words and of the first letters of its longer words,
hashed into ``2**bits`` slots. Besides a weight per slot, the model learns a
short vector per slot; the products of two vectors score terms that appear
together, such as an insult with the group it is aimed at, which no sum of single
weights can tell from either alone. Terms that carry no signal, neither alone nor
in a pair, are held at exactly zero, so long clean texts don't add up to a high
score.

The model is fitted on at most ``most_rows`` labelled documents, chosen by a hash
of their ids; scoring covers every whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubewise.llm.worker_memory import release_memory

WORD = re.compile(r"[^\W\d_]+")


class TermSlots(dict):
    """The slots of a word and of its beginning, filled on demand and emptied when it holds ``most`` words."""

    def __init__(self, bits: int, stem: int = 4, most: int = 100_000):
        self.mask, self.stem, self.most = (1 << bits) - 1, stem, most

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) >= self.most:
            self.clear()
        whole = crc32(word.encode("utf-8", "surrogatepass")) & self.mask
        start = crc32(("^" + word[:self.stem]).encode("utf-8", "surrogatepass")) & self.mask
        self[word] = slots = (whole, start if len(word) > self.stem else whole)
        return slots


def term_slots(text: str | None, slots: TermSlots) -> np.ndarray:
    """The distinct slots of a text's terms, ascending; none for null or a text without letters."""
    words = set(WORD.findall((text or "").lower()))
    return np.array(sorted({s for word in words for s in slots[word]}), np.int32)


@dataclass
class FactorizationMachine:
    """Score = sigmoid(bias + sum of weights + sum over pairs of slots of their vectors' products)."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, rows: list[np.ndarray], block: int = 512) -> np.ndarray:
        """Probability of the positive class for each set of slots, worked out for ``block`` sets at a time."""
        return np.concatenate([np.empty(0), *(self._scores(rows[at:at + block]) for at in range(0, len(rows), block))])

    def _scores(self, rows: list[np.ndarray]) -> np.ndarray:
        flat, row = np.concatenate(rows or [np.empty(0, np.int32)]), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        used = (self.weights[flat] != 0) | self.vectors[flat].any(axis=1)
        flat, row = flat[used], row[used]
        return 1 / (1 + np.exp(-np.clip(self._margin(flat, row, len(rows))[0], -30, 30)))

    def _margin(self, flat: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        taken = self.vectors[flat]
        sums = np.stack([np.bincount(row, column, n) for column in taken.T], axis=1)
        squares = np.bincount(row, (taken ** 2).sum(axis=1), n)
        return self.bias + np.bincount(row, self.weights[flat], n) + ((sums ** 2).sum(axis=1) - squares) / 2, sums


def telling_slots(rows: list[np.ndarray], labels: np.ndarray, size: int) -> np.ndarray:
    """Which slots depend on the label more than the luckiest of as many unrelated slots would.

    The test is the likelihood ratio of a slot's rate in both classes against one
    common rate; its bound grows with the logarithm of the number of slots.
    """
    count = [np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y == k] or [np.empty(0, np.int32)]), minlength=size) for k in (0, 1)]
    total = [max(1, int((labels == k).sum())) for k in (0, 1)]

    def fit_of(hits: np.ndarray, n: int, rate: np.ndarray) -> np.ndarray:
        rate = np.clip(rate, 1e-12, 1 - 1e-12)
        return hits * np.log(rate) + (n - hits) * np.log(1 - rate)

    common = (count[0] + count[1]) / sum(total)
    ratio = 2 * sum(fit_of(c, n, c / n) - fit_of(c, n, common) for c, n in zip(count, total))
    return ratio > 2 * np.log(max(2, np.count_nonzero(common)))


def paired_slots(rows: list[np.ndarray], labels: np.ndarray, scores: np.ndarray, size: int, least: int = 5, most: int = 4000, block: int = 256) -> np.ndarray:
    """Which slots belong to a pair that depends on the label beyond what ``scores`` expect of its documents.

    The terms of such a pair may each be as common in one class as in the other.
    The test is the likelihood ratio of the pair's positive documents against the
    sum of their scores; its bound grows with the logarithm of the number of pairs.
    A pair is needed only where documents are put in the wrong class, so terms in
    fewer than ``least`` of those aren't tested, and of more than ``most`` terms only
    the most frequent there.
    """
    wrong = [r for r, y, p in zip(rows, labels, scores) if (p >= 0.5) != (y == 1)]
    hits = np.bincount(np.concatenate(wrong or [np.empty(0, np.int32)]), minlength=size)
    tested = np.flatnonzero(hits >= least)
    tested = np.sort(tested[np.argsort(-hits[tested], kind="stable")[:most]])
    place = np.full(size, -1)
    place[tested] = np.arange(len(tested))
    places = [p[p >= 0] for p in (place[r] for r in rows)]
    terms = np.count_nonzero(np.bincount(np.concatenate(rows or [np.empty(0, np.int32)]), minlength=size))
    bound = 2 * np.log(max(2, terms * (terms - 1) / 2))
    found = np.zeros(size, bool)
    for first in range(0, len(tested), block):
        anchors = slice(first, first + block)
        seen = expected = np.zeros((len(tested[anchors]), len(tested)), np.float32)
        for at in range(0, len(rows), block):
            part = places[at:at + block]
            has = np.zeros((len(part), len(tested)), np.float32)
            has[np.repeat(np.arange(len(part)), [len(p) for p in part]), np.concatenate(part)] = 1
            seen = seen + (has[:, anchors] * labels[at:at + block, None].astype(np.float32)).T @ has
            expected = expected + (has[:, anchors] * scores[at:at + block, None].astype(np.float32)).T @ has
        expected = np.maximum(expected, 1e-6)
        ratio = 2 * (seen * np.log(np.maximum(seen, 1e-6) / expected) - seen + expected)
        ratio[np.arange(len(ratio)), first + np.arange(len(ratio))] = 0
        found[tested[anchors]] = (ratio > bound).any(axis=1)
    return found


def fit(rows: list[np.ndarray], labels: np.ndarray, bits: int, **options) -> FactorizationMachine:
    """Fit the terms that tell the label alone, then again with the terms of pairs that tell what those leave open."""
    telling = telling_slots(rows, labels, 1 << bits)
    model = fit_slots(rows, labels, telling, **options)
    paired = paired_slots(rows, labels, model.scores(rows), 1 << bits) & ~telling
    return fit_slots(rows, labels, telling | paired, **options) if paired.any() else model


def fit_slots(rows: list[np.ndarray], labels: np.ndarray, telling: np.ndarray, factors: int = 4, epochs: int = 30, rate: float = 0.2,
        l1: float = 1e-5, batch: int = 64, seed: int = 5) -> FactorizationMachine:
    """Fit by mini-batches with a step size per slot; slots that aren't ``telling`` stay at zero."""
    rng = np.random.default_rng(seed)
    size = len(telling)
    rows = [r[telling[r]] for r in rows]
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(size), rng.normal(0, 0.01, (size, factors)) * telling[:, None])
    power_w, power_v = np.full(size, 1e-6), np.full((size, factors), 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            picked = order[at:at + batch]
            flat = np.concatenate([rows[i] for i in picked])
            row = np.repeat(np.arange(len(picked)), [len(rows[i]) for i in picked])
            margin, sums = model._margin(flat, row, len(picked))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[picked]) / len(picked)
            model.bias -= rate * error.sum()
            slots, place = np.unique(flat, return_inverse=True)
            step = np.bincount(place, error[row], len(slots))
            power_w[slots] += step ** 2
            pace = rate / np.sqrt(power_w[slots])
            moved = model.weights[slots] - pace * step
            model.weights[slots] = np.sign(moved) * np.maximum(np.abs(moved) - pace * l1, 0)
            pull = error[row][:, None] * (sums[row] - model.vectors[flat])
            step = np.stack([np.bincount(place, column, len(slots)) for column in pull.T], axis=1) + l1 * model.vectors[slots]
            power_v[slots] += step ** 2
            model.vectors[slots] -= rate / 4 * step / np.sqrt(power_v[slots])
    return model


def fit_documents(docs: DataFrame, labels: DataFrame, bits: int = 18, most_rows: int = 20_000) -> FactorizationMachine:
    """Fit on the documents of ``labels`` (doc_id, label 0 or 1), at most about ``most_rows`` of them.

    Rows with a null id, text or label are left out. Without labelled rows every score is 0.5.
    """
    labels = labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    known = labels.count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = labels.filter(place < int(1_000_000 * min(1, most_rows / max(known, 1))))

    @F.pandas_udf("binary")
    def terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots = TermSlots(bits)
        for texts in batches:
            yield pd.Series([term_slots(t, slots).tobytes() for t in texts])
            release_memory()

    sample = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("doc_id", terms("text").alias("terms"), "label")
    sample = sample.toPandas().sort_values("doc_id", kind="stable")
    model = fit([np.frombuffer(t, np.int32) for t in sample.terms], sample.label.to_numpy(float), bits)
    del sample
    release_memory()
    return model


def toxicity_score(text: Column, model: FactorizationMachine, spark) -> Column:
    """The model's score of each whole text, 0 to 1; null counts as empty."""
    bits = len(model.weights).bit_length() - 1
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots = TermSlots(bits)
        for texts in batches:
            parts = [texts.iloc[i:i + 512] for i in range(0, len(texts), 512)]
            yield pd.Series(np.concatenate([shared.value.scores([term_slots(t, slots) for t in part]) for part in parts] or [np.empty(0)]))
            release_memory()

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of ids that no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_model(spark, docs: DataFrame, folder: str) -> FactorizationMachine:
    """A model of the ``toxic`` labels in ``folder``, fitted without the held-out ids."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return fit_documents(docs, labels.filter(~held_out(F.col("doc_id"))))


def without_toxic(spark, docs: DataFrame, folder: str) -> DataFrame:
    """``docs``, all columns, without those that a model of the labels in ``folder`` scores at one half or more."""
    return docs.filter(toxicity_score(F.col("text"), document_model(spark, docs, folder), spark) < 0.5)


def document_toxicity(spark, folder: str) -> DataFrame:
    """Every document with its toxicity score and the class that follows at one half."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), document_model(spark, docs, folder), spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
