"""Token counts by byte-pair merging, without producing tokens.

A word starts as a linked list of characters. A heap holds the adjacent pairs
that form a piece of the vocabulary; the pair of lowest rank is merged until
none is left. The count is the number of initial symbols minus the number of
merges. A character outside the vocabulary stands for its UTF-8 bytes and never
merges. Words repeat, so each Python worker keeps the counts of those it has seen.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewise.llm.piece_model import BPE, NORMAL, SPACE, UNUSED, USER_DEFINED, PieceModel, read_model, splits_at_spaces

WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


def piece_ranks(model: PieceModel) -> dict[str, int]:
    """Rank of every piece that a merge can form or a character can be; pieces of equal score share a rank."""
    if model.kind != BPE or not model.byte_fallback or model.charsmap or model.trim_spaces or not model.escape_spaces:
        raise ValueError("needs a byte-pair model with byte fallback that leaves texts as they are")
    if any(kind in (USER_DEFINED, UNUSED) for _, _, kind in model.pieces) or not splits_at_spaces(model):
        raise ValueError("needs a model without user-defined, unused or word-crossing pieces")
    level = {score: i for i, score in enumerate(sorted({score for _, score, _ in model.pieces}, reverse=True))}
    return {text: level[score] for text, score, kind in model.pieces if kind == NORMAL}


def count_pieces(word: str, ranks: dict[str, int]) -> int:
    """Number of tokens of ``word``. Of pairs with equal rank the leftmost merges first."""
    parts = list(word)
    count = sum(1 if part in ranks else len(part.encode("utf-8", "surrogatepass")) for part in parts)
    before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
    pairs = [(ranks[pair], i, len(pair)) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in ranks]
    heapify(pairs)
    while pairs:
        _, left, size = heappop(pairs)
        right = after[left]
        if not parts[left] or right >= len(parts) or len(parts[left]) + len(parts[right]) != size:
            continue
        parts[left] += parts[right]
        parts[right] = ""
        count -= 1
        after[left] = after[right]
        if after[left] < len(parts):
            before[after[left]] = left
        for i in (before[left], left):
            if i >= 0 and after[i] < len(parts) and (pair := parts[i] + parts[after[i]]) in ranks:
                heappush(pairs, (ranks[pair], i, len(pair)))
    return count


class WordCounts(dict):
    """Token count by word, filled on demand and emptied when it holds ``most`` words."""

    def __init__(self, ranks: dict[str, int], most: int = 1_000_000):
        self.ranks, self.most = ranks, most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        count = count_pieces(word, self.ranks)
        if len(word) <= 64:
            self[word] = count
        return count


@cache
def _worker_counts(model_file: str, size: int, checksum: int) -> list[WordCounts]:
    """The counts that this Python process keeps for one model, from one task to the next."""
    return []


def count_tokens(text: str | None, counts: WordCounts, dummy_prefix: bool = True) -> int:
    """Number of tokens of ``text``; null and empty texts have none."""
    if not text:
        return 0
    text = text.replace(" ", SPACE)
    return sum(map(counts.__getitem__, WORD.findall(SPACE + text if dummy_prefix else text)))


def with_token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, over_limit.

    Reads ``doc_id`` and whole ``text``, null counting as empty. ``model_file``
    is a SentencePiece byte-pair model on the driver's disk.
    """
    model = read_model(model_file)
    ranks, prefix = piece_ranks(model), model.dummy_prefix
    name = (model_file, len(ranks), crc32(repr(model.pieces).encode()))

    @F.pandas_udf("bigint")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kept = _worker_counts(*name)
        if not kept:
            kept.append(WordCounts(ranks))
        counts = kept[0]
        for texts in batches:
            yield pd.Series([count_tokens(t, counts, prefix) for t in texts], dtype="int64")

    return docs.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), tokens("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 4,096 tokens."""
    return with_token_counts(
        spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
