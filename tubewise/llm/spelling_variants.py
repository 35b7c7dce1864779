"""Spelling variants: words one edit apart, and the common form of each.

Two words one edit apart share their first half, or else all that follows it. The
vocabulary is therefore sorted twice, as it is and with every word reversed, and a
word looks for its neighbours only among those that share its first half in the
one list or its last half in the other.

Both lists are cut into blocks of neighbouring words. A block is scanned once for
all words that look into it: each holds a band of its edit matrix, three cells
wide. A listed word reuses the rows of the prefix that it shares with the word
before, and when no band is within one edit any more, all words with that prefix
are passed over. No pairs are put out, only the number of a word's neighbours and
the most frequent of them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewise.llm.exact_dedup import LOWER, UPPER
from tubewise.session import stored

#: Sorts after every letter; follows a prefix to give the end of its range.
HIGH = "\U0010ffff"
FAR = 9


def shared_letters(a: str, b: str) -> int:
    """Length of the common prefix."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most
    return next(i for i in range(most) if a[i] != b[i])


def may_start(word: str, prefix: str) -> bool:
    """Whether some word that starts with ``prefix`` can be one edit from ``word``, or equal to it."""
    i = shared_letters(word, prefix)
    return i == len(prefix) or word.startswith(prefix[i + 1:], i + 1) or word.startswith(prefix[i:], i + 1) or word.startswith(prefix[i + 1:], i)


def one_edit_apart(listed: list[str], words: list[str], fixed: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs (place in ``words``, place in ``listed``) one edit apart that agree in the word's first ``fixed`` letters.

    ``listed`` is sorted and has no repeats. Row i of a word's edit matrix holds
    its distances to the first i letters of a listed word, for the word's own first
    i - 1, i and i + 1 letters.
    """
    padded = [w + "\0\0" for w in words]
    rows = [[(q, FAR, 0, 1) for q in range(len(words))]]
    before = ""
    for place, word in enumerate(listed):
        del rows[shared_letters(before, word) + 1:]
        before = word
        for i in range(len(rows) - 1, len(word)):
            if not rows[i]:
                break
            letter, row = word[i], []
            for q, short, even, long in rows[i]:
                own = padded[q]
                if i > len(own) - 2:
                    continue
                short = min(short + (own[i - 1] != letter), even + 1)
                even = min(even + (own[i] != letter), short + 1, long + 1)
                long = min(long + (own[i + 1] != letter), even + 1)
                if min(short, even, long) <= (i >= fixed[q]):
                    row.append((q, short, even, long))
            rows.append(row)
        if len(rows) == len(word) + 1:
            for q, short, even, long in rows[-1]:
                longer = len(padded[q]) - 2 - len(word)
                if -1 <= longer <= 1 and (short, even, long)[longer + 1] == 1:
                    yield q, place


def document_words(docs: DataFrame, least_letters: int = 7) -> DataFrame:
    """Rows (doc_id, word): the runs of at least ``least_letters`` Latin letters of every text, with A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{least_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def vocabulary(words: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """Distinct words of at least ``least_letters`` letters with their number ``n``, ``least_count`` at least."""
    return words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count)


def nearest_words(words: DataFrame, block_words: int = 20_000, most_blocks: int = 10_000) -> DataFrame:
    """Per word with neighbours: word, n_near (words one edit apart), near (struct of minus_n and word: the most frequent of them).

    ``words`` has distinct ``word`` and ``n``. Of equally frequent neighbours the
    first by code point counts. The borders of the blocks, at most ``most_blocks``,
    are known to every task; in a larger vocabulary blocks grow.
    """
    half = F.floor(F.length("word") / 2).cast("int")
    lists = words.select("word", "n", F.lit(0).alias("side"), F.col("word").alias("key"), half.alias("fixed")).union(
        words.select("word", "n", F.lit(1), F.reverse("word"), F.length("word") - half))
    blocks = max(1, min(most_blocks, 2 * words.count() // block_words))
    placed = stored(lists.repartitionByRange(blocks, "side", "key").withColumn("block", F.spark_partition_id()), "sorted_words")
    ends = placed.groupBy("side", "block").agg(F.min("key").alias("first"), F.max("key").alias("last")).select(
        "side", F.left("first", F.lit(64)), F.concat(F.left("last", F.lit(64)), F.lit(HIGH)), "block").collect()
    borders = {side: sorted(tuple(r)[1:] for r in ends if r.side == side) for side in (0, 1)}
    firsts, lasts = ({side: [b[i] for b in found] for side, found in borders.items()} for i in (0, 1))

    @F.pandas_udf("array<int>")
    def searched(side: pd.Series, key: pd.Series, fixed: pd.Series) -> pd.Series:
        found = []
        for s, word, letters in zip(side, key, fixed):
            start = word[:letters]
            near = borders[s][bisect_left(lasts[s], start):bisect_right(firsts[s], start + HIGH)]
            found.append([block for first, last, block in near if len(near) == 1 or may_start(word, first[:shared_letters(first, last)])])
        return pd.Series(found, dtype=object)

    def scan(listed: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        best: dict[str, tuple[int, int, str]] = {}
        for side, asked in asking.groupby("side"):
            there = listed[listed.side == side].sort_values("key", ignore_index=True)
            names, counts, words = there.word.tolist(), there.n.tolist(), asked.word.tolist()
            for q, place in one_edit_apart(there.key.tolist(), asked.key.tolist(), asked.fixed.tolist()):
                word, near, half = words[q], names[place], len(words[q]) // 2
                if side == 0 or word[:half] != near[:half]:  # a pair that shares the first half too was found in the other list
                    n_near, minus_n, name = best.get(word, (0, 0, ""))
                    best[word] = (n_near + 1, *min((minus_n, name), (-counts[place], near)))
        return pd.DataFrame([(word, *found) for word, found in best.items()], columns=["word", "n_near", "minus_n", "near"])

    asking = placed.select("word", "side", "key", "fixed", F.explode(searched("side", "key", "fixed")).alias("block"))
    found = placed.groupBy("block").cogroup(asking.groupBy("block")).applyInPandas(scan, "word string, n_near bigint, minus_n bigint, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", F.col("near").alias("word"))).alias("near"))


def spelling_variants(words: DataFrame, times: int = 10, **options: int) -> DataFrame:
    """Per word: word, form, root, n, n_near, form_n.

    ``words`` has distinct ``word`` and ``n``, its number of occurrences. Words
    are near if one inserted, deleted or replaced code point turns one into the
    other. ``form`` is the most frequent near word if it is at least ``times`` as
    frequent as the word, else null; ``root`` is where forms lead, the word itself
    without one. Rows with a null word are left out. ``options`` are those of
    ``nearest_words``.
    """
    words = stored(words.filter("word is not null").select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    common = -F.col("near.minus_n") >= times * F.col("n")
    formed = stored(words.join(nearest_words(words, **options), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("near.word")).alias("form"), F.when(common, -F.col("near.minus_n")).alias("form_n")), "word_forms")
    links = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:  # every step leads to a word `times` as frequent, and every round doubles the steps taken
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        if links.filter("moved").isEmpty():
            break
        links = links.drop("moved")
    return formed.join(links.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
