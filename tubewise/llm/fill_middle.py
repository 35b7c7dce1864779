"""Fill-in-the-middle training texts, cut at line ends.

A text is cut in three at the ends of two of its lines; its parts are then put in
an order that shows a model both sides of a gap before what fills it. Where lines
end is kept as a compressed set in the style of Roaring bitmaps: every 65,536 code
points have a container of their own, which is a sorted array, a bitmap or a list
of runs, whichever is smallest. The number of line ends up to each container finds
the one that holds the k-th, and a local select finds its place, so a text of any
length is read once and never split into lines.

Only the two cut offsets leave Python; Spark's own string functions move the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubewise.llm.worker_memory import release_memory

#: Values per container, and the bytes of a bitmap over them.
SPAN = 1 << 16
BITMAP_BYTES = SPAN // 8
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class ArrayContainer:
    """Few values, as a sorted list."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.values[k])


class BitmapContainer:
    """Many scattered values, one bit each, with the number of values up to each 64-bit word."""

    def __init__(self, values: np.ndarray):
        bits = np.zeros(SPAN, bool)
        bits[values] = True
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.upto = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.upto, k, "right"))
        bits = int(self.words[word])
        for _ in range(k - (int(self.upto[word - 1]) if word else 0)):
            bits &= bits - 1
        return word * 64 + (bits & -bits).bit_length() - 1


class RunContainer:
    """Stretches of neighbouring values, with the number of values up to the end of each."""

    def __init__(self, values: np.ndarray):
        first = np.flatnonzero(np.diff(values, prepend=-2) != 1)
        self.starts = values[first].astype(np.uint16)
        self.upto = np.append(first[1:], len(values))

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.upto, k, "right"))
        return int(self.starts[run]) + k - (int(self.upto[run - 1]) if run else 0)


def container(values: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for ascending ``values`` below 65,536."""
    runs = 4 * (np.count_nonzero(np.diff(values) != 1) + 1)
    if runs < min(2 * len(values), BITMAP_BYTES):
        return RunContainer(values)
    return ArrayContainer(values) if 2 * len(values) <= BITMAP_BYTES else BitmapContainer(values)


@dataclass
class BoundarySet:
    """The ends of a text's units: containers by position, and how many ends come up to and with each."""

    keys: list[int]
    containers: list[ArrayContainer | BitmapContainer | RunContainer]
    upto: np.ndarray

    def __len__(self) -> int:
        return int(self.upto[-1]) if len(self.upto) else 0

    def offset(self, units: int) -> int:
        """Code points in the first ``units`` units."""
        if not units:
            return 0
        at = int(np.searchsorted(self.upto, units - 1, "right"))
        before = int(self.upto[at - 1]) if at else 0
        return self.keys[at] * SPAN + self.containers[at].select(units - 1 - before) + 1


def line_ends(text: str) -> BoundarySet:
    """Where the lines of ``text`` end; a line keeps its line feed, and the last one may lack it."""
    keys, found, counts = [], [], []
    for key, at in enumerate(range(0, len(text), SPAN)):
        part = text[at:at + SPAN]
        values = np.flatnonzero(np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4") == 10)
        if at + SPAN >= len(text) and part[-1] != "\n":
            values = np.append(values, len(part) - 1)
        if len(values):
            keys.append(key)
            found.append(container(values))
            counts.append(len(values))
    return BoundarySet(keys, found, np.cumsum(counts, dtype=np.int64))


def cut_offsets(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Number of lines, and the offsets of the two cuts that two random numbers choose."""
    for texts, one, other in batches:
        rows = []
        for text, a, b in zip(texts, one, other):
            ends = line_ends(text)
            n = len(ends)
            first, last = sorted((a % (n + 1), b % (n + 1)))
            rows.append((n, ends.offset(first), ends.offset(last)))
        yield pd.DataFrame(rows, columns=["n", "first", "last"], dtype="int64")
        release_memory()


def _between(text: Column, before: str, after: str) -> Column:
    return F.substring_index(F.substring_index(text, after, 1), before, -1)


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    middle = F.substring_index(output, MIDDLE, -1)
    psm = F.concat(_between(output, PREFIX, SUFFIX), middle, _between(output, SUFFIX, MIDDLE))
    spm = F.concat(_between(output, PREFIX, MIDDLE), middle, _between(output, SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def with_gaps(docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Per document: doc_id, n (lines), form, prefix_chars, middle_chars, output.

    Reads ``doc_id`` and ``text``. ``percent`` of the documents are rearranged, and
    of these ``suffix_first`` percent start with the suffix (form spm), the others
    with the prefix (psm). Other texts stay as they are (plain, without lengths), as
    do empty ones, null included, and any that contain one of the markers, so that
    ``restored`` always finds the text again. All choices depend on ``seed`` and the
    id alone: reruns agree, rows that repeat an id are cut by the same numbers, and
    a row without an id is treated as one with an empty id.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text, first, last = F.col("text"), F.col("cut.first").cast("int"), F.col("cut.last").cast("int")
    cuts = F.pandas_udf(cut_offsets, "n bigint, first bigint, last bigint")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when(marked | (draw[2] % 100 >= percent), "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", form.alias("form"), cuts("text", draw[0], draw[1]).alias("cut"))
    prefix, middle = F.substr(text, F.lit(1), first), F.substr(text, first + 1, last - first)
    suffix = F.substr(text, last + 1)
    output = F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)).when(
        F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).otherwise(text)
    cut = F.col("form") != "plain"
    return rows.select(
        "doc_id", F.col("cut.n").alias("n"), "form", F.when(cut, F.col("cut.first")).alias("prefix_chars"),
        F.when(cut, F.col("cut.last") - F.col("cut.first")).alias("middle_chars"), output.alias("output"))


def document_gaps(spark, folder: str) -> DataFrame:
    """How every document is rearranged for filling in the middle, with digests of the output and of the text restored from it."""
    return with_gaps(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
