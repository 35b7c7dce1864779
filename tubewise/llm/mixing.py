"""Mixing sources to target weights with Pareto order sampling.

Each source gets a target number of words: a share of the mix by its weight, at
most ``repeats`` times its own size, with the excess shared again among the
others. A target of 1.4 times the source means one certain copy of every
document and a sample that holds 0.4 of the words. The sample is drawn by Pareto
order: a document's rank is its random odds divided by its inclusion odds, and
the lowest ranks are taken until the words are reached. Random numbers are
hashes of the ids, so reruns agree.

Finding where a source's sample ends needs no sort of the source. Ranks are
counted in about sqrt(n) cells per source, and only the cell in which the sample
ends is put in order. What comes out is one row per source, which is then applied
to the documents where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubewise.session import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Per source: source, n_docs, source_size, target.

    ``sizes`` has source and size. Sources take ``weights`` in turn, by code
    point with null last. Targets add up to ``share`` times all words (``share``
    is at most ``repeats``). A source is full when its share by weight exceeds
    ``repeats`` times its size; in order of that limit per weight, the first
    source that is not full fixes the level for all that follow.
    """
    if not 0 <= share <= repeats:
        raise ValueError("the mix can't hold more than `repeats` times all words")
    every = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    turn = (F.row_number().over(every) - 1) % len(weights)
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    sources = sources.withColumn("room", repeats * F.col("source_size") / F.col("weight"))
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum(repeats * F.col("source_size")).over(by_room), F.lit(0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(by_room), F.lit(0.0))
    sources = sources.withColumn("level", left / open_weight)
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(whole)["level"]
    target = F.least(repeats * F.col("source_size").cast("double"), F.coalesce(level, F.col("room")) * F.col("weight"))
    return sources.select("source", "n_docs", "source_size", target.alias("target"))


def _rank(preference: Column, part: Column, seed: int) -> Column:
    """Pareto rank mapped to 0..1: q / (1 + q), where q = random odds / inclusion odds."""
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    inclusion = part / (1 - part) * preference
    return u / (u + (1 - u) * inclusion)


def sampling_plan(
    sizes: DataFrame, weights: tuple = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 17,
) -> DataFrame:
    """Per source: source, n_docs, source_size, target, copies, part, last_rank, last_id, last_part.

    ``sizes`` has doc_id, source, size and preference. Every document of a source
    is taken ``copies`` times; those ranked before (last_rank, last_id) once more;
    the document there in the ``last_part`` of its words that completes the target.
    """
    targets = source_targets(sizes, weights, share, repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(ratio + 1e-12)
    targets = stored(targets.select(
        "*", copies.cast("int").alias("copies"), F.greatest(ratio - copies, F.lit(0.0)).alias("part"),
        F.round(F.col("target") - copies * F.col("source_size")).cast("long").alias("sample_size"),
        F.ceil(F.sqrt("n_docs")).alias("cells")), "targets")
    ranked = _with_source(sizes, targets.filter("sample_size > 0 and part > 0"), "inner").withColumn(
        "rank", _rank(F.col("preference"), F.col("part"), seed)).withColumn("cell", F.floor(F.col("rank") * F.col("cells")))
    cells = ranked.groupBy("source", "cell", "sample_size").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("cell")
    last_cells = cells.withColumn("upto", F.sum("words").over(before)).filter(
        "upto >= sample_size and upto - words < sample_size").select(
        "source", "cell", (F.col("sample_size") - F.col("upto") + F.col("words")).alias("missing"))
    in_cell = ranked.alias("r").join(last_cells.alias("c"), F.expr("r.source <=> c.source and r.cell = c.cell")).groupBy(
        "r.source", "missing", "rank", "doc_id").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source").orderBy("rank", F.col("doc_id").asc_nulls_first())
    last = in_cell.withColumn("upto", F.sum("words").over(order)).filter(
        "upto >= missing and upto - words < missing").select(
        F.col("source"), F.col("rank").alias("last_rank"), F.col("doc_id").alias("last_id"),
        ((F.col("missing") - F.col("upto") + F.col("words")) / F.col("words")).alias("last_part"))
    return stored(_with_source(targets, last, "left").drop("cells", "sample_size"), "sampling_plan")


def _with_source(rows: DataFrame, sources: DataFrame, how: str) -> DataFrame:
    """Join on source, where null equals null; the columns of ``sources`` are added to ``rows``."""
    right = sources.withColumnRenamed("source", "_source")
    return rows.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def mixed(sizes: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """``sizes`` with the plan's columns, ``copies`` (whole copies taken) and ``taken`` (words taken).

    The document that completes its source's target is cut there: its last copy
    is part of ``taken`` only, and a copy in ``copies`` if at least half is used.
    Rows that repeat an id in a source are treated alike.
    """
    rows = _with_source(sizes, plan, "left")
    rank = _rank(F.col("preference"), F.col("part"), seed)
    last = (rank == F.col("last_rank")) & F.col("doc_id").eqNullSafe(F.col("last_id"))
    earlier = (rank < F.col("last_rank")) | ((rank == F.col("last_rank")) & (F.col("doc_id").isNull() | (F.col("doc_id") < F.col("last_id"))))
    extra = F.when(F.col("part").isNull() | (F.col("part") <= 0) | F.col("last_rank").isNull(), 0.0).when(last, F.col("last_part")).when(earlier, 1.0).otherwise(0.0)
    return rows.withColumn("_extra", extra).select(
        *[c for c in rows.columns if c not in ("copies", "part", "last_rank", "last_id", "last_part", "n_docs")],
        (F.col("copies") + F.round("_extra")).cast("int").alias("copies"),
        (F.col("copies") * F.col("size") + F.round(F.col("_extra") * F.col("size"))).cast("long").alias("taken"))


def preference(size: Column) -> Column:
    """How much likelier than an empty text one of ``size`` words is taken: fragments are repeated less often than whole articles."""
    return F.log2(size + 2)


def document_sizes(docs: DataFrame, *more: Column) -> DataFrame:
    """doc_id, source, size in words, the columns ``more``, and the preference that goes with the size."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *more)
    return sized.withColumn("preference", preference(F.col("size")))


def mixed_documents(docs: DataFrame, weights: tuple = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``docs``, all columns, each as often as it is taken.

    Documents are taken whole, so a source may miss its target by half a document.
    """
    plan = sampling_plan(stored(document_sizes(docs), "sizes"), weights, share, repeats, seed)
    taken = mixed(document_sizes(docs, F.struct("*").alias("document")), plan, seed).filter("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def source_mix(spark, folder: str) -> DataFrame:
    """How many words of every document a mix takes that is half as large again as the corpus.

    Sources weigh 5, 2 and 1 in turn and are repeated at most twice.
    """
    sizes = stored(document_sizes(spark.read.parquet(f"{folder}/documents.parquet")), "sizes")
    return mixed(sizes, sampling_plan(sizes)).select("doc_id", "size", "source_size", "target", "taken")
