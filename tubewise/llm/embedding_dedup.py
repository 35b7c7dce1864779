"""Near-duplicate embeddings by product quantisation with exact reranking.

Every vector is filed under its nearest coarse centroid, together with a code for
the residual: the nearest codeword in each of several subspaces. A query looks
into the lists that its near-duplicates can lie in, estimates distances from one
table of partial distances per subspace, and computes the exact cosine where the
estimate leaves a link possible. The estimate is off by at most the stored
vector's own quantisation error, so this filter loses nothing; only the choice of
lists is a matter of probability.

Centroids and codewords are fitted on a bounded sample. Long lists are cut into
blocks that separate tasks compare, equal vectors are compared once, and a task
returns link counts and a spanning star per group of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewise.operators.graph import connected_components
from tubewise.session import stored


@dataclass
class Quantiser:
    """Coarse ``centres`` (lists x dimensions) and residual ``codewords`` (subspaces x words x dimensions of each)."""

    centres: np.ndarray
    codewords: np.ndarray

    def residuals(self, vectors: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """Differences to the centres of ``lists``, padded and cut into subspaces."""
        parts, _, width = self.codewords.shape
        rest = np.zeros((len(vectors), parts * width))
        rest[:, :vectors.shape[1]] = vectors - self.centres[lists]
        return rest.reshape(len(vectors), parts, width)


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of each vector to each centre."""
    return np.maximum((vectors ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * vectors @ centres.T, 0)


def _k_means(vectors: np.ndarray, k: int, rounds: int, rng: np.random.Generator) -> np.ndarray:
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        nearest = _distances(vectors, centres).argmin(1)
        count = np.bincount(nearest, minlength=k)
        total = np.stack([np.bincount(nearest, column, k) for column in vectors.T], axis=1)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def fit_quantiser(sample: np.ndarray, lists: int, width: int = 8, words: int = 32, rounds: int = 8, seed: int = 3) -> Quantiser:
    """Fit on the rows of ``sample``; subspaces have ``width`` dimensions."""
    rng = np.random.default_rng(seed)
    centres = _k_means(sample, min(lists, len(sample)), rounds, rng)
    parts = -(-sample.shape[1] // width)
    model = Quantiser(centres, np.zeros((parts, 1, width)))
    rest = model.residuals(sample, _distances(sample, centres).argmin(1))
    model.codewords = np.stack([_k_means(rest[:, p], min(words, len(sample)), rounds, rng) for p in range(parts)])
    return model


def border_widths(centres: np.ndarray, sample: np.ndarray, reach: float, spreads: float) -> np.ndarray:
    """For each pair of centres, how far apart a vector's squared distances to them may be for it to have neighbours across the border.

    Neighbours are at most ``reach`` apart. How much of that points from one centre
    to the other is judged by how far the vectors of ``sample`` lie from their own
    centres in that direction, as ``spreads`` standard deviations; it is never more
    than ``reach``, where no neighbour can be missed.
    """
    rest = sample - centres[_distances(sample, centres).argmin(1)]
    spread = rest.T @ rest / max((rest ** 2).sum(), 1e-300)
    along = centres @ spread @ centres.T
    along = np.maximum(np.diag(along)[:, None] + np.diag(along) - 2 * along, 0)
    return 2 * reach * np.minimum(np.sqrt(_distances(centres, centres)), spreads * np.sqrt(along)) + 1e-9


def probed_lists(distances: np.ndarray, widths: np.ndarray) -> list[np.ndarray]:
    """For each row of squared ``distances`` to all centres, the lists that ``widths`` of borders put within reach."""
    home = distances.argmin(1)
    nearest = distances[np.arange(len(home)), home][:, None]
    return [np.flatnonzero(row).astype(np.int32) for row in distances - nearest <= widths[home]]


def compare(group: pd.DataFrame, model: Quantiser, least_cosine: float) -> pd.DataFrame:
    """Links between the probes and the stored vectors of one block: rows (id, root, links).

    ``links`` is the number of vectors linked to a probe, itself included; stored
    vectors have none. Ids with the same root are joined by links.
    """
    homes, probes = group[group.home], group[~group.home]
    empty = pd.DataFrame({"id": np.empty(0, np.int64), "root": np.empty(0, np.int64), "links": np.empty(0, np.int64)})
    if homes.empty or probes.empty:
        return empty
    stored_vectors, queries = (np.stack([np.frombuffer(v) for v in side.unit]) for side in (homes, probes))
    codes = np.stack([np.frombuffer(c, np.uint8) for c in homes.code])
    bound = (np.sqrt(2 - 2 * least_cosine) + homes.error.to_numpy() + 1e-9) ** 2
    weight, home_ids, probe_ids = homes.weight.to_numpy(), homes.id.to_numpy(), probes.id.to_numpy()
    found, last = [], np.iinfo(np.int64).max
    for at in range(0, len(queries), 256):
        ids, part = probe_ids[at:at + 256], queries[at:at + 256]
        rest = model.residuals(part, np.full(len(part), group.list.iloc[0]))
        estimate = np.zeros((len(part), len(homes)))
        for p, words in enumerate(model.codewords):
            estimate += _distances(rest[:, p], words)[:, codes[:, p]]
        row, column = np.nonzero(estimate <= bound)
        linked = np.einsum("ij,ij->i", part[row], stored_vectors[column]) >= least_cosine
        row, column = row[linked], column[linked]
        if not len(row):
            continue
        links = np.bincount(row, weight[column], len(part)).astype(np.int64)
        left, right = ids.copy(), home_ids.copy()
        while True:
            before = left.copy(), right.copy()
            np.minimum.at(right, column, left[row])
            np.minimum.at(left, row, right[column])
            if (before[0] == left).all() and (before[1] == right).all():
                break
        moved = right != home_ids
        found += [pd.DataFrame({"id": ids, "root": left, "links": links})[links > 0],
                  pd.DataFrame({"id": home_ids[moved], "root": right[moved], "links": 0})]
    return pd.concat(found).groupby(["id", "root"], as_index=False).links.sum() if found else empty


def near_duplicate_vectors(
    vectors: DataFrame, least_cosine: float = 0.95, most_lists: int = 1024, sample_rows: int = 16_384, block: int = 4096, spreads: float = 3.0,
) -> DataFrame:
    """Per row: vec_id, n_links, component_id, kept.

    Reads ``vec_id`` and ``embedding``. Vectors with a cosine of at least
    ``least_cosine`` are linked; ``component_id`` is the smallest id that links
    lead to. A vector that is null or zero, has null or non-finite components or
    no id links with nothing; vectors of different lengths can't be compared, so each
    length is searched apart. There are about sqrt(n) lists for each, ``most_lists``
    at most, fitted on ``sample_rows`` vectors. A
    query searches every list whose border is within reach of a near-duplicate, by
    ``spreads`` standard deviations in the border's direction (see ``border_widths``).
    """
    @F.pandas_udf("binary")
    def unit(column: pd.Series) -> pd.Series:
        found = []
        for value in column:
            vector = np.asarray(value if value is not None else [], float)
            scale = np.abs(vector).max(initial=0)
            usable = 0 < scale < np.inf
            vector = vector / scale if usable else vector
            found.append((vector / np.linalg.norm(vector)).tobytes() if usable else None)
        return pd.Series(found, dtype=object)

    units = stored(vectors.select("vec_id", F.when(F.col("vec_id").isNotNull(), unit("embedding")).alias("unit")).withColumn("key", F.sha1("unit")), "unit_vectors")
    distinct = stored(units.filter("unit is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("unit").alias("unit")), "distinct_vectors")
    lengths = distinct.groupBy(F.octet_length("unit").alias("n_bytes")).agg(F.count(F.lit(1)).alias("vectors"), F.first("id").alias("id"))
    lengths = stored(lengths, "vector_lengths")
    alone = distinct.join(lengths.filter("vectors = 1").select("id"), "id", "left_semi")
    groups = alone.select("key", (F.col("weight") - 1).alias("n_links"), F.col("id").alias("component_id"))
    for n_bytes, total in lengths.filter("vectors > 1").select("n_bytes", "vectors").collect():
        groups = groups.union(_linked(distinct.filter(F.octet_length("unit") == n_bytes), total, least_cosine, most_lists, sample_rows, block, spreads))
    return units.join(groups, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _linked(distinct: DataFrame, total: int, least_cosine: float, most_lists: int, sample_rows: int, block: int, spreads: float) -> DataFrame:
    """Per vector of ``distinct``, which holds ``total`` of one length: key, n_links, component_id."""
    place = F.pmod(F.xxhash64("key"), F.lit(1_000_000))
    sample = distinct.filter(place <= 1_000_000 * sample_rows // total).select("unit", "key").orderBy("key").limit(sample_rows).toPandas()
    if sample.empty:
        sample = distinct.limit(1).toPandas()
    sample = np.stack([np.frombuffer(u) for u in sample.unit])
    model = fit_quantiser(sample, min(most_lists, int(np.ceil(np.sqrt(total)))))
    widths = border_widths(model.centres, sample, np.sqrt(2 - 2 * least_cosine), spreads)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at:at + 1024]
                vectors = np.stack([np.frombuffer(u) for u in part.unit])
                distances = _distances(vectors, model.centres)
                home = distances.argmin(1)
                rest = model.residuals(vectors, home)
                codes = np.stack([_distances(rest[:, p], words).argmin(1) for p, words in enumerate(model.codewords)], axis=1)
                error = np.sqrt(((rest - model.codewords[np.arange(codes.shape[1]), codes]) ** 2).sum((1, 2)))
                yield part.assign(code=[c.tobytes() for c in codes.astype(np.uint8)], error=error, lists=[[h] for h in home], probes=probed_lists(distances, widths))

    filed = stored(distinct.select("id", "weight", "unit").mapInPandas(
        file, "id bigint, weight bigint, unit binary, code binary, error double, lists array<int>, probes array<int>"), "filed_vectors")
    homes = filed.select("id", "weight", "unit", "code", "error", F.explode("lists").alias("list"), F.lit(True).alias("home"))
    probes = filed.select("id", "weight", "unit", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("double").alias("error"), F.explode("probes").alias("list"), F.lit(False).alias("home"))
    both = homes.unionByName(probes)
    blocks = stored(both.groupBy("list").agg(*[F.ceil(F.count_if(F.col("home") == side) / block).cast("int").alias(name) for side, name in ((True, "home_blocks"), (False, "probe_blocks"))]), "list_blocks")
    own = F.pmod(F.xxhash64("id"), F.when(F.col("home"), F.col("home_blocks")).otherwise(F.col("probe_blocks"))).cast("int")
    others = F.when(F.col("home"), F.col("probe_blocks")).otherwise(F.col("home_blocks"))
    dealt = both.join(blocks, "list").filter("home_blocks > 0 and probe_blocks > 0").select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), others - 1)).alias("other"))
    dealt = dealt.withColumns({"home_block": F.when(F.col("home"), F.col("own")).otherwise(F.col("other")), "probe_block": F.when(F.col("home"), F.col("other")).otherwise(F.col("own"))})
    found = stored(dealt.select("list", "home_block", "probe_block", "id", "weight", "unit", "code", "error", "home").groupBy(
        "list", "home_block", "probe_block").applyInPandas(lambda group: compare(group, model, least_cosine), "id bigint, root bigint, links bigint"), "vector_links")
    links = found.groupBy("id").agg((F.sum("links") - 1).alias("n_links"))
    components = connected_components(found.filter("id != root").select("id", "root"))
    return distinct.select("key", "id").join(links, "id").join(components, F.col("id") == F.col("node"), "left").select(
        "key", "n_links", F.coalesce("component", "id").alias("component_id"))


def embedding_groups(spark, folder: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and the group they form."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
