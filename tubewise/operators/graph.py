"""Connected components, and the groups of tubes that shared boats.

Components come from repeated star contraction: each round links every larger
neighbour of a node to the smallest node the node knows, then every node's
smaller neighbours to the smallest of them. Paths shorten by a constant factor
per round, so a chain of a thousand nodes takes about a dozen rounds, and there
is no limit on rounds. Each round is grouped minimums, combined map-side, and
joins whose skewed keys adaptive execution splits; no task holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewise.session import checkpoint_dir


def _checkpoint(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct edges, checkpointed, with a count and a hash that change when the edges do."""
    saved = edges.distinct().checkpoint()
    state = saved.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    return saved, tuple(state)


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges``: node, component (the smallest node it is linked to, itself included).

    ``edges`` has two columns of one type, in either direction and with repeats;
    an edge with a null end is ignored, and one from a node to itself makes a
    component of one node.
    """
    checkpoint_dir(edges.sparkSession)
    one, other = (F.col(c) for c in edges.columns)
    pairs = edges.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"), (one.isNotNull() & other.isNotNull()).alias("whole"))
    links, state = _checkpoint(pairs.filter("whole").drop("whole"))
    alone = links.filter("high = low").select(F.col("high").alias("node"), F.col("low").alias("component"))
    links = links.filter("high > low")
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("next")).union(links.select("low", "high"))
        least = both.groupBy("node").agg(F.min("next").alias("root"))
        links = both.join(least, "node").filter("next > node").select(
            F.col("next").alias("high"), F.least("node", "root").alias("low"))
        least = links.groupBy("high").agg(F.min("low").alias("root"))
        links = links.join(least, "high").select(
            F.explode(F.array(F.struct("high", F.col("root").alias("low")), F.struct(F.col("low").alias("high"), F.col("root").alias("low")))).alias("link")
        ).select("link.*").filter("high > low")
        links, new = _checkpoint(links)
        if new == state:
            break
        state = new
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return stars.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def boat_tube_components(edges: DataFrame) -> DataFrame:
    """Per node: kind ('tube' or 'boat'), name, component (smallest tube id in it), size (tubes in it).

    ``edges`` holds (boat_id, id) pairs: a reading placed that boat on that
    tube. Repeats are allowed. A leading digit keeps boats and tubes of one name
    apart and puts every tube before every boat.
    """
    named = edges.select(F.concat(F.lit("1"), "boat_id"), F.concat(F.lit("0"), "id"))
    found = connected_components(named).select(
        F.when(F.col("node").startswith("0"), "tube").otherwise("boat").alias("kind"),
        F.expr("substring(node, 2)").alias("name"),
        F.expr("substring(component, 2)").alias("component"),
    )
    sizes = found.filter("kind = 'tube'").groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").select("kind", "name", "component", "size")
