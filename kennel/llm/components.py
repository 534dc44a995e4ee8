"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.session import checkpoint_dir


def _hang_on_smallest(edges: DataFrame, kept: str) -> DataFrame:
    """Re-hangs the neighbours ``low`` of each ``high`` on the smallest of them all.

    The smallest neighbour comes from a partial aggregate and returns by a join, so a
    node with a third of all edges is spread over many tasks.
    """
    smallest = edges.groupBy("high").agg(F.min("low").alias("root")).select("high", F.least("high", "root").alias("root"))
    return edges.join(smallest, "high").where(kept).select(F.col("low").alias("high"), F.col("root").alias("low"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for each node with an edge; the component is its smallest node.

    Alternates the large-star and small-star steps, which end after a number of rounds
    that grows with the logarithm of the graph's size.  Null ends and self-loops are
    ignored; repeated edges do no harm; no edges give no rows.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        large = _hang_on_smallest(both, "low > high").where("high != low").distinct()
        small = _hang_on_smallest(large, "low != root")
        roots = large.groupBy("high").agg(F.min("low").alias("low"))
        edges = small.unionByName(roots).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
