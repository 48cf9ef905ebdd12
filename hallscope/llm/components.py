"""Connected components of an edge table, by repeated star contraction.

Each pass points every node at the smallest node it can see, first over all
its neighbours and then over the smaller ones, until only stars remain.  A
pass is a grouped minimum and a join; nothing is gathered per component, and
the edges are checkpointed in the shared folder between passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _edges(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct edges as (a, b) with a above b."""
    return df.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def _toward_smallest(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return _edges(both.where("v > u").join(least, "u").select("v", "m"), "v", "m")


def _among_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select("b", "m")
    return _edges(moved.union(least.select("a", "m")), "b", "m")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for each node of a link but the roots themselves.

    ``links`` may repeat, point either way or name a node twice; rows with a
    null are ignored.  The root is the smallest node of the component.
    """
    edges = _edges(links.dropna(subset=[a, b]), a, b).checkpoint()
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return edges.toDF("node", "root")
        state = now
        edges = _among_smaller(_toward_smallest(edges)).checkpoint()
