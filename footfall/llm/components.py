"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as (node, root).

    ``edges`` has two columns of one ordered type; direction, repeats, loops
    and rows with a null are ignored.  Nodes without an edge get no row.

    Alternates two steps until nothing moves: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Each round
    shuffles at most one row per edge and writes the shorter edge table to the
    checkpoint folder, so a lost executor never replays earlier rounds.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    current = (edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
               .distinct().checkpoint())
    mark = _mark(current)
    while mark[0]:
        current = _to_smaller(_to_larger(current)).checkpoint()
        seen, mark = mark, _mark(current)
        if seen == mark:
            break
    return current


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _to_larger(edges: DataFrame) -> DataFrame:
    both = edges.select("node", "root").union(edges.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("m")).select("node", F.least("node", "m").alias("m"))
    return (both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("m").alias("root"))
            .distinct())


def _to_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("m"))
    moved = edges.join(least, "node").where("root > m").select(F.col("root").alias("node"), F.col("m").alias("root"))
    return moved.union(least.select("node", "m")).distinct()
