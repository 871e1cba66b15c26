"""Connected components of link tables that do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, as ``(id, component_id)``.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and self-links
    do not matter, and nulls are left out. Alternates two kinds of star steps:
    each id hands its larger neighbours to its smallest neighbour, then its
    smaller ones. The links stay linear in number, a hub's neighbours are only
    aggregated and joined, and the number of rounds grows with the logarithm of
    the longest chain. Ends when every id points straight at its smallest one.
    """
    edges = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        edges = materialize(_small_stars(_large_stars(edges)), "components")
        roots = edges.select(F.col("b").alias("a")).distinct()
        open_ends = edges.join(roots, "a", "left_semi").select("a")
        twice = edges.groupBy("a").count().where("count > 1").select("a")
        if open_ends.unionByName(twice).isEmpty():
            break
    itself = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(itself)


def _large_stars(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_stars(edges: DataFrame) -> DataFrame:
    edges = edges.distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
