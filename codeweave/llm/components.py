"""Distributed union-find: connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """``(member, root)`` for every linked vertex but the smallest of its component.

    ``links`` has the columns ``a`` and ``b`` of one orderable type.  Links to itself,
    repeated links and links with a null end are ignored.  Each round first hangs the larger
    neighbours of every vertex on its smallest neighbour, then the smaller ones, until
    every component is a star around its smallest vertex.  Minima are combined before
    the shuffle, so a vertex with very many links is no hot spot; the link table is the
    only state and is saved after each round.
    """
    edges = scratch.save(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), f"{name}-0")
    done = 0
    while not edges.join(edges.select(F.col("v").alias("u")).distinct(), "u", "left_semi").isEmpty() or _forked(edges):
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        # Larger neighbours (v of an edge whose smaller end is u) move to the least neighbour of u.
        least = both.groupBy(F.col("v").alias("u")).agg(F.min("u").alias("least"))
        large = (edges.join(least, "u")
                 .select("v", F.least("u", "least").alias("u")).distinct())
        floor = large.groupBy("v").agg(F.min("u").alias("least"))
        small = (large.join(floor, "v").where(F.col("u") != F.col("least"))
                 .select(F.col("u").alias("v"), F.col("least").alias("u"))
                 .unionByName(floor.select("v", F.col("least").alias("u"))).distinct())
        done += 1
        edges = scratch.save(small, f"{name}-{done}")
        scratch.drop(f"{name}-{done - 1}")
    return edges.select(F.col("v").alias("member"), F.col("u").alias("root"))


def _forked(edges: DataFrame) -> bool:
    """Whether some vertex still hangs on several smaller ones."""
    return not edges.groupBy("v").count().where("count > 1").isEmpty()
