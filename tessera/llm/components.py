"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b) other than the smallest of its component: ``node`` and that smallest, ``root``.

    Every pass ties each node's larger neighbours, then its smaller ones, to the smallest node it knows. Links only
    move, so a component of any size and shape ends as a star around its smallest node, after a number of passes
    that grows with the logarithm of its diameter. Each pass is an aggregation and a join on one column. Links with
    a null end are left out.
    """
    links = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(_smallest_neighbour(both), "a").filter("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        larger = saved(larger, "links")
        least = _smallest_neighbour(larger)
        smaller = (larger.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        links = saved(smaller, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
