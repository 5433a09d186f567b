"""Connected components of a link table, found with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.session import shared_dir


def _stored(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _lowest(links: DataFrame) -> DataFrame:
    """Each node ``u`` with the smallest of itself and its neighbours ``v``."""
    return links.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has only that one, which has none itself."""
    end = lambda node, up: F.struct(F.col(node).alias("node"), F.lit(up).alias("up"), F.lit(1 - up).alias("down"))
    ends = links.select(F.inline(F.array(end("u", 1), end("v", 0))))
    return ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("ties")).where("ties > 1").isEmpty()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node with a link to another; ``component`` is its smallest node.

    Alternates two steps until only stars are left: every node ties its larger
    neighbours to its smallest one, then ties itself and its smaller
    neighbours to the smallest. Both keep components whole and need few passes
    (a logarithmic number), each of a size no larger than the link table. A
    node with very many links is a skewed join key, which adaptive execution
    splits. Null ends and loops are ignored; an empty table gives an empty one.
    """
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    links = _stored(links)
    while not _are_stars(links):
        both = links.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        links = both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = _lowest(links)
        links = links.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(low.select("u", F.col("low").alias("v")))
        links = _stored(links.where("u <> v").distinct())
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
