"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.llm.text import written


def hooked(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    With `larger_only` the neighbours above the node are moved, otherwise the
    node itself and those below it. Either keeps all components as they are.
    The smallest neighbour comes from an aggregation and returns by a join, so
    a node with very many links is spread over several tasks.
    """
    both = links if not larger_only else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # `a` is the node looked at, `b` a neighbour; stored links have a > b.
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    joined = both.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select("b", "root").union(least.select("a", "root")).toDF("a", "b")
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): every linked node with the smallest node it can reach.

    `links` has two columns of numbers; their order, repeats and links of a node
    to itself do not matter. Each round first hooks larger neighbours, then
    smaller ones, onto the smallest node nearby, until nothing changes: each
    component is then a star. Rounds grow with the logarithm of a component's
    size. Each is written to the shared folder, which also cuts the lineage.
    """
    a, b = links.columns
    stars = written(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                    .where("a <> b").distinct(), "links")
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        stars = written(hooked(hooked(stars, larger_only=True), larger_only=False), "links")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
