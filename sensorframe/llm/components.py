"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.common import cut_lineage


def _star(links: DataFrame) -> DataFrame:
    """Point every node and its neighbours at the smallest of them.

    ``links`` holds each link once, as (node, low) with low < node.  First every
    node's larger neighbours move to its smallest neighbour, then its smaller
    ones do; both steps keep the components as they are.
    """
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("root"))
    large = (
        both.filter("low > node").join(least, "node")
        .select(F.col("low").alias("node"), F.col("root").alias("low"))
        .distinct()
    )
    least = large.groupBy("node").agg(F.min("low").alias("root"))
    return (
        large.join(least, "node")
        .select(F.explode(F.array(
            F.struct("node", F.col("root").alias("low")),
            F.struct(F.col("low").alias("node"), F.col("root").alias("low")),
        )).alias("link"))
        .select("link.*").filter("node > low")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, a table of (node, low).

    ``component`` is the smallest node reachable.  Links must have low < node.
    The links contract to stars in a number of passes that grows with the
    logarithm of the longest chain; every pass is written to the checkpoint
    folder.  Only one summary row a pass reaches the driver.
    """
    summary = (
        F.count("*").alias("n"),
        F.sum(F.xxhash64("node", "low").cast("decimal(38,0)")).alias("content"),
    )
    links = cut_lineage(links.select("node", "low").distinct())
    state = links.agg(*summary).first()
    while state["n"]:
        contracted = cut_lineage(_star(links))
        now = contracted.agg(*summary).first()
        links = contracted
        if now == state:
            break
        state = now
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select("node", F.col("low").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
