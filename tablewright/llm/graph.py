"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of a component with its smallest node.

    ``links`` has two columns of one orderable type.  Returns ``node`` and ``root``
    for every node but the roots themselves.  Each round first links a node's larger
    neighbours, then its smaller ones, to the smallest node near it, until every
    component is a star; the number of rounds grows with the logarithm of the
    longest path.  A node's neighbours are never gathered: a minimum per node,
    partly summed before the shuffle, is joined to its links.
    """
    left, right = links.columns
    links = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
    links = links.where("node != root").distinct()
    before = None
    while True:
        both = links.union(links.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        links = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        lowest = links.groupBy("node").agg(F.min("root").alias("low"))
        nearer = links.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = written(lowest.select("node", F.col("low").alias("root")).union(nearer).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
