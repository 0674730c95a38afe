"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored


def _lowest(links: DataFrame) -> DataFrame:
    return links.join(links.groupBy("node").agg(F.min("other").alias("low")), "node")


def components(links: DataFrame) -> DataFrame:
    """Table (node, component) of every node in the first two columns of ``links``.

    The component is its smallest node. Each pass ties the larger neighbours
    of every node to its smallest neighbour, then the smaller ones, until all
    nodes point straight at their smallest. A pass handles as many links as
    before or fewer, and uses joins that Spark can split when one node has
    very many links. Nodes that only link to themselves are left out.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node > other").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        low = F.least("node", "low")
        larger = _lowest(both).where("other > node").select(F.col("other").alias("node"), low.alias("other")).distinct()
        smaller = _lowest(larger).select(
            F.explode(F.array(F.struct("node", F.col("low").alias("other")), F.struct(F.col("other").alias("node"), F.col("low").alias("other")))).alias("link")
        )
        links = stored(smaller.select("link.*").where("node > other").distinct(), "links")
    roots = links.select(F.col("other").alias("node")).distinct()
    return links.unionByName(roots.withColumn("other", F.col("node"))).withColumnRenamed("other", "component")
