"""Connected groups of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to over any path.

    ``links`` has two long columns. Nodes without a link to another node are left
    out, as are links with a missing end. Each round first ties the larger
    neighbours of a node to its smallest one, then the smaller ones, until every
    node hangs on its group's smallest; the rounds grow with the logarithm of the
    longest path. A node with very many links costs one sum in each task and a
    join that Spark splits.
    """
    a, b = (F.col(c) for c in links.columns)
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node > component")
    pairs, seen = saved(pairs.distinct(), "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component")), F.sum(F.hash("node", "component").cast("long"))).first()
        if state == seen or not state[0]:
            return pairs
        seen = state
        both = pairs.union(pairs.select("component", "node")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        smallest = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(smallest, "node").where("other > least").select("other", "least")
        pairs = saved(smaller.union(smallest).toDF("node", "component").distinct(), "links")
