"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairlift.llm.text import cut

LINK = "high long, low long"


def _join_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over each batch of links: every node with the smallest one it is joined to."""
    for batch in batches:
        nodes, ends = np.unique(batch[["high", "low"]].to_numpy(), return_inverse=True)
        root = list(range(len(nodes)))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        for a, b in ends.reshape(-1, 2).tolist():
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        tops = np.array([find(x) for x in range(len(nodes))], np.int64)
        child = tops != np.arange(len(nodes))
        yield pd.DataFrame({"high": nodes[child], "low": nodes[tops[child]]})


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of `links` (two columns of longs): the smallest node it reaches.

    Tasks first join up the links they hold with union-find. Then every node hands
    its neighbours to the smallest of them, over larger and over smaller
    neighbours in turn, until each component is a star around its smallest node.
    Nothing is gathered on the driver but a count and a checksum.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low")
    links = cut(links.mapInPandas(_join_up, LINK).distinct())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("top")).withColumn("top", F.least("top", "high"))
        links = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("top").alias("low")).distinct()
        least = links.groupBy("high").agg(F.min("low").alias("top"))
        links = cut(links.join(least, "high").select(F.explode(F.array(
            F.struct("high", F.col("top").alias("low")), F.struct(F.col("low").alias("high"), F.col("top").alias("low")))).alias("x"))
            .select("x.*").where("high > low").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
