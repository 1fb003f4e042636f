"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratoflow.session import materialize, run_folder


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node that has a link; the component is its smallest node.

    Alternates two steps until nothing changes: first each node's larger
    neighbours, then its smaller ones, are linked to the smallest node around.
    Hot nodes only meet in minima, which Spark combines before the shuffle, and
    in joins that it can split.  Each round is written to the shared folder, so
    lost executors cost no more than a round.
    """
    folder = run_folder(links.sparkSession, "components")
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges, before, step = materialize(edges, f"{folder}/0"), None, 0
    while True:
        digest = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if digest == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before, step = digest, step + 1
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = materialize(small.union(low).distinct(), f"{folder}/{step}")
