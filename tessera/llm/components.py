"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import materialize


def components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(``node``, ``root``) for every node that has an edge; the root is the smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node it knows, then links that node's rivals to
    it. The number of rounds grows with the logarithm of the number of nodes,
    and a node with very many edges is only ever aggregated or joined.
    """
    pairs = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")) \
        .filter("u != v").distinct()
    pairs, seen = materialize(pairs, "edges"), None
    while True:
        both = pairs.select("u", "v").unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Written first, so that the join reads both sides as they are and Spark can split a hot node.
        least = materialize(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least")
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smallest = materialize(large.groupBy("u").agg(F.min("v").alias("m")), "smallest")
        small = large.join(smallest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = materialize(small.unionByName(smallest.withColumnRenamed("m", "v")).distinct(), "edges")
        state = tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == seen:
            break
        seen = state
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")) \
        .unionByName(pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
