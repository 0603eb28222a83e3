"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Maps each linked node to the smallest node that it can reach.

    ``links`` has two columns of one orderable type, in either order; repeated links and links of a node to
    itself do no harm. Returns ``node`` and ``component``, with a row for every node that has a link to another
    one, and none for an empty table.

    Alternates two steps until nothing changes: each node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones. Links only ever move towards smaller nodes, their number doesn't grow,
    and minima are combined before each shuffle, so a node with very many links does no harm.
    """
    one, other = links.columns
    pairs = links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("to"))
    pairs = stored(pairs.where("node != to").distinct(), "links")
    seen = None
    while True:
        both = pairs.union(pairs.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        least = least.withColumn("least", F.least("node", "least"))
        larger = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        pairs = stored(smaller.union(least).distinct(), "links")
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == seen:
            return pairs.union(pairs.select("to", "to").distinct()).withColumnRenamed("to", "component")
        seen = state
