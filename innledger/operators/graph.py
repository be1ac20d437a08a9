"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.storage import stored


def connected_components(edges: DataFrame, name: str, max_rounds: int = 60) -> DataFrame:
    """Rows ``node, component`` for every node of the edges ``a, b``; a component is its smallest node.

    Alternates two steps that each replace a node's links by links to its
    smallest neighbour, until nothing changes; the number of steps grows with
    the logarithm of the graph's size.  Only minima are aggregated, never
    lists of neighbours, so a hub with very many links needs no more memory
    than any other node.  Self-links and links with a null end count for nothing.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), name)
    state = _digest(links)
    for _ in range(max_rounds):
        if not state[0]:
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # stored, so that the join has an exchange on both sides and a hub's links can be dealt to many tasks
        low = stored(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("_a"), F.least("a", "low").alias("low")), name)
        larger = both.where("b > a").join(low, F.col("a") == F.col("_a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.distinct(), name)
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(low.withColumnRenamed("a", "_a"), F.col("a") == F.col("_a"))
                   .where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = stored(smaller.unionByName(low.withColumnRenamed("low", "b")).distinct(), name)
        state, last = _digest(links), state
        if state == last:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
