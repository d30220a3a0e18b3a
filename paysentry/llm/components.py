"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (longs ``a`` and ``b``).

    ``root`` is the smallest node that edges reach. Each round ties every node's
    neighbours to the smallest of them; rounds grow with the logarithm of a
    component's size. A hub with many edges costs its task one minimum, combined
    before the shuffle. Loops and repeated edges are allowed. Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    shared_dir(edges.sparkSession)
    a, b = F.col("a"), F.col("b")
    given = edges.filter(a.isNotNull() & b.isNotNull())
    given = given.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    loops = given.filter(a == b).select(a.alias("node"), b.alias("root"))
    links = given.filter(a != b)
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(smallest, "a").filter(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").filter(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        links = smaller.union(smallest).distinct().checkpoint()
    roots = links.select(b.alias("node"), b.alias("root"))
    return links.select(a.alias("node"), b.alias("root")).union(roots).union(loops).groupBy("node").agg(F.min("root").alias("root"))
