"""Turn anomaly scores into probabilities that never fall as the score rises.

Isotonic regression by pooling neighbours: while a score's share of true anomalies is not above
that of the scores before it, both are pooled. Pools found within a part of the score range
stay pools of the whole range, so every part is pooled in a task of its own first. Only their
pools go on to the last task: at most about ``n ** (2/3)`` of ``n`` rows, since rising shares
of whole numbers need ever larger pools.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.session import materialize


def pool_neighbours(rows: list[int], hits: list[int]) -> list[int]:
    """Position of the first member of each position's pool; ``hits`` of ``rows`` are labelled 1."""
    pools: list[tuple[int, int, int]] = []  # first position, rows, hits
    for i, (n, k) in enumerate(zip(rows, hits, strict=True)):
        first = i
        while pools and pools[-1][2] * n >= k * pools[-1][1]:  # exact, whatever the counts
            first, m, j = pools.pop()
            n, k = n + m, k + j
        pools.append((first, n, k))
    ends = [p[0] for p in pools[1:]] + [len(rows)]
    return [first for (first, _, _), end in zip(pools, ends, strict=True) for _ in range(first, end)]


def _pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``pool``, the lowest score in the same pool of this task's rows, which come in score order."""
    if batches := list(batches):
        table = pa.Table.from_batches(batches).combine_chunks()
        pool = pool_neighbours(table.column("row_count").to_pylist(), table.column("labelled_rows").to_pylist())
        yield from table.append_column("pool", table.column("anomaly_score").take(pa.array(pool, pa.int64()))).to_batches(10_000)


def anomaly_probabilities(scored: DataFrame) -> DataFrame:
    """One row per different score: its rows, those labelled 1, and the fitted probability."""
    schema = "anomaly_score double, row_count long, labelled_rows long, pool double"
    counts = scored.groupBy((F.col("anomaly_score") + F.lit(0.0)).alias("anomaly_score")).agg(  # -0.0 is 0.0
        F.count("*").alias("row_count"), F.count_if(F.col("is_synthetic_anomaly") == 1).alias("labelled_rows")
    )
    parts = materialize(
        counts.repartitionByRange("anomaly_score").sortWithinPartitions("anomaly_score").mapInArrow(_pooled, schema), "score_pools"
    )
    sums = [F.sum(c).alias(c) for c in ("row_count", "labelled_rows")]
    pools = parts.groupBy(F.col("pool").alias("anomaly_score")).agg(*sums)
    final = pools.repartition(1).sortWithinPartitions("anomaly_score").mapInArrow(_pooled, schema)
    final = materialize(final.withColumnRenamed("pool", "final"), "score_pools")
    shares = final.groupBy("final").agg((F.sum("labelled_rows") / F.sum("row_count")).alias("probability"))
    found = final.select(F.col("anomaly_score").alias("pool"), "final").join(shares, "final")
    return parts.join(found, "pool").select("anomaly_score", "row_count", "labelled_rows", "probability")
