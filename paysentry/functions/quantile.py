"""Exact and approximate quantiles that stay distributed at any size.

Spark's exact ``percentile`` merges one value->count map per group in a single
task, so its memory grows with the number of distinct values. ``exact_quantiles``
finds the ranks by distributed selection instead: each pass sorts the values of the
open intervals into equal-width bins with a map-side-combined ``groupBy`` and narrows
every interval to the bins that hold its ranks. All ranks share the same passes, and
only bin counts reach the driver.

Positions follow linear interpolation at p = q (n - 1) over the sorted values.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame, column: str, qs: Sequence[float], bins: int = 2048
) -> tuple[int, list[float | None]]:
    """Return (n, [quantile for q in qs]) over the non-null values of ``column``.

    Values must be finite. Each pass reads ``column`` again, so hand over a stored
    table when the column is costly to compute.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    n, lo, hi = values.agg(F.count("v"), F.min("v"), F.max("v")).first()
    if n == 0:
        return 0, [None for _ in qs]
    positions = [q * (n - 1) for q in qs]
    pairs = [(math.floor(p), min(math.floor(p) + 1, n - 1)) for p in positions]
    found = _select_ranks(values, lo, hi, {rank for pair in pairs for rank in pair}, bins)
    return n, [found[a] + (p - a) * (found[b] - found[a]) for p, (a, b) in zip(positions, pairs, strict=True)]


def _select_ranks(values: DataFrame, lo: float, hi: float, ranks: Iterable[int], bins: int) -> dict[int, float]:
    """The values of column ``v`` at zero-based ``ranks``, given its smallest and largest value."""
    if not math.isfinite(hi - lo):
        raise ValueError("quantiles need finite values")
    v = F.col("v")
    found: dict[int, float] = {}
    # Disjoint intervals (smallest value, largest value, number of values below) and the ranks inside.
    intervals = {(lo, hi, 0): sorted(ranks)}
    while intervals:
        for lo, hi, below in [i for i in intervals if i[0] == i[1]]:
            found |= dict.fromkeys(intervals.pop((lo, hi, below)), lo)
        if not intervals:
            break
        places = [
            F.when(v.between(lo, hi), i * bins + F.least(F.lit(bins - 1), F.floor((v - lo) / (hi - lo) * bins)))
            for i, (lo, hi, _) in enumerate(intervals)
        ]
        counts = (
            values.groupBy(F.coalesce(*places).alias("bin"))
            .agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .where("bin is not null")
            .orderBy("bin")
            .collect()
        )
        narrower: dict[tuple[float, float, int], list[int]] = {}
        for i, ((_, _, below), wanted) in enumerate(intervals.items()):
            for row in counts:
                if row["bin"] // bins != i:
                    continue
                if inside := [rank for rank in wanted if below <= rank < below + row["n"]]:
                    narrower[row["lo"], row["hi"], below] = inside
                below += row["n"]
        intervals = narrower
    return found


def approx_quantile(df: DataFrame, column: str, q: float, rank_error: float = 0.001):
    """(n, value) where value is one of the column's values with rank within rank_error * n.

    ``percentile_approx`` with accuracy A guarantees a rank error of at most n / A;
    A is set ten times tighter than asked.
    """
    accuracy = int(math.ceil(10 / rank_error))
    row = (
        df.select(F.col(column).cast("double").alias("v"))
        .agg(F.count("v").alias("n"), F.percentile_approx("v", float(q), accuracy).alias("e"))
        .first()
    )
    return row["n"], row["e"]


def grouped_exact_quantile(df: DataFrame, group: str, column: str, q: float, scale: int = 100) -> DataFrame:
    """Exact interpolated q-quantile of ``column`` per ``group``, for values held to 1/``scale``.

    Values are counted per (group, value) with map-side combine, so the shuffle
    carries distinct values only; a running count per group, ordered by value,
    locates the two order statistics around q (n - 1). No task buffers a whole
    group in memory: the window sort spills. Returns (group, n, quantile).
    """
    units = F.round(F.col(column) * scale).cast("long")
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(group, units.alias("_u"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(group).orderBy("_u")
    ranked = counts.withColumns(
        {
            "_hi": F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_n": F.sum("_c").over(Window.partitionBy(group)),
        }
    ).withColumn("_lo", F.col("_hi") - F.col("_c"))
    pos = F.lit(q) * (F.col("_n") - 1)
    k0 = F.floor(pos)
    k1 = F.least(k0 + 1, F.col("_n") - 1)
    # Value at rank k sits in the bucket whose cumulative range [_lo, _hi) holds k.
    picked = ranked.groupBy(group).agg(
        F.first("_n").alias("n"),
        F.min(F.when((F.col("_lo") <= k0) & (k0 < F.col("_hi")), F.col("_u"))).alias("_v0"),
        F.min(F.when((F.col("_lo") <= k1) & (k1 < F.col("_hi")), F.col("_u"))).alias("_v1"),
        F.first(pos).alias("_pos"),
    )
    v0, v1 = F.col("_v0") / F.lit(float(scale)), F.col("_v1") / F.lit(float(scale))
    frac = F.col("_pos") - F.floor(F.col("_pos"))
    return picked.select(group, "n", (v0 + frac * (v1 - v0)).alias("quantile"))
