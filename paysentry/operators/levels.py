"""Days on which a customer's level of spending changed for good.

A customer's daily totals become one array, at most one value for each calendar day, and
Arrow batches of many customers are cut into runs of steady level. The cut is the best one under
a fixed charge for every further run, found by dynamic programming over the days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 7  # days in a run
CHARGE = 8.0  # for every run after the first, in squared natural logarithms

_RUNS = "array<struct<first:int,level:double>>"


def steady_runs(values: np.ndarray, shortest: int = SHORTEST, charge: float = CHARGE) -> list[int]:
    """Starts of the runs with the least squared distance from their means plus ``charge`` for each further one."""
    n = len(values)
    if n < 2 * shortest:
        return [0]
    values = values - values.mean()  # keeps the sums of squares small, so that little is lost
    sums = np.concatenate([[0], np.cumsum(values)])
    squares = np.concatenate([[0], np.cumsum(values**2)])
    best = np.full(n + 1, np.inf)  # of the first days, up to each
    best[0] = -charge
    start = np.zeros(n + 1, int)
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        cost = best[starts] + spread + charge
        start[end] = cost.argmin()
        best[end] = cost[start[end]]
    runs = [int(start[n])]
    while runs[-1]:
        runs.append(int(start[runs[-1]]))
    return runs[::-1]


def spending_level_changes(current: DataFrame, shortest: int = SHORTEST, charge: float = CHARGE) -> DataFrame:
    """One row for each run after a customer's first: its first day, and the levels before and after.

    A run has at least ``shortest`` days with payments. Levels are geometric means of the daily
    totals. Rows without customer, booking time or positive amount take no part.
    """
    days = (
        current.where((F.col("customer_id") != "") & F.col("booked_at").isNotNull() & (F.col("amount_eur") > 0))
        .groupBy("customer_id", F.to_date("booked_at").alias("day"))
        .agg(F.log(F.sum(F.col("amount_eur").cast("decimal(28,8)")).cast("double")).alias("value"))
    )
    series = days.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("day", "value"))).alias("series"))

    @F.pandas_udf(_RUNS)
    def runs(column: pd.Series) -> pd.Series:
        found = []
        for values in column:
            values = np.asarray(values, float)
            starts = steady_runs(values, shortest, charge)
            ends = [*starts[1:], len(values)]
            found.append([{"first": a, "level": float(np.exp(values[a:b].mean()))} for a, b in zip(starts, ends, strict=True)])
        return pd.Series(found)

    long = series.where(F.size("series") >= 2 * shortest).withColumn("runs", runs(F.col("series.value")))
    changes = F.transform(
        F.sequence(F.lit(1), F.size("runs") - 1),
        lambda i: F.struct(
            F.get("series", F.get("runs", i)["first"])["day"].alias("change_date"),
            F.get("runs", i - 1)["level"].alias("level_before"),
            F.get("runs", i)["level"].alias("level_after"),
        ),
    )
    return long.where(F.size("runs") > 1).select("customer_id", F.explode(changes).alias("change")).select("customer_id", "change.*")
