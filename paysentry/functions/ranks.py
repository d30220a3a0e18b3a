"""Running totals in value order, spread over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_totals(
    df: DataFrame, keys: Sequence[str], value: str, amounts: Sequence[str], slices_per_unit: float
) -> DataFrame:
    """Add ``<a>_upto`` and ``<a>_total`` for every column ``a`` of ``amounts``.

    ``<a>_upto`` sums ``a`` over the rows of the same ``keys`` whose ``value`` is not
    larger, ``<a>_total`` over all of them. Each combination of ``keys`` and ``value`` must
    occur once, and values must not be NULL. Values are cut into slices of equal width:
    one task orders the sums of a group's slices, others the rows inside a slice. Choose
    ``slices_per_unit`` so that the value range gives some thousands of slices.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(value) * slices_per_unit))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        sliced.groupBy(*keys, "_slice")
        .agg(*[F.sum(a).alias(a) for a in amounts])
        .select(
            *keys,
            "_slice",
            *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"_{a}_before") for a in amounts],
            *[F.sum(a).over(group).alias(f"{a}_total") for a in amounts],
        )
    )
    inside = Window.partitionBy(*keys, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    upto = {f"{a}_upto": F.col(f"_{a}_before") + F.sum(a).over(inside) for a in amounts}
    return sliced.join(slices, [*keys, "_slice"]).withColumns(upto).drop("_slice", *[f"_{a}_before" for a in amounts])
