"""How far the model's inputs have moved since the first month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry import config
from paysentry.functions.ranks import with_running_totals
from paysentry.session import materialize


def input_drift(rows: DataFrame) -> DataFrame:
    """Per calendar month of ``booked_at`` and model input, the distance to the earliest month.

    ``distance`` is the Kolmogorov-Smirnov statistic: the largest difference between the
    shares of non-NULL values up to any number. It is NULL when either month has no
    value. Rows without a booking time are left out.

    Rows are first counted by month, input and value, so later steps handle distinct
    values only. The monthly totals, five rows a month, are broadcast.
    """
    inputs = F.array(
        *[F.struct(F.lit(c).alias("input_name"), F.col(c).cast("double").alias("value")) for c in config.FEATURE_ORDER]
    )
    counts = materialize(
        rows.where(F.col("booked_at").isNotNull())
        .select(F.trunc(F.to_date("booked_at"), "month").alias("booking_month"), F.inline(inputs))
        .groupBy("booking_month", "input_name", "value")
        .agg(F.count(F.lit(1)).alias("n")),
        "input_counts",
    )
    key = ["booking_month", "input_name"]
    totals = counts.groupBy(*key).agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("value_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
    )
    first_month = counts.agg(F.min("booking_month")).first()[0]
    known = counts.where(F.col("value").isNotNull())
    none = F.lit(0).cast("long")
    own = known.select(*key, "value", F.col("n").alias("own"), none.alias("first"))
    first = (
        known.where(F.col("booking_month") == F.lit(first_month).cast("date"))
        .drop("booking_month")
        .join(F.broadcast(totals.select(*key)), "input_name")
        .select(*key, "value", none.alias("own"), F.col("n").alias("first"))
    )
    points = own.unionByName(first).groupBy(*key, "value").agg(F.sum("own").alias("own"), F.sum("first").alias("first"))
    shares = [
        F.try_divide(F.col(f"{c}_upto").cast("double"), F.col(f"{c}_total").cast("double")) for c in ("own", "first")
    ]
    distances = (
        with_running_totals(points, key, "value", ["own", "first"], slices_per_unit=256)
        .groupBy(*key)
        .agg(F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    )
    return totals.join(distances, key, "left").select(*key, "value_count", "null_count", "distance")
