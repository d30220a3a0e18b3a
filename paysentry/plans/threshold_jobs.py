"""Amount thresholds of any span of days, read from one small stored summary for each day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry import config
from paysentry.session import run_dir
from paysentry.sources import tables
from paysentry.sources.tables import path_exists

#: Values a sketch keeps on each of its levels: ranks are right within about 0.2% of the rows.
SKETCH_SIZE = 2048


def store_summaries(payments: DataFrame, path: str, arrivals: DataFrame | None = None) -> None:
    """Write one summary for each booking day: the number of amounts and a sketch of them.

    With ``arrivals``, the payments that came in since the last run, only the days on which these
    were booked are summarised again, from all their ``payments``; other days stay unwritten.
    """
    day = F.to_date("booked_at")
    rows = payments.where(F.col("booked_at").isNotNull() & F.col("amount_eur").isNotNull()).select(day.alias("booking_date"), "amount_eur")
    if arrivals is not None and path_exists(payments.sparkSession, path):
        # At most one for every calendar day.
        days = [r[0] for r in arrivals.where("booked_at is not null").select(day).distinct().collect()]
        if not days:
            return
        rows = rows.where(F.col("booking_date").isin(days))
    summaries = rows.groupBy("booking_date").agg(
        F.count("*").alias("amount_rows"), F.kll_sketch_agg_double("amount_eur", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("booking_date").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("amount_rows BIGINT, sketch BINARY, booking_date DATE").parquet(path)


def _estimates(summaries: DataFrame, *keys: str) -> DataFrame:
    merged = summaries.groupBy(*keys).agg(F.sum("amount_rows").alias("amount_rows"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return merged.select(
        *keys, "amount_rows", quantile(0.5).alias("median_estimate"), quantile(config.HIGH_AMOUNT_QUANTILE).alias("threshold_estimate")
    )


def span_thresholds(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """amount_rows, median_estimate and threshold_estimate over the booking days ``first`` to ``last``."""
    return _estimates(summaries.where(F.col("booking_date").between(first, last)))


def rolling_thresholds(summaries: DataFrame, span_days: int = 30) -> DataFrame:
    """The same for every day with payments, over the ``span_days`` that end with it."""
    ends = F.explode(F.sequence("booking_date", F.date_add("booking_date", span_days - 1))).alias("end")
    spread = summaries.select(ends, "amount_rows", "sketch")
    days = summaries.select(F.col("booking_date").alias("end"))
    return _estimates(spread.join(days, "end", "left_semi"), "end").withColumnRenamed("end", "booking_date")


def rolling_amount_thresholds(spark: SparkSession, data_dir: str, span_days: int = 30, out_dir: str | None = None) -> DataFrame:
    """Summarise every booking day and read the thresholds of all spans from the summaries."""
    path = f"{out_dir or run_dir(spark, 'amount_summaries')}/amount_summaries"
    store_summaries(tables.payments(spark, data_dir), path)
    return rolling_thresholds(read_summaries(spark, path), span_days)
