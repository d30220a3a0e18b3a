"""From the raw feed to the cases that investigators work through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry import config
from paysentry.operators.dedup import current_payments
from paysentry.plans.model_jobs import SCORING_COLUMNS, score_current
from paysentry.session import run_dir
from paysentry.sources import tables

# Scores this close to the cut-off are not flagged.
_TOLERANCE = 1e-9

_REASONS = (
    config.REASON_HIGH_AMOUNT,
    config.REASON_NIGHT,
    config.REASON_FOREIGN,
    config.REASON_CATEGORY,
    config.REASON_FALLBACK,
)


def with_cases(flagged: DataFrame, gap_days: int = 7) -> DataFrame:
    """Add ``case_id``: the smallest transaction_id of the payment's case.

    A customer's payments stay in one case while each follows the one before by at most
    ``gap_days``. Payments without customer or booking time are cases of their own.
    """
    alone = F.col("customer_id").isNull() | (F.col("customer_id") == "") | F.col("booked_at").isNull()
    # Payments that stand alone get a key of their own instead of sharing a task.
    keyed = flagged.withColumn("_who", F.struct("customer_id", F.when(alone, F.col("transaction_id")).alias("alone")))
    in_order = Window.partitionBy("_who").orderBy("booked_at", "transaction_id")
    gap = F.col("booked_at") > F.lag("booked_at").over(in_order) + F.expr(f"INTERVAL {int(gap_days)} DAYS")
    runs = keyed.withColumn("_new", F.coalesce(gap.cast("int"), F.lit(0)))
    runs = runs.withColumn("_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.withColumn("case_id", F.min("transaction_id").over(Window.partitionBy("_who", "_run"))).drop("_who", "_new", "_run")


def case_list(payments: DataFrame) -> DataFrame:
    """One row for each ``case_id``: who, when, how many payments, how much, the highest score and all reasons."""
    given = F.flatten(F.collect_set(F.split("explanation", config.REASON_SEPARATOR)))
    reasons = F.filter(F.array(*map(F.lit, _REASONS)), lambda reason: F.array_contains("_given", reason))
    cases = payments.groupBy("case_id").agg(
        F.first("customer_id").alias("customer_id"),
        F.min("booked_at").alias("first_booked_at"),
        F.max("booked_at").alias("last_booked_at"),
        F.count("*").alias("flagged_payments"),
        F.round(F.sum(F.col("amount_eur").cast("decimal(28,8)")), 2).cast("double").alias("total_amount_eur"),
        F.max("anomaly_score").alias("highest_score"),
        given.alias("_given"),
    )
    return cases.withColumn("reasons", reasons).drop("_given")


def investigation_cases(spark: SparkSession, data_dir: str, model_id: int = 1, out_dir: str | None = None) -> DataFrame:
    """Score the feed, group each customer's flagged payments into cases and list these.

    Writes the flagged payments with their case_id to ``case_payments`` under ``out_dir``.
    """
    path = f"{out_dir or run_dir(spark, 'investigation_cases')}/case_payments"
    flagged = score_current(spark, data_dir, model_id).where(F.col("anomaly_score") > _TOLERANCE)
    booked = current_payments(tables.payments(spark, data_dir), SCORING_COLUMNS).select("transaction_id", "booked_at")
    with_cases(flagged.join(booked, "transaction_id")).write.mode("overwrite").parquet(path)
    return case_list(spark.read.parquet(path))
