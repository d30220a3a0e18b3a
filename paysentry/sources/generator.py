"""Seeded, labelled synthetic transactions as a distributed table source.

Normal rows and injected anomalies are two ``spark.range`` scans; every random
draw is a hash of (seed, field, row id) mapped to (0, 1), so a row's values do
not depend on partitioning or on how many rows are generated. The two parts are
unioned and put in a seeded hash order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry import config
from paysentry.schema import RAW_COLUMNS

# Normal rows: log-normal amount parameters (mean and sigma of the log).
NORMAL_LOG_MEAN, NORMAL_LOG_SIGMA = 3.4, 0.7
# Normal rows: hour-of-day weights for hours 0 to 23 (they sum to 1.05 and are normalised).
NORMAL_HOUR_WEIGHTS = (
    0.01, 0.01, 0.005, 0.005, 0.005, 0.01, 0.03, 0.05, 0.06, 0.07, 0.07, 0.07,
    0.08, 0.08, 0.08, 0.07, 0.07, 0.06, 0.06, 0.05, 0.04, 0.03, 0.02, 0.015,
)
# Normal rows: merchant countries and their weights.
NORMAL_COUNTRIES = (("DE", 0.82), ("FR", 0.05), ("NL", 0.04), ("AT", 0.03), ("IT", 0.03), ("ES", 0.03))
# Normal rows: merchant categories and their weights.
NORMAL_CATEGORIES = (
    ("groceries", 0.25),
    ("restaurant", 0.20),
    ("transport", 0.18),
    ("online_retail", 0.17),
    ("utilities", 0.12),
    ("travel", 0.08),
)
# Injected anomalies: amount range, hours, countries (categories are config.UNUSUAL_CATEGORIES).
ANOMALY_AMOUNT_RANGE = (1200.0, 9000.0)
ANOMALY_HOURS = (0, 1, 2, 3, 4, 23)
ANOMALY_COUNTRIES = ("US", "SG", "AE", "BR", "JP")
# Number of distinct customers.
N_CUSTOMERS = 250


def uniform(seed: int, field: str, row_id: Column) -> Column:
    """A draw in (0, 1) from a hash of (seed, field, row id)."""
    k = F.pmod(F.xxhash64(F.lit(seed), F.lit(field), row_id), F.lit(1 << 53))
    return (k + F.lit(0.5)) / F.lit(float(1 << 53))


def weighted_choice(u: Column, choices) -> Column:
    """Pick a value by cumulative normalised weight; ``choices`` is a sequence of (value, weight)."""
    total = sum(w for _, w in choices)
    expr, cumulative = None, 0.0
    for value, weight in choices[:-1]:
        cumulative += weight / total
        expr = (F.when(u < cumulative, F.lit(value)) if expr is None else expr.when(u < cumulative, F.lit(value)))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)


def uniform_choice(u: Column, values) -> Column:
    idx = F.least(F.floor(u * len(values)).cast("int"), F.lit(len(values) - 1)) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def _customer(seed: int, row_id: Column, part: str) -> Column:
    k = F.least(F.floor(uniform(seed, f"{part}:customer", row_id) * N_CUSTOMERS), F.lit(N_CUSTOMERS - 1))
    return F.format_string("CUST_%04d", k.cast("int"))


def normal_transactions(spark: SparkSession, n: int, seed: int = config.SEED) -> DataFrame:
    i = F.col("id")
    u1, u2 = uniform(seed, "normal:amount1", i), uniform(seed, "normal:amount2", i)
    z = F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)
    hours = tuple((h, w) for h, w in enumerate(NORMAL_HOUR_WEIGHTS))
    return spark.range(n).select(
        F.format_string("TXN_%05d", i).alias("transaction_id"),
        _customer(seed, i, "normal").alias("customer_id"),
        F.bround(F.exp(F.lit(NORMAL_LOG_MEAN) + F.lit(NORMAL_LOG_SIGMA) * z), 2).alias("amount_eur"),
        weighted_choice(uniform(seed, "normal:hour", i), hours).cast("int").alias("transaction_hour"),
        weighted_choice(uniform(seed, "normal:country", i), NORMAL_COUNTRIES).alias("country"),
        weighted_choice(uniform(seed, "normal:category", i), NORMAL_CATEGORIES).alias("merchant_category"),
        F.lit(0).alias("is_synthetic_anomaly"),
    )


def anomaly_transactions(spark: SparkSession, n: int, seed: int = config.SEED) -> DataFrame:
    i = F.col("id")
    lo, hi = ANOMALY_AMOUNT_RANGE
    return spark.range(n).select(
        F.format_string("TXN_ANOM_%05d", i).alias("transaction_id"),
        _customer(seed, i, "anomaly").alias("customer_id"),
        F.bround(F.lit(lo) + F.lit(hi - lo) * uniform(seed, "anomaly:amount", i), 2).alias("amount_eur"),
        uniform_choice(uniform(seed, "anomaly:hour", i), ANOMALY_HOURS).cast("int").alias("transaction_hour"),
        uniform_choice(uniform(seed, "anomaly:country", i), ANOMALY_COUNTRIES).alias("country"),
        uniform_choice(uniform(seed, "anomaly:category", i), config.UNUSUAL_CATEGORIES).alias("merchant_category"),
        F.lit(1).alias("is_synthetic_anomaly"),
    )


def generate_transactions(
    spark: SparkSession, n_normal: int = 1500, n_anomalies: int = 45, seed: int = config.SEED
) -> DataFrame:
    """The labelled raw table: normal rows plus injected anomalies, in a seeded hash order."""
    rows = normal_transactions(spark, n_normal, seed).unionByName(anomaly_transactions(spark, n_anomalies, seed))
    return (
        rows.select(*RAW_COLUMNS)
        .withColumn("_order", F.xxhash64(F.lit(seed), F.col("transaction_id")))
        .orderBy("_order", "transaction_id")
        .drop("_order")
    )
