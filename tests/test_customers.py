"""Repeated charges and known histories against reference SQL and hand-made cases."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from oracle import compare
from pyspark.sql import functions as F

from paysentry.operators import customers
from paysentry.plans import customer_jobs
from paysentry.schema import PAYMENTS

JOBS = {
    "repeated_charges": (customer_jobs.repeated_charges, customers.REPEATED_CHARGES_SQL),
    "customer_history_at_payment": (customer_jobs.customer_history_at_payment, customers.HISTORY_AT_PAYMENT_SQL),
}
NOON = datetime(2026, 1, 5, 12)


def feed(spark, rows):
    """Payments from (id, customer, amount, country, booked minute, received minute)."""
    at = lambda minute: None if minute is None else NOON + timedelta(minutes=minute)
    full = [(i, who, amount, 12, country, "groceries", 0, at(b), at(r), None) for i, who, amount, country, b, r in rows]
    return spark.createDataFrame(full, PAYMENTS)


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = JOBS[name]
    ok, why = compare(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")
    assert ok, why


def test_repeats_by_time_amount_and_order(spark, scratch):
    rows = [
        ("a1", "a", 100.0, "DE", 55, 60), ("a2", "a", 99.0, "FR", 65, 66), ("a3", "a", 98.99, "DE", 65, 67),
        ("b1", "b", 5.0, "DE", 0, 1), ("b2", "b", 5.0, "DE", 10.0001, 11), ("b3", "b", 5.0, "DE", 0, 1),
        ("c1", "", 5.0, "DE", 0, 1), ("c2", "", 5.0, "DE", 1, 2), ("d1", "d", 0.01, "DE", 0, 1), ("d2", "d", 0.01, "DE", 0, 1),
    ]
    found = customers.repeated_charges(feed(spark, rows))
    pairs = {(r["transaction_id"], r["earlier_transaction_id"]) for r in found.collect()}
    assert pairs == {("a2", "a1"), ("a3", "a2"), ("b3", "b1"), ("d2", "d1")}


def test_many_close_charges_of_one_customer_match_sql(spark, scratch):
    """Amounts and times sit around the edges of the join key's steps."""
    rows = spark.range(3000).select(
        F.format_string("T%05d", "id").alias("transaction_id"),
        F.lit("one").alias("customer_id"),
        F.round(F.exp(F.pmod(F.col("id") * 7919, F.lit(997)) / 180), 2).alias("amount_eur"),
        F.lit(12).alias("transaction_hour"), F.lit("DE").alias("country"), F.lit("travel").alias("merchant_category"),
        F.lit(0).alias("is_synthetic_anomaly"),
        (F.lit(NOON).cast("timestamp_ntz") + F.make_dt_interval(mins=(F.pmod(F.col("id") * 104729, F.lit(600))).cast("int"))).alias("booked_at"),
        F.lit(NOON).cast("timestamp_ntz").alias("received_at"), F.lit(None).cast("string").alias("reference_text"),
    )
    rows.coalesce(1).write.parquet(f"{scratch}/p")
    spark.read.parquet(f"{scratch}/p").toPandas().to_parquet(f"{scratch}/payments.parquet", coerce_timestamps="us")
    job, sql = JOBS["repeated_charges"]
    assert job(spark, scratch).count() > 100
    ok, why = compare(job(spark, scratch), sql, scratch)
    assert ok, why


def test_corrections_count_from_their_arrival(spark):
    rows = [
        ("x", "a", 10.0, "DE", 0, 0), ("x", "b", 30.0, "DE", 0, 20),  # corrected to another customer
        ("y", "a", 50.0, None, 0, 20), ("z", "a", 1.0, None, 0, 30), ("w", "b", 1.0, "DE", 0, 30), ("w", "b", 1.0, "DE", 0, 30),
    ]
    found = {r["transaction_id"]: tuple(r[4:]) for r in customers.history_at_payment(feed(spark, rows)).collect()}
    assert found == {"x": (0, None, 0), "y": (1, 10.0, 0), "z": (1, 50.0, 1), "w": (1, 30.0, 1)}


def test_history_across_days_and_without_the_long_text(spark):
    day = 24 * 60
    rows = [
        ("p", "a", 10.0, "DE", 0, 0), ("q", "a", 20.0, "FR", 0, 1), ("r", "a", 60.0, "DE", 0, day), ("r", "a", 0.0, "DE", 0, 3 * day),
        ("s", "a", 1.0, "FR", 0, 2 * day), ("t", "a", 1.0, "FR", 0, 3 * day), ("u", "a", None, "IT", 0, 4 * day), ("v", None, 5.0, "DE", 0, day),
    ]
    payments = feed(spark, rows)
    found = {r["transaction_id"]: tuple(r[4:]) for r in customers.history_at_payment(payments).collect()}
    assert found == {
        "p": (0, None, 0), "q": (1, 10.0, 0), "r": (2, 15.0, 1), "s": (3, 30.0, 1), "t": (4, 22.75, 2), "u": (5, 6.4, 0), "v": (0, None, 0),
    }
    assert "reference_text" not in customers.payment_versions(payments).columns
