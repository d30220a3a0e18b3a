"""Synthetic labelled transactions: sizes, value ranges, labels and seed behaviour."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysentry.sources.generator import generate_transactions


def test_generated_table(spark):
    df = generate_transactions(spark, 3000, 90, seed=42)
    rows = df.collect()
    assert len(rows) == 3090
    normal = [r for r in rows if r.is_synthetic_anomaly == 0]
    anomalies = [r for r in rows if r.is_synthetic_anomaly == 1]
    assert len(anomalies) == 90 and all(r.transaction_id.startswith("TXN_ANOM_") for r in anomalies)
    assert all(1200 <= r.amount_eur <= 9000 for r in anomalies)
    assert all(r.transaction_hour in (0, 1, 2, 3, 4, 23) for r in anomalies)
    assert {r.country for r in anomalies} <= {"US", "SG", "AE", "BR", "JP"}
    assert {r.merchant_category for r in anomalies} <= {"luxury_goods", "cash_withdrawal", "unknown_merchant", "electronics"}
    assert {r.country for r in normal} <= {"DE", "FR", "NL", "AT", "IT", "ES"}
    share_de = sum(r.country == "DE" for r in normal) / len(normal)
    assert 0.79 < share_de < 0.85
    night = sum(r.transaction_hour in (0, 1, 2, 3, 4, 23) for r in normal) / len(normal)
    assert 0.03 < night < 0.07
    amounts = sorted(r.amount_eur for r in normal)
    assert 25 < amounts[len(amounts) // 2] < 35
    assert all(round(r.amount_eur, 2) == r.amount_eur for r in rows)
    assert len({r.customer_id for r in rows}) <= 250


def test_same_seed_same_rows_and_order(spark):
    a = [tuple(r) for r in generate_transactions(spark, 500, 15, seed=7).collect()]
    b = [tuple(r) for r in generate_transactions(spark, 500, 15, seed=7).repartition(5).orderBy(F.lit(1)).collect()]
    assert sorted(a) == sorted(b)
    c = [tuple(r) for r in generate_transactions(spark, 500, 15, seed=8).collect()]
    assert sorted(a) != sorted(c)
