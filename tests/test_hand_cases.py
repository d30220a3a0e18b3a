"""Hand-computed cases: features, explanations, money rounding, reports and evaluation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paysentry.functions.explain import explanation
from paysentry.functions.features import add_features
from paysentry.functions.quantile import exact_quantiles
from paysentry.operators import evaluation, quality
from paysentry.schema import PAYMENTS

# Eleven made-up payments with a given model flag (not fitted).
ELEVEN = [
    ("TX01", "A", 10.00, 12, "DE", "groceries", 0, 0),
    ("TX02", "A", 20.00, 4, "DE", "transport", 0, 0),
    ("TX03", "A", 30.00, 5, "FR", "restaurant", 0, 0),
    ("TX04", "A", 40.00, 22, "DE", "utilities", 0, 1),
    ("TX05", "A", 5000.00, 23, "US", "luxury_goods", 1, 1),
    ("TX06", "B", 10.00, 0, "NL", "restaurant", 0, 1),
    ("TX07", "B", 10.00, 9, "DE", "groceries", 0, 0),
    ("TX08", "B", 10.00, 10, "DE", "groceries", 0, 0),
    ("TX09", "B", 90.00, 11, "DE", "travel", 0, 0),
    ("TX10", "C", 0.01, 13, "DE", "online_retail", 0, 0),
    ("TX11", "C", 1281.86, 2, "JP", "electronics", 1, 0),
]
DDL = (
    "transaction_id string, customer_id string, amount_eur double, transaction_hour int, country string, "
    "merchant_category string, is_synthetic_anomaly int, is_model_anomaly int"
)


@pytest.fixture(scope="module")
def eleven(spark):
    df = add_features(spark.createDataFrame(ELEVEN, DDL))
    _, (t,) = exact_quantiles(df, "amount_eur", [0.97])
    return df.withColumns({"explanation": explanation(t), "anomaly_score": F.lit(0.0)}), t


def test_night_rows(eleven):
    df, _ = eleven
    night = {r[0] for r in df.where("is_night_transaction = 1").select("transaction_id").collect()}
    assert night == {"TX02", "TX05", "TX06", "TX11"}


def test_amount_threshold(eleven):
    _, t = eleven
    assert t == pytest.approx(3884.558)


def test_explanations(eleven):
    df, _ = eleven
    got = dict(df.select("transaction_id", "explanation").collect())
    assert got["TX04"] == "unusual combination of transaction features"
    assert got["TX05"] == (
        "unusually high amount; transaction at uncommon hour; foreign country transaction; unusual merchant category"
    )
    assert got["TX06"] == "transaction at uncommon hour; foreign country transaction"
    assert all(got[t] == "" for t in got if t not in ("TX04", "TX05", "TX06"))


def test_explained_rows_pass_checks(eleven):
    df, _ = eleven
    assert quality.dq_unexplained(df).count() == 0
    assert quality.dq_inconsistent_explanations(df).count() == 0


def test_missing_values_and_inconsistent_explanations(spark):
    rows = [
        ("T1", "C1", None, 3, "", "travel", 1, 1, 0, 1, "Uncommon hour; foreign country"),
        ("", None, 5.0, None, "DE", None, 1, 0, 0, 1, "high amount"),
        (None, "", 7.0, 9, None, "", 0, 0, 1, 0, "high amount"),
        ("T4", "C4", 8.0, 9, "DE", "travel", 0, 0, 1, 1, None),
    ]
    df = spark.createDataFrame(
        rows,
        "transaction_id string, customer_id string, amount_eur double, transaction_hour int, country string, "
        "merchant_category string, is_night_transaction int, is_foreign_country int, is_unusual_category int, "
        "is_model_anomaly int, explanation string",
    )
    assert tuple(quality.CHECKS["dq_missing_values"](df).first()) == (2, 2, 1, 1, 2, 2)
    assert [r.transaction_id for r in quality.CHECKS["dq_inconsistent_explanations"](df).collect()] == [""]


def test_raw_counts_tell_copies_from_changed_rows(spark):
    first = ("T1", "C1", 5.0, 3, "DE", None, 0, None, None, "a")
    changed = ("T1", "C1", 5.0, 3, None, "DE", 0, None, None, "a")
    df = spark.createDataFrame([first, first, first, changed, ("T2", *changed[1:])], PAYMENTS)
    counts = quality.raw_quality_counts(df).first()
    assert (counts.total_rows, counts.distinct_ids, counts.exact_repeat_rows) == (5, 2, 2)
    assert (counts.missing_country, counts.missing_merchant_category) == (2, 3)


def test_classification_report(eleven):
    df, _ = eleven
    c = evaluation.confusion_counts(df).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (1, 2, 1, 7)
    rows = {r.label: r for r in evaluation.classification_metrics(df).collect()}
    a = rows["synthetic_anomaly"]
    assert (a.precision, a.recall, a.f1_score, a.support) == (pytest.approx(1 / 3), 0.5, pytest.approx(0.4), 2)
    assert rows["accuracy"].precision is None and rows["accuracy"].f1_score == pytest.approx(8 / 11)


def test_published_confusion_matrix_figures(spark):
    counts = spark.createDataFrame([(43, 4, 2, 1496)], "tp long, fp long, fn long, tn long")
    a = {r.label: r for r in evaluation.classification_report(counts).collect()}["synthetic_anomaly"]
    assert (round(a.precision, 4), round(a.recall, 4), round(a.f1_score, 4)) == (0.9149, 0.9556, 0.9348)


def test_no_flags_give_zero_precision(spark):
    counts = spark.createDataFrame([(0, 0, 3, 10)], "tp long, fp long, fn long, tn long")
    a = {r.label: r for r in evaluation.classification_report(counts).collect()}["synthetic_anomaly"]
    assert (a.precision, a.recall, a.f1_score) == (0.0, 0.0, 0.0)


def test_edge_amounts_and_hours(spark):
    df = spark.createDataFrame(
        [
            ("E1", "c", -0.01, -1, None),
            ("E2", "c", 0.0, 0, ""),
            ("E3", "c", 0.01, 23, " "),
            ("E4", "c", 100000.0, 24, "de"),
            ("E5", "c", 100000.01, None, "DE"),
            ("E6", "c", None, 5, "DE"),
        ],
        "transaction_id string, customer_id string, amount_eur double, transaction_hour int, country string",
    ).withColumn("merchant_category", F.lit("x"))
    assert [r.amount_eur for r in quality.dq_invalid_amounts(df).collect()] == [100000.01, 0.0, -0.01]
    assert sorted(r.transaction_hour for r in quality.dq_invalid_hours(df).collect()) == [-1, 24]
    m = quality.dq_missing_values(df).first()
    assert (m.missing_amount_eur, m.missing_transaction_hour, m.missing_country) == (1, 1, 2)
    flags = dict(add_features(df).select("transaction_id", "is_foreign_country").collect())
    assert flags == {"E1": 1, "E2": 1, "E3": 1, "E4": 1, "E5": 0, "E6": 0}


def test_empty_table(spark):
    df = spark.createDataFrame([], "transaction_id string, customer_id string, amount_eur double, "
                                   "transaction_hour int, country string, merchant_category string")
    o = quality.dq_overview(df).first()
    assert (o.total_transactions, o.unique_customers) == (0, 0)
    assert all(v is None for v in quality.dq_missing_values(df).first())


def test_histogram_single_amount_and_maximum(spark):
    from paysentry.operators.analysis import amount_histogram

    df = spark.createDataFrame(
        [(7.25, 1), (7.25, 1), (0.0, 0), (10.0, 0), (2.5, 0), (None, 0)], "amount_eur double, is_model_anomaly int"
    )
    rows = {(r.is_model_anomaly, r.bin): r for r in amount_histogram(df).collect()}
    assert len(rows) == 80
    assert rows[(1, 20)].transaction_count == 2 and rows[(1, 0)].lower_edge == 6.75 and rows[(1, 39)].upper_edge == 7.75
    assert rows[(0, 0)].transaction_count == 1 and rows[(0, 10)].transaction_count == 1
    assert rows[(0, 39)].transaction_count == 1 and rows[(0, 39)].upper_edge == 10.0
    assert sum(r.transaction_count for r in rows.values()) == 5
