"""Drift of model inputs, counterfactual scores, monthly evaluation and scoring of valid payments only."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysentry import config
from paysentry.functions.features import add_features
from paysentry.operators import evaluation
from paysentry.plans import fit_jobs, model_jobs, table_jobs


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _largest_gap(a: np.ndarray, b: np.ndarray) -> float | None:
    if not len(a) or not len(b):
        return None
    x = np.union1d(a, b)
    share = lambda v: np.searchsorted(np.sort(v), x, side="right") / len(v)
    return float(np.abs(share(a) - share(b)).max())


def test_input_drift_matches_plain_distances(spark, data_dir):
    rows = add_features(model_jobs.current_payments(spark, data_dir)).where("booked_at is not null")
    table = rows.select(F.date_format("booked_at", "yyyy-MM-01").alias("month"), *config.FEATURE_ORDER).toPandas()
    first = table[table["month"] == table["month"].min()]
    expected = {}
    for month, own in table.groupby("month"):
        for c in config.FEATURE_ORDER:
            values = own[c].dropna()
            expected[month, c] = len(values), int(own[c].isna().sum()), _largest_gap(values, first[c].dropna())
    found = {(str(r[0]), r[1]): tuple(r[2:]) for r in model_jobs.model_input_drift(spark, data_dir).collect()}
    assert found.keys() == expected.keys()
    for key, (n, missing, distance) in expected.items():
        assert found[key][:2] == (n, missing)
        assert found[key][2] == pytest.approx(distance, abs=1e-12)


def test_ranking_quality_counts_ties_half(spark):
    scored = spark.createDataFrame(
        [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (None, 0)], "isolation_score DOUBLE, is_synthetic_anomaly INT"
    )
    assert evaluation.ranking_quality(scored).first()[0] == pytest.approx(3.5 / 4)
    assert evaluation.ranking_quality(scored.where("is_synthetic_anomaly = 1")).first()[0] is None
    assert evaluation.ranking_quality(scored.limit(0)).first()[0] is None


def test_counterfactuals_score_changed_rows(spark, data_dir):
    found = model_jobs.flag_counterfactuals(spark, data_dir).collect()
    forest, meta = model_jobs.model(spark, data_dir, 1)
    current = model_jobs.current_payments(spark, data_dir)
    raw = current.toPandas().set_index("transaction_id")
    hours = raw["transaction_hour"].value_counts()
    typical = {
        "amount_eur": float(raw["amount_eur"].median()),
        "transaction_hour": int(hours[hours == hours.max()].index.min()),
        "country": "DE",
        "merchant_category": "travel",
    }
    cut = meta["score_offset"] + 1e-9
    for place, (column, value) in enumerate(typical.items(), 2):
        changed = add_features(current.withColumn(column, F.lit(value))).select("transaction_id", *config.FEATURE_ORDER)
        table = changed.toPandas().set_index("transaction_id")
        scores = dict(zip(table.index, forest.scores(table.to_numpy(dtype=float))[1], strict=True))
        for row in found:
            assert row[place] == pytest.approx(scores[row["transaction_id"]], abs=1e-12)
            assert (column in row["clearing_inputs"]) == (row[place] <= cut)
    flagged = model_jobs.recalibrated_scores(spark, data_dir).where(F.col("isolation_score") > cut).count()
    assert len(found) == flagged > 0


def test_only_valid_payments_are_scored(spark, data_dir, scratch):
    once = table_jobs.score_valid_payments(spark, data_dir, out_dir=f"{scratch}/once")
    counts = dict(spark.read.parquet(f"{scratch}/once/row_counts").collect())
    assert counts["feed"] == counts["valid"] + counts["quarantined"]
    assert counts["scored"] == once.select("transaction_id").distinct().count()
    assert once.where("anomaly_score is null or amount_eur <= 0 or country = ''").count() == 0
    for table in ("forest_models", "forest_nodes"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").write.parquet(f"{scratch}/once/{table}.parquet")
    again = table_jobs.score_valid_payments(spark, f"{scratch}/once", out_dir=f"{scratch}/again")
    assert spark.read.parquet(f"{scratch}/again/quarantine").count() == 0
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_each_month_is_tested_with_the_month_before(spark, data_root):
    rows = fit_jobs.walk_forward_evaluation(spark, f"{data_root}/sf0.001").collect()
    assert [str(r["test_month"]) for r in rows] == ["2026-02-01", "2026-03-01"]
    assert rows[1]["training_rows"] == rows[0]["scored_rows"]
    assert all(r["ranking_quality"] >= 0.95 for r in rows)
