"""Laws of the jobs that score with stored forests, and the error bounds of the estimates."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysentry.operators import quality
from paysentry.plans import model_jobs, scored_reports, table_jobs
from paysentry.schema import SCORED_COLUMNS
from paysentry.sources import tables


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_labels_follow_the_signed_score(spark, data_dir):
    rows = model_jobs.contamination_labels(spark, data_dir).collect()
    assert all((r.is_model_anomaly == 1) == (r.model_prediction == -1) for r in rows)
    assert all((r.is_model_anomaly == 1) == (r.anomaly_score is not None and r.anomaly_score > 0) for r in rows)
    assert len(rows) == tables.payments(spark, data_dir).count()


def test_cutoff_flags_at_most_the_contamination_share(spark, data_dir):
    r = model_jobs.contamination_cutoff(spark, data_dir).first()
    scores = np.array(
        [x[0] for x in model_jobs.isolation_scores(spark, data_dir).where("isolation_score IS NOT NULL").select("isolation_score").collect()]
    )
    assert r.scored_rows == len(scores)
    assert r.cut_off == pytest.approx(float(np.quantile(scores, 1 - r.contamination)), rel=1e-12)
    assert r.flagged_rows == int((scores > r.cut_off).sum()) <= math.ceil(r.contamination * len(scores))


def test_recalibrated_share(spark, data_dir):
    rows = model_jobs.recalibrated_scores(spark, data_dir).collect()
    scored = [r for r in rows if r.isolation_score is not None]
    assert sum(r.is_model_anomaly for r in rows) <= math.ceil(0.03 * len(scored))
    assert len(rows) == len({r.transaction_id for r in rows})


def test_approx_cutoff_within_rank_bound(spark, data_dir):
    r = model_jobs.approx_score_cutoff(spark, data_dir).first()
    scores = np.sort(np.array(
        [x[0] for x in model_jobs.isolation_scores(spark, data_dir).where("isolation_score IS NOT NULL").select("isolation_score").collect()]
    ))
    n = len(scores)
    target = 0.97 * (n - 1)
    ranks = np.flatnonzero(scores == r.cut_off_estimate)
    assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.001 * n + 1
    assert r.flagged_rows == int((scores > r.cut_off_estimate).sum())


def test_approx_amount_and_customers(spark, data_dir):
    p = tables.payments(spark, data_dir)
    amounts = np.sort(np.array([x[0] for x in p.where("amount_eur IS NOT NULL").select("amount_eur").collect()]))
    est = model_jobs.approx_amount_threshold(spark, data_dir).first()
    ranks = np.flatnonzero(amounts == est.amount_threshold_estimate)
    assert est.amount_rows == len(amounts)
    assert np.min(np.abs(ranks - 0.97 * (len(amounts) - 1))) <= 0.001 * len(amounts) + 1
    exact = p.select(F.count_distinct("customer_id")).first()[0]
    approx = model_jobs.approx_unique_customers(spark, data_dir).first()
    assert abs(approx.unique_customers_estimate - exact) <= 0.05 * exact
    assert approx.total_rows == p.count()


def test_flag_explanations_pass_both_checks(spark, data_dir):
    rows = model_jobs.flag_explanations(spark, data_dir)
    labelled = model_jobs.contamination_labels(spark, data_dir)
    feats = model_jobs.transaction_features(spark, data_dir)
    scored = model_jobs.score_current(spark, data_dir, 1)
    assert quality.dq_unexplained(scored).count() == 0
    assert quality.dq_inconsistent_explanations(scored).count() == 0
    assert rows.where("explanation IS NULL").count() == 0
    assert rows.count() == labelled.count() == feats.count()


def test_scored_table_is_keyed_and_repeatable(spark, data_dir, scratch):
    a = table_jobs.score_payments_given_model(spark, data_dir, out_dir=f"{scratch}/a")
    b = table_jobs.score_payments_given_model(spark, data_dir, out_dir=f"{scratch}/b")
    assert a.columns == list(SCORED_COLUMNS)
    assert a.count() == a.select("transaction_id").distinct().count() == model_jobs.current_payments(spark, data_dir).count()
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    nulls = a.where("amount_log IS NULL OR transaction_hour IS NULL")
    assert nulls.where("anomaly_score IS NOT NULL OR is_model_anomaly <> 0 OR explanation <> ''").count() == 0


def test_sample_keeps_every_flagged_row(spark, data_dir):
    full = scored_reports.score_vs_amount(spark, data_dir)
    sample = scored_reports.score_vs_amount_sample(spark, data_dir)
    flagged = full.where(F.col("predicted_class") == "Model: anomaly").count()
    assert sample.where(F.col("predicted_class") == "Model: anomaly").count() == flagged
    n = full.count() - flagged
    kept = sample.count() - flagged
    assert abs(kept - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95)
    again = scored_reports.score_vs_amount_sample(spark, data_dir)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, sample.collect()), key=str)
