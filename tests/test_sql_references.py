"""Feature, threshold, stored-model score and streaming-count jobs against reference SQL over the same tables."""

from __future__ import annotations

import pytest
from oracle import compare

from paysentry.functions import features
from paysentry.operators import scoring
from paysentry.plans import model_jobs

ROW_JOBS = {
    "transaction_features": (model_jobs.transaction_features, features.TRANSACTION_FEATURES_SQL),
    "amount_log_feature": (model_jobs.amount_log_feature, features.AMOUNT_LOG_FEATURE_SQL),
    "night_flag": (model_jobs.night_flag, features.NIGHT_FLAG_SQL),
    "foreign_country_flag": (model_jobs.foreign_country_flag, features.FOREIGN_COUNTRY_FLAG_SQL),
    "unusual_category_flag": (model_jobs.unusual_category_flag, features.UNUSUAL_CATEGORY_FLAG_SQL),
    "amount_threshold": (model_jobs.amount_threshold, model_jobs.AMOUNT_THRESHOLD_SQL),
    "isolation_scores": (model_jobs.isolation_scores, scoring.ISOLATION_SCORES_SQL),
    "centred_anomaly_scores": (model_jobs.centred_anomaly_scores, scoring.CENTRED_ANOMALY_SCORES_SQL),
    "contamination_cutoff": (model_jobs.contamination_cutoff, scoring.CONTAMINATION_CUTOFF_SQL),
    "contamination_labels": (model_jobs.contamination_labels, scoring.CONTAMINATION_LABELS_SQL),
    "recalibrated_scores": (model_jobs.recalibrated_scores, model_jobs.RECALIBRATED_SCORES_SQL),
    "model_agreement": (model_jobs.model_agreement, model_jobs.MODEL_AGREEMENT_SQL),
    "classification_metrics_given_model": (
        model_jobs.classification_metrics_given_model,
        model_jobs.CLASSIFICATION_METRICS_GIVEN_MODEL_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(ROW_JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = ROW_JOBS[name]
    d = f"{data_root}/{folder}"
    ok, why = compare(job(spark, d), sql, d)
    assert ok, why


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_scored_table_matches_sql(spark, data_root, scratch, folder):
    from paysentry.plans import table_jobs

    d = f"{data_root}/{folder}"
    table = table_jobs.score_payments_given_model(spark, d, out_dir=f"{scratch}/scored")
    ok, why = compare(table, model_jobs.SCORE_PAYMENTS_GIVEN_MODEL_SQL, d)
    assert ok, why
