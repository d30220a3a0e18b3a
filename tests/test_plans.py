"""Physical plan shapes: built-in expressions only, bounded top-k, pruned and filtered scans."""

from __future__ import annotations

import pytest

from paysentry.plans import model_jobs, scored_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NO_PYTHON = [
    "portfolio_summary", "volume_by_country", "top_customers", "customer_anomaly_profile", "night_foreign_profile",
    "highest_scores", "dq_missing_values", "dq_inconsistent_explanations", "top_anomalies", "amount_histogram",
    "classification_metrics", "evaluation_by_category",
]


@pytest.mark.parametrize("name", NO_PYTHON)
def test_reports_and_checks_stay_in_the_jvm(spark, data_root, name):
    plan = _plan(getattr(scored_reports, name)(spark, f"{data_root}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", ["top_customers", "customer_anomaly_profile", "highest_scores", "top_anomalies"])
def test_top_k_is_bounded(spark, data_root, name):
    plan = _plan(getattr(scored_reports, name)(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_scans_are_pruned_and_filtered(spark, data_root):
    plan = _plan(scored_reports.dq_invalid_hours(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<transaction_id:string,customer_id:string,transaction_hour:int>" in plan
    assert "PushedFilters: [Or(LessThan(transaction_hour,0),GreaterThan(transaction_hour,23))]" in plan
    plan = _plan(model_jobs.night_flag(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<transaction_id:string,transaction_hour:int,received_at:timestamp_ntz>" in plan


def test_aggregates_combine_before_the_shuffle(spark, data_root):
    plan = _plan(scored_reports.customer_profiles(spark, f"{data_root}/sf0.001"))
    assert "partial_sum" in plan and "partial_count" in plan
    plan = _plan(model_jobs.current_payments(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan
