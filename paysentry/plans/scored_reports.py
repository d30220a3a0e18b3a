"""Jobs over the scored table ``scored_payments`` of a data folder.

Each job scans the table with its explicit schema; Catalyst prunes the scan to
the columns the job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentry import config
from paysentry.functions.quantile import exact_quantiles
from paysentry.operators import analysis, calibration, evaluation, hotspots, quality, reports
from paysentry.sources.tables import scored_payments


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_payments(spark, data_dir)


# Checks
def dq_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_overview(_scored(spark, data_dir))


def dq_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_missing_values(_scored(spark, data_dir))


def dq_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_duplicate_ids(_scored(spark, data_dir))


def dq_invalid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_invalid_amounts(_scored(spark, data_dir))


def dq_invalid_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_invalid_hours(_scored(spark, data_dir))


def dq_category_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_category_rate(_scored(spark, data_dir))


def dq_country_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_country_rate(_scored(spark, data_dir))


def dq_unexplained(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_unexplained(_scored(spark, data_dir))


def dq_inconsistent_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_inconsistent_explanations(_scored(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_violations(_scored(spark, data_dir))


# Reports
def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.portfolio_summary(_scored(spark, data_dir))


def volume_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_by_country(_scored(spark, data_dir))


def volume_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_by_category(_scored(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(_scored(spark, data_dir))


def customer_anomaly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_anomaly_profile(_scored(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_profiles(_scored(spark, data_dir))


def customer_amount_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_amount_spikes(_scored(spark, data_dir))


def customer_spike_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_spike_transactions(_scored(spark, data_dir))


def night_foreign_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.night_foreign_profile(_scored(spark, data_dir))


def highest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.highest_scores(_scored(spark, data_dir))


# Analysis and evaluation
def top_anomalies(spark: SparkSession, data_dir: str, k: int = config.TOP_ANOMALIES_K) -> DataFrame:
    return analysis.top_anomalies(_scored(spark, data_dir), k)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.run_summary(_scored(spark, data_dir))


def score_vs_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.score_vs_amount(_scored(spark, data_dir))


def score_vs_amount_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.score_vs_amount_sample(_scored(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.amount_histogram(_scored(spark, data_dir))


def explanation_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored(spark, data_dir)
    _, (threshold,) = exact_quantiles(scored, "amount_eur", [config.HIGH_AMOUNT_QUANTILE])
    return analysis.explanation_mismatches(scored, threshold)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(_scored(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_metrics(_scored(spark, data_dir))


def evaluation_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.evaluation_by_category(_scored(spark, data_dir))



def anomaly_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration.anomaly_probabilities(_scored(spark, data_dir))


def flag_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots.flag_hotspots(_scored(spark, data_dir))
