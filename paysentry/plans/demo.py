"""The end-to-end demonstration run on generated, labelled transactions.

Generate -> fit and score -> explain -> write the scored table and its exports
-> run summary and classification report, all with the default settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentry import config
from paysentry.operators import analysis, evaluation
from paysentry.plans.fit_jobs import fit_and_score
from paysentry.sources import csv_io
from paysentry.sources.generator import generate_transactions


def run_demo(
    spark: SparkSession,
    out_dir: str,
    n_normal: int = 1500,
    n_anomalies: int = 45,
    seed: int = config.SEED,
) -> DataFrame:
    """Run every stage on generated rows and return the classification report.

    Writes the scored table, the scored CSV (part files in order, highest score
    first), the top-anomaly CSV and the run summary under ``out_dir``.
    """
    raw = generate_transactions(spark, n_normal, n_anomalies, seed)
    result = fit_and_score(raw, seed=seed)
    result.scored.write.mode("overwrite").parquet(f"{out_dir}/scored_payments.parquet")
    scored = spark.read.parquet(f"{out_dir}/scored_payments.parquet")
    csv_io.export_scored_csv(scored, f"{out_dir}/scored_payments_csv", single_file=False)
    csv_io.write_csv(analysis.top_anomalies(scored), f"{out_dir}/top_anomalies_csv")
    analysis.run_summary(scored).write.mode("overwrite").parquet(f"{out_dir}/run_summary.parquet")
    report = evaluation.classification_metrics(scored)
    report.write.mode("overwrite").parquet(f"{out_dir}/classification_report.parquet")
    return spark.read.parquet(f"{out_dir}/classification_report.parquet")
