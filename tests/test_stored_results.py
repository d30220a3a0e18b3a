"""Results that later jobs read again: fitted forests, text files, multi-file streams."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysentry.plans import fit_jobs, model_jobs, table_jobs


def test_fitted_forest_can_be_used_again(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    scored = fit_jobs.fit_and_score_payments(spark, data, scratch)
    spark.read.parquet(f"{data}/payments.parquet").write.parquet(f"{scratch}/payments.parquet")
    again = model_jobs.score_current(spark, scratch, 1).select("transaction_id", "is_model_anomaly")
    assert again.exceptAll(scored.select("transaction_id", "is_model_anomaly")).isEmpty()


def test_valid_payments_can_be_scored(spark, data_root, scratch):
    table_jobs.quarantine_invalid_payments(spark, f"{data_root}/sf0.001", scratch)
    for table in ("forest_models", "forest_nodes"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    assert model_jobs.score_current(spark, scratch, 1).filter(F.col("anomaly_score").isNull()).isEmpty()
