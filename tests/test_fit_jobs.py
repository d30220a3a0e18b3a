"""Payments are sorted, scored and stored no more often than needed."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paysentry import config
from paysentry.operators import evaluation, quality
from paysentry.operators.dedup import current_payments
from paysentry.operators.scoring import featured, with_isolation_scores, with_labels
from paysentry.plans import fit_jobs, model_jobs, table_jobs
from paysentry.schema import FEATURE_COLUMNS, PAYMENT_COLUMNS, PAYMENTS, RAW_COLUMNS
from paysentry.sources import tables
from paysentry.sources.generator import generate_transactions


@pytest.fixture()
def stored(monkeypatch):
    """Columns of every table that a fit stores."""
    columns, store = [], fit_jobs.checkpointed
    monkeypatch.setattr(fit_jobs, "checkpointed", lambda df: columns.append(df.columns) or store(df))
    return columns


def test_one_pass_scores_for_all_seeds(spark, stored):
    rows = featured(generate_transactions(spark, 1500, 40)).persist()
    models, scored = fit_jobs.fit_models(rows, [1, 2], n_trees=10, keep=["transaction_id"])
    assert stored == [["transaction_id", "isolation_score_0", "isolation_score_1"]]
    together = {r[0]: r[1:] for r in scored.collect()}
    for place, seed in enumerate([1, 2]):
        model, alone = fit_jobs.fit_model(rows, n_trees=10, seed=seed, keep=["transaction_id"])
        assert model.nodes.equals(models[place].nodes) and model.score_offset == models[place].score_offset
        assert {r["transaction_id"]: r["isolation_score"] for r in alone.collect()} == {k: v[place] for k, v in together.items()}


def test_only_scores_are_stored_beside_the_rows(spark, stored):
    result = fit_jobs.fit_and_score(generate_transactions(spark, 1500, 40), n_trees=10)
    assert result.scored.count() == 1540 and stored[1:] == [["isolation_score_0"]]


def test_clustering_finds_the_current_payments_once(spark, data_root, scratch, monkeypatch):
    reads, read = [], tables.payments
    monkeypatch.setattr(tables, "payments", lambda *args: reads.append(args) or read(*args))
    assert table_jobs.clustered_scored_table(spark, f"{data_root}/sf0.001", out_dir=scratch).count() > 0
    assert len(reads) == 1


def test_versions_are_sorted_by_a_number_first(spark):
    plan = current_payments(spark.createDataFrame([], PAYMENTS))._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64(transaction_id" in plan


@pytest.fixture()
def feed(spark, scratch):
    """A folder with generated payments of three months."""
    booked = F.expr("timestamp_ntz '2026-01-15 10:00:00' + make_interval(0, cast(pmod(xxhash64(transaction_id), 3) as int))")
    rows = generate_transactions(spark, 900, 60).select(*RAW_COLUMNS, booked.alias("booked_at"))
    rows = rows.withColumns({"received_at": F.col("booked_at"), "reference_text": F.lit("made up")})
    rows.select(*PAYMENT_COLUMNS).write.parquet(f"{scratch}/payments.parquet")
    return scratch


def test_each_month_is_scored_in_one_pass_over_numbers(spark, feed, stored):
    found = fit_jobs.walk_forward_evaluation(spark, feed).orderBy("test_month").collect()
    assert stored == [
        ["row_key", *config.FEATURE_ORDER, "is_synthetic_anomaly", "month"],
        ["is_synthetic_anomaly", "own_score"],
        ["is_synthetic_anomaly", "own_score", "isolation_score"],
        ["is_synthetic_anomaly", "isolation_score"],
    ]
    rows = featured(tables.payments(spark, feed))
    january, february = (rows.where(F.month("booked_at") == m).select(*RAW_COLUMNS, *FEATURE_COLUMNS) for m in (1, 2))
    model, _ = fit_jobs.fit_model(january, keep=())
    expected = evaluation.anomaly_quality(with_labels(with_isolation_scores(february, model.forest), model.score_offset)).first()
    assert len(found) == 2 and found[0]["training_rows"] == january.count()
    assert all(found[0][c] == expected[c] for c in ("flagged_rows", "precision", "recall", "f1_score"))


def test_scoring_stores_no_derived_features(spark, data_root, scratch, monkeypatch):
    columns, store = [], model_jobs.checkpointed
    monkeypatch.setattr(model_jobs, "checkpointed", lambda df: columns.append(df.columns) or store(df))
    table_jobs.append_scored_batch(spark, f"{data_root}/sf0.001", out_dir=scratch)
    assert columns == [[*RAW_COLUMNS, "isolation_score"]]
    (part, *_) = pq.ParquetDataset(f"{scratch}/scored_payments_added").fragments
    ids = part.metadata.row_group(0).column(0)
    assert ids.path_in_schema == "transaction_id" and not ids.has_dictionary_page


def test_valid_payments_are_told_without_listing_reasons(spark):
    rows = [("a", "c", 5.0, 1), ("b", "", 5.0, 1), ("c", "c", None, 1), ("d", "c", 5.0, None), ("e", "c", 5.0, 24), (None, "c", 5.0, 1)]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id string, amount_eur double, transaction_hour int")
    df = df.withColumns({"country": F.lit("DE"), "merchant_category": F.lit("x"), "received_at": F.lit(None).cast("timestamp_ntz")})
    valid = quality.valid_payments(df)
    assert "array" not in valid._jdf.queryExecution().optimizedPlan().toString()
    assert [r["transaction_id"] for r in valid.collect()] == ["a"]
    assert all(r["reasons"] for r in quality.quarantine_invalid_payments(df).collect())
    assert quality.quarantine_invalid_payments(df).count() == 5
