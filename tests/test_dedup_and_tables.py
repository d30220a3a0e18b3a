"""Current versions, first deliveries, CSV round trips, keyed loads, suites and day-partitioned scoring."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paysentry.operators.dedup import (
    CURRENT_PAYMENTS_SQL,
    FIRST_RECEIVED_PAYMENTS_SQL,
    current_payments,
    current_payments_then_and_now,
    first_received_payments,
    upsert_current,
)
from paysentry.plans import table_jobs
from paysentry.schema import PAYMENTS
from paysentry.sources import tables
from oracle import compare

T0 = dt.datetime(2026, 1, 1, 10, 0)


def _payments(spark, rows):
    full = [
        (r[0], r[1], r[2], 1, "DE", "travel", 0, T0, r[3], "ref") for r in rows
    ]
    return spark.createDataFrame(full, PAYMENTS)


def test_current_version_rules(spark):
    later = T0 + dt.timedelta(hours=1)
    df = _payments(
        spark,
        [
            ("A", "c1", 10.0, T0),
            ("A", "c1", 10.0, T0),  # exact copy
            ("A", "c1", 12.0, later),  # correction received later wins
            ("B", "c2", 5.0, later),
            ("B", None, 7.0, later),  # tie on received_at: NULL customer sorts first
        ],
    )
    cur = {r.transaction_id: (r.customer_id, r.amount_eur) for r in current_payments(df).collect()}
    assert cur == {"A": ("c1", 12.0), "B": (None, 7.0)}
    first = {r.transaction_id: r.amount_eur for r in first_received_payments(df).collect()}
    assert first == {"A": 10.0, "B": 7.0}


def test_current_is_idempotent_and_mergeable(spark, data_root):
    p = tables.payments(spark, f"{data_root}/odd")
    once = current_payments(p)
    assert sorted(map(tuple, current_payments(once).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
    early, late = p.where(F.col("received_at") < "2026-02-15"), p.where(F.col("received_at") >= "2026-02-15")
    merged = upsert_current(current_payments(early), late)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_strict_load_fails_and_lax_load_keeps_rows(spark, data_root, scratch):
    rows = tables.scored_payments(spark, f"{data_root}/odd").count()
    assert table_jobs.load_scored_table(spark, f"{data_root}/odd", out_dir=f"{scratch}/a").count() == rows
    # Loading the same export again replaces the table instead of doubling it.
    assert table_jobs.load_scored_table(spark, f"{data_root}/odd", out_dir=f"{scratch}/a").count() == rows
    with pytest.raises(table_jobs.ConstraintViolation):
        table_jobs.load_scored_table(spark, f"{data_root}/odd", out_dir=f"{scratch}/b", strict=True)
    assert not os.path.exists(f"{scratch}/b/scored_payments")


def test_append_writes_new_ids_once(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    once = table_jobs.append_scored_batch(spark, data, out_dir=scratch)
    rows = once.count()
    existing = spark.read.parquet(f"{data}/scored_payments.parquet")
    ids = spark.read.parquet(f"{data}/payments.parquet").select("transaction_id").distinct()
    new = ids.join(existing, "transaction_id", "left_anti").count()
    assert rows == existing.count() + new
    assert table_jobs.append_scored_batch(spark, data, out_dir=scratch).count() == rows


def test_a_corrected_day_replaces_its_partition(spark, data_root, scratch):
    payments = spark.read.parquet(f"{data_root}/sf0.001/payments.parquet")
    for table in ("forest_models", "forest_nodes"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").write.parquet(f"{scratch}/new/{table}.parquet")
    day = dt.date(2026, 2, 3)
    fixed = F.when(F.to_date("booked_at") == day, F.lit(12.5)).otherwise(F.col("amount_eur"))
    payments.withColumn("amount_eur", fixed).write.parquet(f"{scratch}/new/payments.parquet")
    before = table_jobs.daily_partitioned_scoring(spark, f"{data_root}/sf0.001", out_dir=f"{scratch}/days")
    others = before.where(F.col("booking_date") != day).count()
    after = table_jobs.daily_partitioned_scoring(spark, f"{scratch}/new", out_dir=f"{scratch}/days", redo_days=[day])
    redone = after.where(F.col("booking_date") == day)
    assert [r.amount_eur for r in redone.select("amount_eur").distinct().collect()] == [12.5]
    assert after.where(F.col("booking_date") != day).count() == others


def test_merge_new_keys_is_idempotent(spark, data_root):
    existing = tables.scored_payments(spark, f"{data_root}/sf0.001")
    batch = existing.limit(5).withColumn("transaction_id", F.concat(F.lit("NEW_"), "transaction_id"))
    once = table_jobs.merge_new_keys(existing, batch)
    twice = table_jobs.merge_new_keys(once, batch)
    assert once.count() == existing.count() + 5 == twice.count()


def test_suites_write_every_dataset(spark, data_root, scratch):
    out = table_jobs.data_quality_suite(spark, f"{data_root}/odd", out_dir=f"{scratch}/dq")
    counts = dict(out.collect())
    assert len(counts) == 9 and all(os.path.isdir(f"{scratch}/dq/{name}") for name in counts)
    assert counts["dq_overview"] == 1
    rep = dict(table_jobs.reporting_suite(spark, f"{data_root}/odd", out_dir=f"{scratch}/rep").collect())
    assert rep["highest_scores"] == 20 and rep["portfolio_summary"] == 1


def test_daily_scoring_resumes_to_the_same_table(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    full = table_jobs.daily_partitioned_scoring(spark, d, out_dir=f"{scratch}/full")
    table_jobs.daily_partitioned_scoring(spark, d, out_dir=f"{scratch}/resumed", stop_after_days=40)
    resumed = table_jobs.daily_partitioned_scoring(spark, d, out_dir=f"{scratch}/resumed")
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    assert full.count() == full.select("transaction_id").distinct().count()


def test_daily_scoring_rewrites_only_missing_days(spark, data_root, scratch):
    import shutil

    d = f"{data_root}/sf0.001"
    out = f"{scratch}/days"
    full = table_jobs.daily_partitioned_scoring(spark, d, out_dir=out, days_per_job=7)
    before = sorted(map(tuple, full.collect()), key=str)
    days = sorted(p for p in os.listdir(f"{out}/scored") if p.startswith("booking_date="))
    assert len(days) > 7
    kept = {p: sorted(os.listdir(f"{out}/scored/{p}")) for p in days}
    lost = days[len(days) // 2]
    shutil.rmtree(f"{out}/scored/{lost}")
    after = table_jobs.daily_partitioned_scoring(spark, d, out_dir=out, days_per_job=7)
    assert sorted(map(tuple, after.collect()), key=str) == before
    for p in days:
        if p != lost:
            assert sorted(os.listdir(f"{out}/scored/{p}")) == kept[p]


def test_daily_scoring_uses_each_days_own_threshold(spark, data_root, scratch):
    from paysentry.functions.quantile import exact_quantiles
    from paysentry.operators.analysis import explanation_mismatches

    d = f"{data_root}/odd"
    table = table_jobs.daily_partitioned_scoring(spark, d, out_dir=f"{scratch}/days")
    assert table.count() == table.select("transaction_id").distinct().count()
    for day in [r[0] for r in table.select("booking_date").distinct().limit(3).collect()]:
        rows = table.where(F.col("booking_date").eqNullSafe(F.lit(day)))
        _, (t,) = exact_quantiles(rows, "amount_eur", [0.97])
        assert explanation_mismatches(rows, t).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_one_row_per_id_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    payments = tables.payments(spark, d)
    cases = (
        (current_payments(payments), CURRENT_PAYMENTS_SQL),
        (first_received_payments(payments), FIRST_RECEIVED_PAYMENTS_SQL),
    )
    for df, sql in cases:
        ok, why = compare(df, sql, d)
        assert ok, why


def test_payments_then_and_now_take_one_shuffle(spark, data_root):
    feed = tables.payments(spark, f"{data_root}/sf0.001")
    until = F.lit("2026-03-01").cast("timestamp_ntz")
    both = current_payments_then_and_now(feed, until)
    assert both._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    for flag, alone in (("is_current", feed), ("was_current", feed.where(F.col("received_at") < until))):
        found = both.where(flag).drop("is_current", "was_current")
        assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, current_payments(alone).collect()), key=str)
