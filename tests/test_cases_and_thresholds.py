"""Hotspots, investigation cases and rolling thresholds against SQL, plain loops and exact ranks."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from oracle import compare
from pyspark.sql import functions as F

from paysentry.operators import hotspots
from paysentry.plans import case_jobs, scored_reports, threshold_jobs
from paysentry.sources import tables


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_hotspots_match_a_full_cube(spark, data_dir):
    ok, why = compare(scored_reports.flag_hotspots(spark, data_dir), hotspots.FLAG_HOTSPOTS_SQL, data_dir)
    assert ok, why


def test_hotspots_without_flags(spark, data_root):
    rows = tables.scored_payments(spark, f"{data_root}/odd")
    assert hotspots.flag_hotspots(rows.where("is_model_anomaly = 0")).collect() == []
    assert hotspots.flag_hotspots(rows.limit(0)).collect() == []


def test_cases_follow_the_gap_rule(spark, data_dir, scratch):
    cases = {r["case_id"]: r for r in case_jobs.investigation_cases(spark, data_dir, out_dir=scratch).collect()}
    rows = spark.read.parquet(f"{scratch}/case_payments").collect()
    customers, expected = {}, []
    for r in rows:
        alone = not r["customer_id"] or r["booked_at"] is None
        customers.setdefault(r["transaction_id"] if alone else (r["customer_id"],), []).append(r)
    for own in customers.values():
        own.sort(key=lambda r: r["booked_at"] or datetime.min)
        run = []
        for r in own:
            if run and r["booked_at"] - run[-1]["booked_at"] > timedelta(days=7):
                expected.append(run)
                run = []
            run.append(r)
        expected.append(run)
    assert len(cases) == len(expected) > 1 and sum(r["flagged_payments"] for r in cases.values()) == len(rows)
    for run in expected:
        case = cases[min(r["transaction_id"] for r in run)]
        amounts = [r["amount_eur"] for r in run if r["amount_eur"] is not None]
        assert case["flagged_payments"] == len(run) and case["highest_score"] == max(r["anomaly_score"] for r in run)
        assert case["total_amount_eur"] == (pytest.approx(sum(amounts), abs=0.006) if amounts else None)
        assert set(case["reasons"]) == {x for r in run for x in r["explanation"].split("; ")}
        assert case["reasons"] == [x for x in case_jobs._REASONS if x in case["reasons"]]


def _check_ranks(values, row):
    values, n = np.sort(values), len(values)
    assert row["amount_rows"] == n
    for q, name in ((0.5, "median_estimate"), (0.97, "threshold_estimate")):
        lo, hi = np.searchsorted(values, row[name], "left"), np.searchsorted(values, row[name], "right") - 1
        assert lo <= hi, "an estimate is one of the amounts"
        assert lo - 0.01 * n - 1 <= q * (n - 1) <= hi + 0.01 * n + 1


def test_thresholds_of_spans_keep_their_rank_error(spark, data_dir, scratch):
    found = threshold_jobs.rolling_amount_thresholds(spark, data_dir, out_dir=scratch).collect()
    rows = tables.payments(spark, data_dir).where("booked_at is not null and amount_eur is not null")
    table = rows.select(F.to_date("booked_at").alias("day"), "amount_eur").toPandas()
    assert {r["booking_date"] for r in found} == set(table["day"])
    for r in found:
        inside = (table["day"] <= r["booking_date"]) & (table["day"] > r["booking_date"] - timedelta(days=30))
        _check_ranks(table["amount_eur"][inside], r)
    summaries = threshold_jobs.read_summaries(spark, f"{scratch}/amount_summaries")
    first, last = date(2026, 1, 10), date(2026, 3, 20)
    _check_ranks(table["amount_eur"][table["day"].between(first, last)], threshold_jobs.span_thresholds(summaries, first, last).first())


def test_late_rows_renew_their_own_day_only(spark, data_root, scratch):
    payments = tables.payments(spark, f"{data_root}/sf0.001")
    path = f"{scratch}/summaries"
    threshold_jobs.store_summaries(payments, path)
    files = lambda: {day: sorted(os.listdir(f"{path}/{day}")) for day in os.listdir(path) if "=" in day}
    before = files()
    late = payments.where(F.to_date("booked_at") == F.lit(date(2026, 2, 3))).limit(2)
    threshold_jobs.store_summaries(payments.unionByName(late), path, arrivals=late)
    after = files()
    assert {day for day in after if after[day] != before.get(day)} == {"booking_date=2026-02-03"}
    threshold_jobs.store_summaries(payments, path, arrivals=late.limit(0))
    assert files() == after
