"""Feed views by booking day."""

from __future__ import annotations

import pytest
from oracle import compare
from pyspark.sql import functions as F

from paysentry.operators import feed
from paysentry.plans import model_jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_arrival_profile_matches_reference_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    ok, why = compare(model_jobs.late_arrival_profile(spark, d), feed.LATE_ARRIVAL_PROFILE_SQL, d)
    assert ok, why


def test_late_arrival_buckets_cover_every_row(spark, data_root):
    d = f"{data_root}/odd"
    rows = model_jobs.late_arrival_profile(spark, d).collect()
    for r in rows:
        if r.booking_date is not None:
            buckets = r.before_booking + r.within_5_minutes + r.within_1_hour + r.within_1_day + r.later
            assert buckets == r.transaction_count


def test_daily_anomaly_rate_adds_up_to_the_scored_table(spark, data_root):
    d = f"{data_root}/sf0.001"
    daily = model_jobs.daily_anomaly_rate(spark, d)
    totals = daily.agg(F.sum("transaction_count"), F.sum("model_anomalies")).first()
    scored = model_jobs.score_current(spark, d, 1)
    assert tuple(totals) == (scored.count(), scored.where("is_model_anomaly = 1").count())
    for r in daily.collect():
        assert r.anomaly_rate_percent == pytest.approx(100 * r.model_anomalies / r.transaction_count, abs=0.005)
