"""Spending levels, the clustered table layout and the promotion of a refitted forest."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysentry.operators import levels
from paysentry.plans import customer_jobs, fit_jobs, model_jobs, table_jobs
from paysentry.schema import PAYMENTS, SCORED_COLUMNS
from paysentry.sources import tables


def plain_cost(values, starts):
    ends = [*starts[1:], len(values)]
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(starts, ends, strict=True)) + 8 * (len(starts) - 1)


def least_cost(values):
    @cache
    def of(n):
        costs = [plain_cost(values[:n], [0])]
        costs += [of(k) + 8 + plain_cost(values[k:n], [0]) for k in range(7, n - 6)]
        return min(costs)

    return of(len(values))


@pytest.mark.parametrize("seed", range(12))
def test_runs_have_the_least_cost(seed):
    draw = np.random.default_rng(seed)
    n = int(draw.integers(1, 70))
    values = draw.normal(3, 0.8, n) + np.repeat(draw.normal(0, 2, 10), 7)[:n]
    starts = levels.steady_runs(values)
    assert min(np.diff([*starts, n]), default=n) >= 7 or starts == [0]
    assert plain_cost(values, starts) == pytest.approx(least_cost(values) if n >= 14 else plain_cost(values, [0]), abs=1e-9)


def test_a_lasting_change_is_found_and_one_purchase_is_not(spark):
    start = datetime(2026, 1, 1, 9)
    amounts = {"moved": [20.0] * 20 + [400.0] * 20, "once": [20.0] * 20 + [9000.0] + [20.0] * 19, "": [1.0] * 20 + [900.0] * 20}
    rows = [
        (f"{who}{i}", who, a, 9, "DE", "travel", 0, start + timedelta(days=i), start, None) for who, own in amounts.items() for i, a in enumerate(own)
    ]
    found = levels.spending_level_changes(spark.createDataFrame(rows, PAYMENTS)).collect()
    assert [(r["customer_id"], str(r["change_date"])) for r in found] == [("moved", "2026-01-21")]
    assert (found[0]["level_before"], found[0]["level_after"]) == (pytest.approx(20), pytest.approx(400))


def test_level_changes_on_the_feed_match_a_plain_loop(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = model_jobs.current_payments(spark, d).where("customer_id != '' and booked_at is not null and amount_eur > 0")
    table = rows.select("customer_id", F.to_date("booked_at").alias("day"), "amount_eur").toPandas()
    expected = set()
    for who, own in table.groupby("customer_id"):
        days = own.groupby("day")["amount_eur"].sum().sort_index()
        expected |= {(who, days.index[i]) for i in levels.steady_runs(np.log(days.to_numpy()))[1:]}
    found = customer_jobs.spending_level_changes(spark, d)
    assert {(r[0], r[1]) for r in found.collect()} == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_searches_read_few_files(spark, data_root, scratch, folder):
    d = f"{data_root}/{folder}"
    files = table_jobs.clustered_scored_table(spark, d, out_dir=scratch).collect()
    table = spark.read.parquet(f"{scratch}/scored_payments")
    plain = table_jobs.score_payments_given_model(spark, d)
    assert sorted(map(tuple, table.select(*SCORED_COLUMNS).collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    sizes = [f["row_count"] for f in files]
    assert sum(sizes) == table.count() and len(files) <= 64
    if folder == "odd":
        return
    assert max(sizes) <= 2 * np.mean(sizes)
    for column, first, last in (("booking_date", "first_date", "last_date"), ("customer_id", "first_customer", "last_customer")):
        wanted = [r[0] for r in table.where(F.col(column).isNotNull()).select(column).distinct().collect()]
        assert np.mean([sum(f[first] is not None and f[first] <= w <= f[last] for f in files) for w in wanted]) <= 24


def test_the_best_model_is_promoted_and_kept(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    rows = fit_jobs.refit_and_promote(spark, d, out_dir=scratch).collect()
    assert [r["model_id"] for r in rows] == [1, 2, 3] and len({r["evaluated_rows"] for r in rows}) == 1
    best = max(rows, key=lambda r: r["ranking_quality"])
    assert [r["model_id"] for r in rows if r["is_promoted"]] == [best["model_id"]] and rows[2]["ranking_quality"] >= 0.95
    assert spark.read.parquet(f"{scratch}/promoted_model").first()[0] == best["model_id"]
    kept = tables.forest_nodes(spark, scratch).where("model_id < 3")
    assert kept.exceptAll(tables.forest_nodes(spark, d)).count() == 0 and kept.count() == tables.forest_nodes(spark, d).count()
    assert model_jobs.score_current(spark, d, 1).count() > 0 and model_jobs.model(spark, scratch, 3)[0].n_trees == 200
