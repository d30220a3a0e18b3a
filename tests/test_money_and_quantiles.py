"""Exact rounding helpers and the distributed exact quantile."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysentry.functions.money import half_up_div, mean_money, rate_percent, ratio_2dp
from paysentry.functions.quantile import exact_quantiles


def test_half_up_division(spark):
    rows = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (-7, 3), (1, 0)], "a long, b long")
    got = [r[0] for r in rows.select(half_up_div("a", "b")).collect()]
    assert got == [3, -3, 2, -2, None]


def test_money_and_rates(spark):
    row = spark.createDataFrame([(128187, 2, 1, 3)], "c long, n long, a long, m long").select(
        mean_money("c", "n"), rate_percent("a", "m"), ratio_2dp(F.lit(500000 * 5), F.lit(510000))
    ).first()
    assert tuple(row) == (640.94, 33.33, 4.9)


@pytest.mark.parametrize("bins", [2, 16, 2048])
def test_exact_quantiles_match_numpy(spark, bins):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.lognormal(3, 1, 3000).round(2), np.full(500, 12.5), [-3.0, 1e5]])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    qs = [0.0, 0.03, 0.5, 0.97, 1.0]
    n, got = exact_quantiles(df, "x", qs, bins=bins)
    assert n == len(values)
    assert got == pytest.approx(list(np.quantile(values, qs)), rel=1e-12)


def test_exact_quantiles_empty(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", [0.5]) == (0, [None])


def test_grouped_exact_quantile_matches_numpy(spark):
    from paysentry.functions.quantile import grouped_exact_quantile

    rng = np.random.default_rng(3)
    rows = [(g, float(round(v, 2))) for g in range(4) for v in rng.lognormal(3, 1, 50 + 37 * g)]
    rows += [(9, 7.5), (9, None)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: (r.n, r.quantile) for r in grouped_exact_quantile(df, "g", "x", 0.97).collect()}
    for g in range(4):
        vals = [v for k, v in rows if k == g]
        assert got[g] == (len(vals), pytest.approx(float(np.quantile(vals, 0.97)), rel=1e-12))
    assert got[9] == (1, 7.5)


def test_suggested_shuffle_partitions():
    from paysentry.session import suggested_shuffle_partitions

    assert suggested_shuffle_partitions(0) == 8
    assert suggested_shuffle_partitions(100 * 1024**4) == 409600
