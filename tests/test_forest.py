"""Isolation forest: node-table laws, partition independence, scoring of a literal forest."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paysentry.functions.features import add_features
from paysentry.operators.forest import Forest, IsolationForest, average_path_length
from paysentry.operators.scoring import with_isolation_scores
from paysentry.sources import tables


@pytest.fixture(scope="module")
def featured(spark, data_root):
    return add_features(tables.payments(spark, f"{data_root}/sf0.001"))


def _nodes(model):
    return model.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)


def test_average_path_length():
    assert list(average_path_length([1, 2, 3])) == pytest.approx([0.0, 1.0, 1.207392], abs=1e-6)
    assert float(average_path_length([256])[0]) == pytest.approx(10.244770, abs=1e-5)


def test_node_table_laws(featured):
    model = IsolationForest(n_trees=20, seed=3).fit(featured)
    nodes = _nodes(model)
    psi = model.sample_size
    assert psi == 256 and model.max_depth == 8
    roots = nodes[nodes.node_id == 1]
    assert len(roots) == 20 and (roots.node_size == psi).all()
    assert nodes.depth.max() <= math.ceil(math.log2(psi))
    by_key = nodes.set_index(["tree_id", "node_id"])
    for (t, k), row in by_key[~by_key.is_leaf].iterrows():
        assert by_key.loc[(t, 2 * k)].node_size + by_key.loc[(t, 2 * k + 1)].node_size == row.node_size
    leaves = nodes[nodes.is_leaf]
    assert leaves.groupby("tree_id").node_size.sum().eq(psi).all()
    assert leaves.feature.isna().all() and leaves.threshold.isna().all()


def test_same_seed_same_forest_for_any_partitioning(featured):
    a = _nodes(IsolationForest(n_trees=10, seed=5).fit(featured.repartition(7)))
    b = _nodes(IsolationForest(n_trees=10, seed=5).fit(featured.coalesce(1)))
    pd.testing.assert_frame_equal(a, b)
    c = _nodes(IsolationForest(n_trees=10, seed=6).fit(featured))
    assert not a.equals(c)


def test_identical_rows_score_one_half(spark):
    rows = spark.createDataFrame([(1.0, 3.0, 0.0, 1.0, 0.0)] * 50, "amount_log double, transaction_hour double, "
                                 "is_night_transaction double, is_foreign_country double, is_unusual_category double")
    model = IsolationForest(n_trees=5, seed=1).fit(rows)
    scores = [r.isolation_score for r in with_isolation_scores(rows, model.forest).collect()]
    assert scores == pytest.approx([0.5] * 50)


def test_literal_forest_scoring(spark):
    # One tree: root splits amount_log at 2.0; left child is a leaf of 3 rows, right a leaf of 1.
    nodes = pd.DataFrame(
        {
            "tree_id": [0, 0, 0],
            "node_id": [1, 2, 3],
            "depth": [0, 1, 1],
            "feature": ["amount_log", None, None],
            "threshold": [2.0, None, None],
            "node_size": [4, 3, 1],
            "is_leaf": [False, True, True],
        }
    )
    forest = Forest.from_nodes(nodes, 4, ("amount_log", "transaction_hour", "is_night_transaction",
                                          "is_foreign_country", "is_unusual_category"))
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0), (None, 1.0)], "amount_log double, transaction_hour double")
    df = df.withColumns({c: F.lit(0.0) for c in ("is_night_transaction", "is_foreign_country", "is_unusual_category")})
    got = [(r.mean_path_length, r.isolation_score) for r in with_isolation_scores(df, forest).collect()]
    c4 = float(average_path_length([4])[0])
    left = 1 + float(average_path_length([3])[0])
    assert got[0] == pytest.approx((left, 2 ** (-left / c4)))
    assert got[1] == pytest.approx((left, 2 ** (-left / c4)))
    assert got[2] == pytest.approx((1.0, 2 ** (-1.0 / c4)))
    assert got[3] == (None, None)


def test_scorer_matches_naive_walk(spark, data_root):
    from paysentry.plans.model_jobs import model

    forest, _ = model(spark, f"{data_root}/sf0.001", 2)
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.uniform(-1, 10, 300), rng.integers(-1, 25, 300), rng.integers(0, 2, (300, 3))]).astype(float)
    fast = forest.path_lengths(x)
    naive = []
    for row in x:
        hs = []
        for t in range(forest.n_trees):
            k = 1
            while forest.feature[t, k] >= 0:
                k = 2 * k + (row[forest.feature[t, k]] > forest.threshold[t, k])
            hs.append(forest.leaf_path[t, k])
        naive.append(np.mean(hs))
    assert fast == pytest.approx(naive)


def test_split_with_missing_threshold_sends_rows_right(spark):
    nodes = pd.DataFrame(
        {
            "tree_id": [0, 0, 0],
            "node_id": [1, 2, 3],
            "depth": [0, 1, 1],
            "feature": ["amount_log", None, None],
            "threshold": [None, None, None],
            "node_size": [4, 3, 1],
            "is_leaf": [False, True, True],
        }
    )
    order = ("amount_log", "transaction_hour", "is_night_transaction", "is_foreign_country", "is_unusual_category")
    forest = Forest.from_nodes(nodes, 4, order)
    h = forest.path_lengths(np.array([[-5.0, 1, 0, 0, 0], [50.0, 1, 0, 0, 0]]))
    assert list(h) == [1.0, 1.0]


def _random_forest_and_rows(spark, data_root):
    from paysentry.plans.model_jobs import model

    forest, _ = model(spark, f"{data_root}/sf0.001", 2)
    rng = np.random.default_rng(1)
    hours = np.where(rng.random(9000) < 0.99, rng.integers(8, 12, 9000), rng.integers(-500, 500, 9000))
    x = np.column_stack([rng.uniform(-1, 10, 9000), hours, rng.integers(0, 2, (9000, 3))]).astype(float)
    x[::100, 0] = rng.choice(forest.threshold[forest.feature == 0], 90)  # exactly on a threshold
    x[5, 1] = np.nan
    return forest, x


def test_frequent_inputs_are_looked_up_and_rare_ones_walked(spark, data_root, monkeypatch):
    forest, x = _random_forest_and_rows(spark, data_root)
    known = ~np.isnan(x).any(axis=1)
    expected = forest.walk(x[known])
    walked, walk = [], Forest.walk
    monkeypatch.setattr(Forest, "walk", lambda self, rows: walked.append(len(rows)) or walk(self, rows))
    found = forest.path_lengths(x)
    assert np.isnan(found[5]) and (found[known] == expected).all()
    assert 0 < sum(walked) < 200


def test_lookup_without_memory_for_functions_walks_all_rows(spark, data_root, monkeypatch):
    forest, x = _random_forest_and_rows(spark, data_root)
    monkeypatch.setattr("paysentry.operators.forest.STEP_BYTES", 0)
    known = ~np.isnan(x).any(axis=1)
    assert (forest.path_lengths(x)[known] == forest.walk(x[known])).all()


def test_rows_are_drawn_for_trees_by_compiled_code(featured):
    """Interpreted, the hashes of every row with every tree take longer than scoring."""
    drawn = IsolationForest(n_trees=20, seed=3).tree_samples(featured, 1000, 256)
    assert "lambda" not in drawn._jdf.queryExecution().executedPlan().toString()
