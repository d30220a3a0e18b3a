"""Contributions of model inputs, and probabilities learnt from labels, against plain versions."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paysentry.operators import calibration
from paysentry.operators.attribution import PathContributions
from paysentry.operators.forest import DRAW_RANGE, Forest, average_path_length, draw_threshold
from paysentry.plans import model_jobs, scored_reports
from paysentry.sources import tables


def plain_value(nodes, node, row, known):
    """Expected path length of one tree when only the inputs in ``known`` are known."""
    n = nodes[node]
    if n["is_leaf"]:
        return n["depth"] + float(average_path_length([n["node_size"]])[0])
    left, right = 2 * node, 2 * node + 1
    if n["feature"] in known:
        return plain_value(nodes, left if row[n["feature"]] <= n["threshold"] else right, row, known)
    a, b = nodes[left]["node_size"], nodes[right]["node_size"]
    return (a * plain_value(nodes, left, row, known) + b * plain_value(nodes, right, row, known)) / (a + b)


def plain_contributions(trees, row, names):
    value = lambda known: np.mean([plain_value(nodes, 1, row, frozenset(known)) for nodes in trees])
    values = {frozenset(s): value(s) for order in permutations(names) for s in (order[:k] for k in range(len(names) + 1))}
    orders = list(permutations(names))
    parts = [np.mean([values[frozenset(o[: o.index(f) + 1])] - values[frozenset(o[: o.index(f)])] for o in orders]) for f in names]
    return [values[frozenset()], *parts, values[frozenset(names)]]


def test_contributions_equal_all_orders(spark, data_root):
    d = f"{data_root}/sf0.001"
    table = tables.forest_nodes(spark, d).where("model_id = 1 and tree_id < 4").toPandas().drop(columns="model_id")
    names = ("amount_log", "transaction_hour", "is_night_transaction", "is_foreign_country", "is_unusual_category")
    trees = [t.set_index("node_id").to_dict("index") for _, t in table.groupby("tree_id")]
    draw = np.random.default_rng(2)
    x = np.column_stack([draw.normal(3.5, 2, 12), draw.integers(-1, 25, 12), *draw.integers(0, 2, (3, 12))]).astype(float)
    on_cuts = table[table["feature"] == "amount_log"]["threshold"].to_numpy()[:3]
    x[:3, 0] = on_cuts
    found = PathContributions(Forest.from_nodes(table, 256, names)).of(np.vstack([x, [[np.nan] * 5]]))
    expected = [plain_contributions(trees, dict(zip(names, row, strict=True)), names) for row in x]
    np.testing.assert_allclose(found[:-1], expected, atol=1e-9)
    assert np.isnan(found[-1]).all()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_contributions_add_up_to_the_path_length(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    found = model_jobs.score_contributions(spark, d).toPandas().set_index("transaction_id")
    assert found.notna().all().all() and found.index.is_unique
    parts = [c for c in found.columns if c != "mean_path_length"]
    np.testing.assert_allclose(found[parts].sum(axis=1), found["mean_path_length"], atol=1e-9)
    current = model_jobs.current_payments(spark, d).select("transaction_id", "received_at").distinct()
    scores = model_jobs.isolation_scores(spark, d).join(current, ["transaction_id", "received_at"]).where("mean_path_length is not null")
    scores = scores.groupBy("transaction_id").agg(F.collect_set("mean_path_length").alias("all")).toPandas().set_index("transaction_id")
    assert set(scores.index) >= set(found.index)
    assert all(min(abs(h - x) for x in scores.loc[i, "all"]) < 1e-9 for i, h in found["mean_path_length"].items())


def plain_isotonic(counts):
    """Largest over starts of the smallest over ends of the mean label: the fitted value, from its definition."""
    n, k = counts["row_count"].to_numpy(float), counts["labelled_rows"].to_numpy(float)
    rows, hits = np.append(0, n.cumsum()), np.append(0, k.cumsum())
    mean = lambda a, b: (hits[b] - hits[a]) / (rows[b] - rows[a])
    return [max(min(mean(a, b) for b in range(i + 1, len(n) + 1)) for a in range(i + 1)) for i in range(len(n))]


def test_probabilities_equal_the_definition(spark):
    draw = np.random.default_rng(4)
    score = np.round(draw.normal(0, 0.03, 1500), 2)
    label = (draw.random(1500) < 1 / (1 + np.exp(-60 * score))).astype(int)
    rows = pd.DataFrame({"anomaly_score": np.append(score, [-0.0, 0.0]), "is_synthetic_anomaly": np.append(label, [1, 0])})
    found = calibration.anomaly_probabilities(spark.createDataFrame(rows)).toPandas().sort_values("anomaly_score")
    assert found["anomaly_score"].is_unique and found["row_count"].sum() == len(rows)
    np.testing.assert_allclose(found["probability"], plain_isotonic(found), atol=1e-12)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_probabilities_rise_and_keep_the_total(spark, data_root, folder):
    found = scored_reports.anomaly_probabilities(spark, f"{data_root}/{folder}").toPandas().sort_values("anomaly_score")
    assert found["probability"].is_monotonic_increasing and found["probability"].between(0, 1).all()
    assert (found["row_count"] * found["probability"]).sum() == pytest.approx(found["labelled_rows"].sum())


def test_no_scores_give_no_probabilities(spark):
    none = spark.createDataFrame([], "anomaly_score double, is_synthetic_anomaly int")
    assert calibration.anomaly_probabilities(none).collect() == []


@pytest.mark.parametrize("n", [1, 300, 10**6, 10**13])
def test_trees_draw_from_tables_of_any_size(n):
    drawn = draw_threshold(n, min(256, n)) / DRAW_RANGE * n
    assert min(n, 256) <= drawn <= min(n, 600)
