"""How much each model input adds to or takes from a payment's path length.

An input's contribution is its Shapley value: the mean change of the expected path length
when the input becomes known, over all orders in which the inputs can become known. While
an input is unknown, a split on it passes on the mean of both sides, weighted by training rows.

A leaf is a box over the inputs. Its part of every Shapley value depends only on which sides of
the box hold the payment. Once all inputs but one are fixed, the sum over all leaves is
therefore a step function of the last one. These functions are built once for each
combination of the other inputs, which take few values, and each row is then looked up.
"""

from __future__ import annotations

from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.operators.forest import Forest

MAX_TABLES = 4096  # step functions kept by a worker at a time


class PathContributions:
    """Expected path length, its Shapley values by input, and the full path length."""

    def __init__(self, forest: Forest):
        feature, size = forest.feature.astype(int), forest.node_size
        trees, slots = feature.shape
        n = len(forest.feature_order)
        low = np.full((trees, slots, n), -np.inf)
        high = np.full((trees, slots, n), np.inf)
        share = np.ones((trees, slots, n))  # of the training rows that splits on the input send this way
        for node in range(1, slots // 2):
            own = np.flatnonzero(feature[:, node] >= 0)
            split, cut = feature[own, node], forest.threshold[own, node]
            for child in (2 * node, 2 * node + 1):
                for box in (low, high, share):
                    box[own, child] = box[own, node]
                share[own, child, split] *= size[own, child] / (size[own, 2 * node] + size[own, 2 * node + 1])
            high[own, 2 * node, split] = np.minimum(high[own, 2 * node, split], cut)
            low[own, 2 * node + 1, split] = np.maximum(low[own, 2 * node + 1, split], cut)
        leaves = (feature < 0) & (size > 0)
        self.low, self.high, self.share = low[leaves].T, high[leaves].T, share[leaves].T
        self.path = forest.leaf_path[leaves] / trees
        self.cuts = [np.unique(np.concatenate([a[np.isfinite(a)], b[np.isfinite(b)]])) for a, b in zip(self.low, self.high, strict=True)]
        self.axis = int(np.argmax([len(c) for c in self.cuts])) if n else 0
        self.tables: dict[tuple[int, ...], np.ndarray] = {}

    def _leaf_values(self, inside: np.ndarray) -> np.ndarray:
        """Each leaf's part of all results, given which of its sides hold the payment."""
        n = len(inside)
        values = [self.path * np.prod(self.share, axis=0)]
        for own in range(n):
            others = [i for i in range(n) if i != own]
            total = np.zeros(len(self.path))
            for k in range(n):
                weight = factorial(k) * factorial(n - 1 - k) / factorial(n)
                for known in combinations(others, k):
                    part = np.full(len(self.path), weight)
                    for i in others:
                        part = part * (inside[i] if i in known else self.share[i])
                    total += part
            values.append(self.path * total * (inside[own] - self.share[own]))
        return np.stack([*values, self.path * np.prod(inside, axis=0)])

    def _table(self, steps: tuple[int, ...], row: np.ndarray) -> np.ndarray:
        """Results between all cuts of the axis, the other inputs being those of ``row``."""
        if steps not in self.tables:
            if len(self.tables) >= MAX_TABLES:
                self.tables.clear()
            inside = ((self.low < row[:, None]) & (row[:, None] <= self.high)).astype(float)
            inside[self.axis] = 0
            outside = self._leaf_values(inside)
            inside[self.axis] = 1
            gain = self._leaf_values(inside) - outside
            cuts = self.cuts[self.axis]
            # A value above the lower side and up to the higher one lies in the leaf's box.
            first = np.searchsorted(cuts, self.low[self.axis], "right")
            last = np.where(self.high[self.axis] > -np.inf, np.searchsorted(cuts, self.high[self.axis], "left") + 1, 0)
            places = len(cuts) + 2
            change = [np.bincount(first, g, places) - np.bincount(np.maximum(first, last), g, places) for g in gain]
            self.tables[steps] = outside.sum(axis=1)[:, None] + np.cumsum(change, axis=1)
        return self.tables[steps]

    def of(self, x: np.ndarray) -> np.ndarray:
        """Results [rows, inputs + 2] for inputs x [rows, inputs]; NaN where an input is missing."""
        out = np.full((len(x), x.shape[1] + 2), np.nan)
        known = np.flatnonzero(~np.isnan(x).any(axis=1))
        if not len(known):
            return out
        steps = np.stack([np.searchsorted(cuts, x[known, i], "left") for i, cuts in enumerate(self.cuts)], axis=1)
        place = steps[:, self.axis].copy()
        steps[:, self.axis] = 0
        kinds, first, kind = np.unique(steps, axis=0, return_index=True, return_inverse=True)
        for k, own in enumerate(kinds):
            rows = np.flatnonzero(kind.ravel() == k)
            out[known[rows]] = self._table(tuple(own.tolist()), x[known[first[k]]])[:, place[rows]].T
        return out


def with_contributions(rows: DataFrame, forest: Forest) -> DataFrame:
    """Add expected_path_length, mean_path_length and ``<input>_contribution`` for every model input.

    The expected length plus the contributions equals the mean path length. Negative
    contributions make the payment more suspicious. NULL where a model input is.
    """
    names = ["expected_path_length", *[f"{f}_contribution" for f in forest.feature_order], "mean_path_length"]
    shared = rows.sparkSession.sparkContext.broadcast(PathContributions(forest))

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def contributions(*inputs: pd.Series) -> pd.DataFrame:
        x = np.column_stack([s.to_numpy(dtype=np.float64, na_value=np.nan) for s in inputs])
        return pd.DataFrame(shared.value.of(x), columns=names)

    found = rows.withColumn("_found", contributions(*[F.col(f).cast("double") for f in forest.feature_order]))
    return found.select(*rows.columns, *[F.nanvl(f"_found.{n}", F.lit(None)).alias(n) for n in names])
