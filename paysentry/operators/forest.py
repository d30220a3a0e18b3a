"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) fitted and applied with Spark.

Fit
    1. Every tree draws from all training rows: a row is a candidate when the hash
       of seed, row and tree lies under a threshold that leaves about ``2 * psi`` rows.
    2. Each tree gets its own candidates only (``groupBy(tree).applyInPandas``), keeps
       the ``psi`` with the smallest hashes and grows in NumPy with a generator seeded
       by (seed, tree), so the same seed gives the same forest for any partitioning.
    3. The model keeps its node table and the contamination cut-off: the
       interpolated (1 - contamination) quantile of the training rows' scores.

Score
    The node table (at most n_trees * (2^(depth+1) - 1) nodes, checked) becomes
    dense per-tree arrays indexed by heap node id, broadcast once. A scalar pandas
    UDF looks the rows of an Arrow batch up in step functions: while all inputs but one
    stay as they are, the path length changes only at the thresholds of that one. Rows
    with rare inputs are walked through all trees a level at a time.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from paysentry import config
from paysentry.schema import TREE_NODES

EULER_GAMMA = 0.5772156649

# Largest node table that is collected and broadcast as one model.
MAX_MODEL_NODES = 5_000_000

# Fewer rows than this are walked through the trees at once.
MIN_LOOKUP_ROWS = 1000
# Memory of the step functions that a worker keeps.
STEP_BYTES = 64 << 20


def average_path_length(m) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


@dataclass
class Forest:
    """Dense arrays of a fitted forest; node k of a tree sits at index k (root 1)."""

    feature: np.ndarray  # int16 [trees, slots]; -1 on leaves and unused slots
    threshold: np.ndarray  # float64 [trees, slots]
    leaf_path: np.ndarray  # float64 [trees, slots]: depth + c(node_size) on leaves
    sample_size: int
    feature_order: tuple[str, ...] = config.FEATURE_ORDER
    max_depth: int = 0
    meta: dict = field(default_factory=dict)
    node_size: np.ndarray | None = None  # int64 [trees, slots]: training rows; 0 on unused slots
    _steps: _StepFunctions | None = field(default=None, repr=False, compare=False)

    @property
    def n_trees(self) -> int:
        return self.feature.shape[0]

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, sample_size: int, feature_order, meta=None) -> Forest:
        """Build from a node table (tree_id, node_id, depth, feature, threshold, node_size, is_leaf)."""
        nodes = nodes.drop_duplicates(subset=["tree_id", "node_id"])
        tree_ids = np.sort(nodes["tree_id"].unique())
        tree_pos = {t: i for i, t in enumerate(tree_ids)}
        slots = int(nodes["node_id"].max()) + 1 if len(nodes) else 2
        depth = int(nodes["depth"].max()) if len(nodes) else 0
        n_trees = len(tree_ids)
        feature = np.full((n_trees, slots), -1, dtype=np.int16)
        threshold = np.zeros((n_trees, slots), dtype=np.float64)
        leaf_path = np.zeros((n_trees, slots), dtype=np.float64)
        rows = nodes["tree_id"].map(tree_pos).to_numpy()
        ids = nodes["node_id"].to_numpy().astype(np.int64)
        is_leaf = nodes["is_leaf"].astype(bool).to_numpy()
        fidx = {name: i for i, name in enumerate(feature_order)}
        f = nodes["feature"].map(lambda x: fidx.get(x, -1) if isinstance(x, str) else -1).to_numpy()
        thr = nodes["threshold"].to_numpy(dtype=np.float64, na_value=np.nan)
        # An internal node whose split feature or threshold is missing or unknown
        # never sends a row left (the comparison is not true): feature 0, threshold -inf.
        broken = ~is_leaf & ((f < 0) | np.isnan(thr))
        f = np.where(is_leaf, -1, np.where(broken, 0, f))
        thr = np.where(broken, -np.inf, np.nan_to_num(thr))
        feature[rows, ids] = f
        threshold[rows, ids] = thr
        lp = nodes["depth"].to_numpy(dtype=np.float64) + average_path_length(nodes["node_size"].to_numpy())
        leaf_path[rows, ids] = np.where(is_leaf, lp, 0.0)
        node_size = np.zeros((n_trees, slots), dtype=np.int64)
        node_size[rows, ids] = nodes["node_size"].to_numpy()
        return cls(feature, threshold, leaf_path, int(sample_size), tuple(feature_order), depth, dict(meta or {}), node_size)

    def _walk_arrays(self):
        """Branch-free step arrays: a leaf keeps its index (multiplier 1, threshold +inf)."""
        if "_walk" not in self.meta:
            leaf = self.feature < 0
            self.meta["_walk"] = (
                np.where(leaf, 0, self.feature).astype(np.int32).ravel(),
                np.where(leaf, np.inf, self.threshold).ravel(),
                np.where(leaf, 1, 2).astype(np.int32).ravel(),
                self.leaf_path.ravel(),
            )
        return self.meta["_walk"]

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean path length per row of x [n, features]; NaN where any input is missing."""
        out = np.full(x.shape[0], np.nan)
        ok = ~np.isnan(x).any(axis=1)
        if not ok.any() or self.n_trees == 0:
            return out
        good = x[ok]
        if len(good) < MIN_LOOKUP_ROWS:
            out[ok] = self.walk(good)
            return out
        if self._steps is None:
            self._steps = _StepFunctions(self, good)
        out[ok] = self._steps.path_lengths(good)
        return out

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_steps": None}  # every worker builds its own

    def walk(self, good: np.ndarray, chunk: int = 4096) -> np.ndarray:
        """Mean path length per row of ``good`` [n, features], which has no missing input.

        Rows advance through all trees one level per step on flat trees-major
        index arrays: next = index * multiplier + (value > threshold), where a
        leaf has multiplier 1 and threshold +inf, so a step is three gathers and
        no branch. Rows go in chunks that keep the index arrays cache-sized.
        """
        feature, threshold, multiplier, leaf_path = self._walk_arrays()
        slots = self.feature.shape[1]
        base = (np.arange(self.n_trees, dtype=np.int64) * slots)[:, None]
        result = np.empty(good.shape[0])
        for start in range(0, good.shape[0], chunk):
            xs = np.ascontiguousarray(good[start : start + chunk].T)  # [features, m]
            m = xs.shape[1]
            values = xs.ravel()
            col = np.arange(m, dtype=np.int64)[None, :]
            idx = np.ones((self.n_trees, m), dtype=np.int64)
            for _ in range(self.max_depth):
                pos = base + idx
                idx = idx * multiplier[pos] + (values[feature[pos] * m + col] > threshold[pos])
            result[start : start + m] = leaf_path[base + idx].mean(axis=0)
        return result

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(mean path length, isolation score 2^(-h / c(psi)))."""
        h = self.path_lengths(x)
        c = float(average_path_length([self.sample_size])[0])
        s = np.power(2.0, -h / c) if c > 0 else np.where(np.isnan(h), np.nan, 1.0)
        return h, s


class _StepFunctions:
    """Path lengths by one input, the ``axis``, for each frequent combination of the others.

    The axis is the input with the most different values in the first rows. A combination
    gets its function once it has come up as often as a tree can have thresholds, because
    building one takes about as long as walking that many rows. Once their memory is
    used up, rows with further combinations are walked.
    """

    def __init__(self, forest: Forest, rows: np.ndarray):
        self.forest = forest
        self.axis = int(np.argmax([len(np.unique(column)) for column in rows.T]))
        self.others = [i for i in range(rows.shape[1]) if i != self.axis]
        cuts = [np.sort(t[f == self.axis]) for f, t in zip(forest.feature, forest.threshold, strict=True)]
        self.cuts = np.unique(np.concatenate(cuts))
        # A value up to a cut and above the one before takes the same way as the cut itself.
        self.stops = np.full((forest.n_trees, max(map(len, cuts)) + 1), np.inf)
        self.widths = []
        for own, stops in zip(cuts, self.stops, strict=True):
            stops[: len(own)] = own
            self.widths.append(np.diff(np.searchsorted(self.cuts, own), prepend=-1, append=len(self.cuts)))
        self.functions = np.empty((STEP_BYTES // (8 * (len(self.cuts) + 1)), len(self.cuts) + 1))
        self.places: dict[bytes, int] = {}
        self.met: dict[bytes, int] = {}

    def _build(self, row: np.ndarray) -> np.ndarray:
        """Mean path length between all cuts of the axis, the other inputs being those of ``row``."""
        feature, threshold, multiplier, leaf_path = self.forest._walk_arrays()
        base = (np.arange(self.forest.n_trees) * self.forest.feature.shape[1])[:, None]
        idx = np.ones(self.stops.shape, dtype=np.int64)
        for _ in range(self.forest.max_depth):
            pos = base + idx
            split = feature[pos]
            idx = idx * multiplier[pos] + (np.where(split == self.axis, self.stops, row[split]) > threshold[pos])
        total = np.zeros(len(self.cuts) + 1)
        for path, widths in zip(leaf_path[base + idx], self.widths, strict=True):
            total += np.repeat(path[: len(widths)], widths)
        return total / self.forest.n_trees

    def _place(self, row: np.ndarray, count: int) -> int:
        """Where the function for the other inputs of ``row`` is kept; -1 if there is none."""
        key = row[self.others].tobytes()
        place = self.places.get(key, -1)
        if place < 0 and len(self.places) < len(self.functions):
            if len(self.met) >= 100_000:
                self.met.clear()
            self.met[key] = self.met.get(key, 0) + count
            if self.met[key] >= self.stops.shape[1]:
                place = self.places[key] = len(self.places)
                self.functions[place] = self._build(row)
        return place

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        kind = np.zeros(len(x), dtype=np.int64)
        for i in self.others:
            values, _ = pd.factorize(x[:, i])
            kind, _ = pd.factorize(kind * (values.max() + 1) + values)
        counts = np.bincount(kind)
        first = np.empty(len(counts), dtype=np.int64)
        first[kind[::-1]] = np.arange(len(x))[::-1]
        places = np.array([self._place(x[i], int(n)) for i, n in zip(first, counts, strict=True)])[kind]
        out = np.empty(len(x))
        known = places >= 0
        out[known] = self.functions[places[known], np.searchsorted(self.cuts, x[known, self.axis])]
        if not known.all():
            out[~known] = self.forest.walk(x[~known])
        return out


SCORE_TYPE = StructType(
    [StructField("mean_path_length", DoubleType()), StructField("isolation_score", DoubleType())]
)


def isolation_score_column(spark: SparkSession, forest: Forest, inputs: list[Column] | None = None) -> Column:
    """A struct column (mean_path_length, isolation_score) computed by a vectorised UDF.

    ``inputs`` are the model's inputs in its feature order; by default the columns
    named in ``forest.feature_order``. The forest arrays travel once per executor
    as a broadcast variable.
    """
    shared = spark.sparkContext.broadcast(forest)
    cols = inputs if inputs is not None else [F.col(c).cast("double") for c in forest.feature_order]

    @F.pandas_udf(SCORE_TYPE)
    def _score(*series: pd.Series) -> pd.DataFrame:
        x = np.column_stack([s.to_numpy(dtype=np.float64, na_value=np.nan) for s in series])
        h, s = shared.value.scores(x)
        return pd.DataFrame({"mean_path_length": h, "isolation_score": s})

    return _score(*cols)


# --- Fitting ----------------------------------------------------------------------


def _grow_tree(x: np.ndarray, max_depth: int, rng: np.random.Generator) -> list[tuple]:
    """Grow one tree on x [psi, features]; return (node_id, depth, feature, threshold, size, leaf)."""
    out = []
    stack = [(1, 0, np.arange(x.shape[0]))]
    while stack:
        node, depth, members = stack.pop()
        sub = x[members]
        size = len(members)
        if depth >= max_depth or size <= 1:
            out.append((node, depth, -1, None, size, True))
            continue
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if len(varying) == 0:
            out.append((node, depth, -1, None, size, True))
            continue
        f = int(varying[rng.integers(len(varying))])
        t = float(rng.uniform(lo[f], hi[f]))
        left = sub[:, f] <= t
        out.append((node, depth, f, t, size, False))
        stack.append((2 * node + 1, depth + 1, members[~left]))
        stack.append((2 * node, depth + 1, members[left]))
    return out


def row_key(seed: int, columns: Sequence[str]) -> Column:
    """What tells rows apart when trees draw them: a hash of ``columns`` for this seed."""
    return F.xxhash64(F.lit(seed), *columns)


# Hashes are compared within this range, a power of two, so that even a tiny share of the rows can be drawn.
DRAW_RANGE = 1 << 62


def draw_threshold(n: int, psi: int) -> int:
    """Hashes below it, out of DRAW_RANGE, leave at least ``psi`` of ``n`` rows, with ten standard deviations to spare."""
    return min(DRAW_RANGE, int((psi + 10 * math.sqrt(psi) + 100) * DRAW_RANGE) // n)


@dataclass
class IsolationForestModel:
    """A fitted forest: its node table, its dense arrays and its score cut-off."""

    forest: Forest
    nodes: pd.DataFrame
    n_trees: int
    sample_size: int
    max_depth: int
    contamination: float
    score_offset: float | None
    seed: int
    training_rows: int

    def nodes_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes, TREE_NODES)

    def model_row(self, spark: SparkSession, model_id: int = 1) -> DataFrame:
        from paysentry.schema import FOREST_MODELS

        row = (
            int(model_id),
            int(self.n_trees),
            int(self.sample_size),
            int(self.max_depth),
            float(self.contamination),
            None if self.score_offset is None else float(self.score_offset),
            int(self.seed),
            list(self.forest.feature_order),
            _dt.datetime.now().replace(microsecond=0),
        )
        return spark.createDataFrame([row], FOREST_MODELS)


class IsolationForest:
    """Estimator: ``IsolationForest(...).fit(rows)`` -> :class:`IsolationForestModel`.

    ``rows`` must carry the five model inputs; rows with any NULL input are left
    out of fitting. Rows that agree in every column are drawn together; give them
    a column that tells them apart if there are many.
    """

    def __init__(
        self,
        n_trees: int = config.N_TREES,
        max_samples: int = config.MAX_SAMPLE_SIZE,
        contamination: float = config.CONTAMINATION,
        seed: int = config.SEED,
        feature_order=config.FEATURE_ORDER,
    ):
        self.n_trees = int(n_trees)
        self.max_samples = int(max_samples)
        self.contamination = float(contamination)
        self.seed = int(seed)
        self.feature_order = tuple(feature_order)

    def training_rows(self, rows: DataFrame) -> DataFrame:
        cond = F.lit(True)
        for c in self.feature_order:
            cond = cond & F.col(c).isNotNull()
        return rows.where(cond)

    def tree_samples(self, train: DataFrame, n: int, psi: int, key: Column | None = None) -> DataFrame:
        """For every tree, slightly more than ``psi`` of the ``n`` training rows.

        A row is drawn for a tree when their common hash lies under a threshold, so
        trees draw independently, each from all rows. The threshold leaves a margin of
        ten standard deviations; ``fit`` takes the ``psi`` rows with the smallest ``_key``.
        """
        below = F.lit(draw_threshold(n, psi))
        drawn = train.select(
            (row_key(self.seed, train.columns) if key is None else key).alias("_row"),
            *[F.col(c).cast("double").alias(c) for c in self.feature_order],
        ).select(F.explode(F.sequence(F.lit(0), F.lit(self.n_trees - 1))).alias("_tree"), "*")
        # A plain filter is compiled with the scan, so a row's many hashes cost little.
        drawn = drawn.where(F.xxhash64("_row", "_tree").bitwiseAND(F.lit(DRAW_RANGE - 1)) < below)
        return drawn.withColumn("_key", F.xxhash64("_row", "_tree")).drop("_row")

    def fit(self, rows: DataFrame, training_count: int | None = None, key: Column | None = None) -> IsolationForestModel:
        """Fit on ``rows``; ``key`` is their stored ``row_key``, by default that of all their columns."""
        train = self.training_rows(rows)
        n = training_count if training_count is not None else train.count()
        if n == 0:
            raise ValueError("no training rows: every row has a missing model input")
        psi = min(self.max_samples, n)
        max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
        features, seed, n_trees = list(self.feature_order), self.seed, self.n_trees

        def grow(sample: pd.DataFrame) -> pd.DataFrame:
            tree = int(sample["_tree"].iloc[0])
            x = sample.sort_values(["_key", *features])[features].to_numpy(dtype=np.float64)[:psi]
            rng = np.random.default_rng([int(seed) & 0xFFFFFFFF, tree])
            rows = [
                (tree, node, depth, features[f] if f >= 0 else None, threshold, size, leaf)
                for node, depth, f, threshold, size, leaf in _grow_tree(x, max_depth, rng)
            ]
            return pd.DataFrame(rows, columns=TREE_NODES.names)

        # The samples are small, but growing their trees is work for every core.
        samples = self.tree_samples(train, n, psi, key).repartition(rows.sparkSession.sparkContext.defaultParallelism, "_tree")
        nodes_df = samples.groupBy("_tree").applyInPandas(grow, TREE_NODES)
        limit = n_trees * (2 ** (max_depth + 1) - 1)
        nodes = nodes_df.toPandas()
        if len(nodes) > min(limit, MAX_MODEL_NODES):
            raise ValueError(f"forest has {len(nodes)} nodes, above the bound {limit}")
        nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
        forest = Forest.from_nodes(nodes, psi, self.feature_order, {"seed": seed})
        return IsolationForestModel(forest, nodes, n_trees, psi, max_depth, self.contamination, None, seed, n)


def load_forest(spark: SparkSession, models: DataFrame, nodes: DataFrame, model_id: int) -> tuple[Forest, dict]:
    """Read one model's settings and trees from the model and node tables.

    The node count is checked against the model's own bound before the nodes
    are collected and broadcast.
    """
    row = models.where(F.col("model_id") == model_id).first()
    if row is None:
        raise KeyError(f"model {model_id} not found")
    meta = row.asDict()
    bound = int(meta["n_trees"]) * (2 ** (int(meta["max_depth"]) + 1) - 1)
    mine = nodes.where(F.col("model_id") == model_id).dropDuplicates(["tree_id", "node_id"])
    count = mine.count()
    if count > min(bound, MAX_MODEL_NODES):
        raise ValueError(f"model {model_id} has {count} nodes, above its bound {bound}")
    pdf = mine.drop("model_id").toPandas()
    trees = pdf["tree_id"].nunique()
    if trees != int(meta["n_trees"]):
        raise ValueError(f"model {model_id} has {trees} stored trees of {meta['n_trees']}")
    forest = Forest.from_nodes(pdf, int(meta["sample_size"]), tuple(meta["feature_order"]), meta)
    return forest, meta
