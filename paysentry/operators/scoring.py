"""From model inputs to the scored table: isolation score, signed score, labels, reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry import config
from paysentry.functions.explain import explanation
from paysentry.functions.features import add_features
from paysentry.operators.forest import Forest, isolation_score_column
from paysentry.schema import SCORED_COLUMNS


def with_isolation_scores(df: DataFrame, forest: Forest, prefix: str = "") -> DataFrame:
    """Append mean_path_length and isolation_score (NULL when a model input is NULL)."""
    s = isolation_score_column(df.sparkSession, forest)
    return (
        df.withColumn("_iso", s)
        .withColumns(
            {
                f"{prefix}mean_path_length": F.col("_iso.mean_path_length"),
                f"{prefix}isolation_score": F.col("_iso.isolation_score"),
            }
        )
        .drop("_iso")
    )


def centred(isolation_score: Column, offset: float | Column | None) -> Column:
    """isolation_score - offset: positive means more isolated than the cut-off."""
    o = offset if isinstance(offset, Column) else F.lit(offset).cast("double")
    return (isolation_score - o).cast("double")


def prediction(anomaly_score: Column) -> Column:
    """-1 when the signed score is strictly positive, else 1 (NULL gives 1)."""
    return F.when(anomaly_score > 0, F.lit(-1)).otherwise(F.lit(1)).cast("int")


def anomaly_flag(anomaly_score: Column) -> Column:
    """1 when the signed score is strictly positive, else 0 (NULL gives 0)."""
    return F.when(anomaly_score > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def with_labels(df: DataFrame, offset: float | Column | None, score: str = "isolation_score") -> DataFrame:
    """Append anomaly_score, model_prediction and is_model_anomaly."""
    return df.withColumn("anomaly_score", centred(F.col(score), offset)).withColumns(
        {
            "model_prediction": prediction(F.col("anomaly_score")),
            "is_model_anomaly": anomaly_flag(F.col("anomaly_score")),
        }
    )


def scored_table(labelled: DataFrame, amount_threshold: float | None, keep: Sequence[str] = ()) -> DataFrame:
    """Add the explanation and keep the 15 scored columns in their fixed order, then those of ``keep``."""
    return labelled.withColumn("explanation", explanation(amount_threshold)).select(*SCORED_COLUMNS, *keep)


def featured(raw: DataFrame) -> DataFrame:
    """Raw rows plus the four model features."""
    return add_features(raw)


def model_inputs_present(cols=config.FEATURE_ORDER) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# --- Reference SQL (DuckDB) -------------------------------------------------------
# Walks every row through every tree of a stored model with a recursive query:
# the slow, obviously-correct statement of what the vectorised scorer does.
# A split with a missing feature or threshold is not true, so the row goes right.

def isolation_scores_sql(model_id: int = 1, source: str = "payments", keep: tuple[str, ...] = ()) -> str:
    """The tree walk of stored model ``model_id`` over the rows of ``source`` (a table or subquery).

    ``keep`` names further source columns carried to the output after the scores.
    """
    kept_in = "".join(f"p.{c} AS {c}, " for c in keep)
    kept_out = "".join(f", f.{c}" for c in keep)
    return f"""
WITH RECURSIVE
f AS (
  SELECT row_number() OVER (ORDER BY transaction_id, received_at, customer_id, amount_eur, transaction_hour,
                                     country, merchant_category, booked_at, reference_text) AS rid,
         transaction_id, received_at, {kept_in}
         CASE WHEN amount_eur > -1 THEN ln(1 + amount_eur) END AS amount_log,
         CAST(transaction_hour AS DOUBLE) AS transaction_hour,
         CASE WHEN transaction_hour IN (0, 1, 2, 3, 4, 23) THEN 1 ELSE 0 END AS is_night_transaction,
         CASE WHEN country IS NOT DISTINCT FROM 'DE' THEN 0 ELSE 1 END AS is_foreign_country,
         CASE WHEN merchant_category IN ('luxury_goods', 'cash_withdrawal', 'unknown_merchant', 'electronics')
              THEN 1 ELSE 0 END AS is_unusual_category
  FROM {source} AS p
),
m AS (SELECT * FROM forest_models WHERE model_id = {int(model_id)}),
n AS (
  SELECT DISTINCT tree_id, node_id, depth, feature, threshold, node_size, is_leaf
  FROM forest_nodes WHERE model_id = {int(model_id)}
),
walk(rid, tree_id, node_id) AS (
  SELECT f.rid, t.tree_id, CAST(1 AS BIGINT)
  FROM f CROSS JOIN (SELECT DISTINCT tree_id FROM n) t
  WHERE f.amount_log IS NOT NULL AND f.transaction_hour IS NOT NULL
  UNION ALL
  SELECT w.rid, w.tree_id,
         CASE WHEN (CASE n.feature WHEN 'amount_log' THEN f.amount_log
                                   WHEN 'transaction_hour' THEN f.transaction_hour
                                   WHEN 'is_night_transaction' THEN f.is_night_transaction
                                   WHEN 'is_foreign_country' THEN f.is_foreign_country
                                   WHEN 'is_unusual_category' THEN f.is_unusual_category END) <= n.threshold
              THEN 2 * w.node_id ELSE 2 * w.node_id + 1 END
  FROM walk w
  JOIN n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND NOT n.is_leaf
  JOIN f ON f.rid = w.rid
),
h AS (
  SELECT w.rid,
         avg(n.depth + CASE WHEN n.node_size <= 1 THEN 0.0 WHEN n.node_size = 2 THEN 1.0
                            ELSE 2 * (ln(n.node_size - 1) + 0.5772156649) - 2.0 * (n.node_size - 1) / n.node_size
                       END) AS h
  FROM walk w JOIN n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.is_leaf
  GROUP BY w.rid
),
c AS (
  SELECT CASE WHEN sample_size <= 1 THEN 0.0 WHEN sample_size = 2 THEN 1.0
              ELSE 2 * (ln(sample_size - 1) + 0.5772156649) - 2.0 * (sample_size - 1) / sample_size END AS c
  FROM m
)
SELECT f.transaction_id, f.received_at, h.h AS mean_path_length, pow(2, -h.h / c.c) AS isolation_score{kept_out}
FROM f LEFT JOIN h ON h.rid = f.rid CROSS JOIN c"""


ISOLATION_SCORES_SQL = isolation_scores_sql()

# The isolation score minus stored model 1's score offset, for every payments row.
CENTRED_ANOMALY_SCORES_SQL = f"""
SELECT s.transaction_id, s.received_at, s.isolation_score - m.score_offset AS anomaly_score
FROM ({ISOLATION_SCORES_SQL}) AS s
CROSS JOIN (SELECT score_offset FROM forest_models WHERE model_id = 1) AS m"""

def cutoff_ctes(model_id: int = 1) -> str:
    """CTEs that, given ``s(v)`` of non-null scores, give ``pn(n, pos)`` and ``cut(cut_off)``.

    cut_off is the linearly interpolated (1 - contamination) quantile of v, with
    the contamination of stored model ``model_id``; NULL when s is empty.
    """
    return f"""mc AS (SELECT contamination FROM forest_models WHERE model_id = {int(model_id)}),
r AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS k FROM s),
pn AS (SELECT count(*) AS n, (1 - (SELECT contamination FROM mc)) * (count(*) - 1) AS pos FROM s),
lo AS (SELECT r.v AS v0 FROM r, pn WHERE r.k = floor(pn.pos)),
hi AS (SELECT r.v AS v1 FROM r, pn WHERE r.k = least(floor(pn.pos) + 1, pn.n - 1)),
cut AS (
  SELECT CASE WHEN pn.n = 0 THEN NULL ELSE lo.v0 + (pn.pos - floor(pn.pos)) * (hi.v1 - lo.v0) END AS cut_off
  FROM pn LEFT JOIN lo ON TRUE LEFT JOIN hi ON TRUE
)"""


# Model 1's contamination cut-off recomputed on the payments.
CONTAMINATION_CUTOFF_SQL = f"""
WITH s AS (SELECT isolation_score AS v FROM ({ISOLATION_SCORES_SQL}) AS x WHERE isolation_score IS NOT NULL),
{cutoff_ctes(1)}
SELECT 1::BIGINT AS model_id, (SELECT contamination FROM mc) AS contamination, pn.n::BIGINT AS scored_rows,
       cut.cut_off, (SELECT count(*) FROM s WHERE v > cut.cut_off)::BIGINT AS flagged_rows
FROM pn CROSS JOIN cut"""

# Outlier prediction and 0/1 flag from model 1's centred score; NULL gives 1 and 0.
CONTAMINATION_LABELS_SQL = f"""
SELECT transaction_id, received_at, anomaly_score,
       CASE WHEN anomaly_score > 0 THEN -1 ELSE 1 END AS model_prediction,
       CASE WHEN anomaly_score > 0 THEN 1 ELSE 0 END AS is_model_anomaly
FROM ({CENTRED_ANOMALY_SCORES_SQL}) AS c"""
