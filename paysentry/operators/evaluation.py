"""Detection quality of the model flag against the injected-anomaly label.

Everything reduces to the four confusion counts, computed in one aggregate with
map-side combine; the metric rows are built from that single row with
``inline``, so the report costs one pass whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry import config
from paysentry.functions.ranks import with_running_totals


def confusion_counts(df: DataFrame, pred: str = "is_model_anomaly", truth: str = "is_synthetic_anomaly") -> DataFrame:
    """One row: tp, fp, fn, tn."""
    p, t = F.col(pred), F.col(truth)
    return df.agg(
        F.count_if((p == 1) & (t == 1)).alias("tp"),
        F.count_if((p == 1) & (t == 0)).alias("fp"),
        F.count_if((p == 0) & (t == 1)).alias("fn"),
        F.count_if((p == 0) & (t == 0)).alias("tn"),
    )


def _ratio(a: Column, b: Column) -> Column:
    """a / b as a double, 0 when b is 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(2 * p * r, p + r)


def classification_report(counts: DataFrame) -> DataFrame:
    """Five rows from one row of confusion counts: both classes, accuracy, macro and weighted avg."""
    tp, fp, fn, tn = (F.col(c).cast("long") for c in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    m = counts.select(
        _ratio(tn, tn + fn).alias("p0"),
        _ratio(tn, tn + fp).alias("r0"),
        (tn + fp).alias("s0"),
        _ratio(tp, tp + fp).alias("p1"),
        _ratio(tp, tp + fn).alias("r1"),
        (tp + fn).alias("s1"),
        _ratio(tp + tn, total).alias("acc"),
        total.alias("n"),
    ).withColumns({"f0": _f1(F.col("p0"), F.col("r0")), "f1": _f1(F.col("p1"), F.col("r1"))})

    def row(label: str, p: Column | None, r: Column | None, f: Column, s: Column) -> Column:
        null = F.lit(None).cast("double")
        return F.struct(
            F.lit(label).alias("label"),
            (p if p is not None else null).cast("double").alias("precision"),
            (r if r is not None else null).cast("double").alias("recall"),
            f.cast("double").alias("f1_score"),
            s.cast("long").alias("support"),
        )

    p0, r0, f0, s0 = F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")
    p1, r1, f1, s1 = F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")
    n = F.col("n")

    def weighted(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, n)

    rows = F.array(
        row(config.LABEL_NORMAL, p0, r0, f0, s0),
        row(config.LABEL_ANOMALY, p1, r1, f1, s1),
        row("accuracy", None, None, F.col("acc"), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
    )
    return m.select(F.inline(rows))


def classification_metrics(df: DataFrame, pred: str = "is_model_anomaly", truth: str = "is_synthetic_anomaly") -> DataFrame:
    """The classification report of ``pred`` against ``truth``."""
    return classification_report(confusion_counts(df, pred, truth))


def anomaly_quality(df: DataFrame, pred: str = "is_model_anomaly", truth: str = "is_synthetic_anomaly") -> DataFrame:
    """One row: flagged_rows, true_positives, precision, recall, f1_score of the anomaly class."""
    c = confusion_counts(df, pred, truth)
    return c.select(
        (F.col("tp") + F.col("fp")).alias("flagged_rows"),
        F.col("tp").alias("true_positives"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    ).withColumn("f1_score", _f1(F.col("precision"), F.col("recall")))


def evaluation_by_category(scored: DataFrame, key: str = "merchant_category") -> DataFrame:
    """Confusion counts per group of ``key`` (NULL and '' are groups of their own)."""
    p, t = F.col("is_model_anomaly"), F.col("is_synthetic_anomaly")
    return scored.groupBy(key).agg(
        F.count_if((p == 1) & (t == 1)).alias("tp"),
        F.count_if((p == 1) & (t == 0)).alias("fp"),
        F.count_if((p == 0) & (t == 1)).alias("fn"),
        F.count_if((p == 0) & (t == 0)).alias("tn"),
    )


def flag_agreement(df: DataFrame, flag_a: str, flag_b: str, truth: str = "is_synthetic_anomaly") -> DataFrame:
    """Rows and labelled anomalies per observed pair of two models' flags."""
    return df.groupBy(F.col(flag_a).alias("flag_model_a"), F.col(flag_b).alias("flag_model_b")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(F.col(truth) == 1).alias("labelled_anomalies"),
    )


def sweep_quality(scores: DataFrame, cutoffs: Sequence[tuple[float, float | None]], score: str = "isolation_score") -> DataFrame:
    """Per (contamination, cut_off): rows strictly above the cut-off, true positives, P, R, F1.

    All cut-offs are evaluated in one aggregate pass over ``scores``.
    """
    s, t = F.col(score), F.col("is_synthetic_anomaly")
    aggs = [F.count_if(t == 1).alias("_pos")]
    for i, (_, cut) in enumerate(cutoffs):
        above = s > F.lit(cut) if cut is not None else F.lit(False)
        aggs.append(F.count_if(above).alias(f"_f{i}"))
        aggs.append(F.count_if(above & (t == 1)).alias(f"_t{i}"))
    one = scores.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(c)).alias("contamination"),
                F.lit(cut).cast("double").alias("cut_off"),
                F.col(f"_f{i}").alias("flagged_rows"),
                F.col(f"_t{i}").alias("true_positives"),
                F.col("_pos").alias("_pos"),
            )
            for i, (c, cut) in enumerate(cutoffs)
        ]
    )
    out = one.select(F.inline(rows))
    out = out.withColumns(
        {
            "precision": _ratio(F.col("true_positives"), F.col("flagged_rows")),
            "recall": _ratio(F.col("true_positives"), F.col("_pos")),
        }
    ).withColumn("f1_score", _f1(F.col("precision"), F.col("recall")))
    return out.select("contamination", "cut_off", "flagged_rows", "true_positives", "precision", "recall", "f1_score")


def ranking_quality(scores: DataFrame, score: str = "isolation_score", truth: str = "is_synthetic_anomaly") -> DataFrame:
    """One row: the share of labelled and unlabelled pairs that the score puts in the right order.

    Ties count half (the area under the ROC curve); NULL when a class has no scored row.
    Scores lie in 0 to 1. Pairs are counted from running totals, never formed.
    """
    points = (
        scores.where(F.col(score).isNotNull())
        .groupBy(F.col(score).alias("value"))
        .agg(F.count_if(F.col(truth) == 1).alias("labelled"), F.count_if(F.col(truth) == 0).alias("others"))
    )
    below = F.col("others_upto") - F.col("others") / 2
    ranked = with_running_totals(points, [], "value", ["labelled", "others"], slices_per_unit=4096)
    pairs = F.max("labelled_total").cast("double") * F.max("others_total")
    return ranked.agg(F.try_divide(F.sum(F.col("labelled") * below), pairs).alias("ranking_quality"))


# --- Reference SQL (DuckDB) -------------------------------------------------------

def confusion_counts_sql(source: str = "scored_payments") -> str:
    """tp, fp, fn, tn of is_model_anomaly against is_synthetic_anomaly over ``source``."""
    return f"""
SELECT count(*) FILTER (WHERE is_model_anomaly = 1 AND is_synthetic_anomaly = 1)::BIGINT AS tp,
       count(*) FILTER (WHERE is_model_anomaly = 1 AND is_synthetic_anomaly = 0)::BIGINT AS fp,
       count(*) FILTER (WHERE is_model_anomaly = 0 AND is_synthetic_anomaly = 1)::BIGINT AS fn,
       count(*) FILTER (WHERE is_model_anomaly = 0 AND is_synthetic_anomaly = 0)::BIGINT AS tn
FROM {source} AS scored"""


CONFUSION_COUNTS_SQL = confusion_counts_sql()

EVALUATION_BY_CATEGORY_SQL = """
SELECT merchant_category,
       count(*) FILTER (WHERE is_model_anomaly = 1 AND is_synthetic_anomaly = 1)::BIGINT AS tp,
       count(*) FILTER (WHERE is_model_anomaly = 1 AND is_synthetic_anomaly = 0)::BIGINT AS fp,
       count(*) FILTER (WHERE is_model_anomaly = 0 AND is_synthetic_anomaly = 1)::BIGINT AS fn,
       count(*) FILTER (WHERE is_model_anomaly = 0 AND is_synthetic_anomaly = 0)::BIGINT AS tn
FROM scored_payments GROUP BY merchant_category"""

def classification_metrics_sql(source: str = "scored_payments") -> str:
    """The five-row classification report over ``source``."""
    return f"""
WITH c AS ({confusion_counts_sql(source)}),
m AS (
  SELECT *, tp + fp + fn + tn AS n,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn)::DOUBLE END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp)::DOUBLE END AS r0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END AS r1
  FROM c
), f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM m
)
SELECT 'normal' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, (tn + fp)::BIGINT AS support FROM f
UNION ALL SELECT 'synthetic_anomaly', p1, r1, f1, (tp + fn)::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n::DOUBLE END, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n = 0 THEN 0.0 ELSE (p0 * (tn + fp) + p1 * (tp + fn)) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (r0 * (tn + fp) + r1 * (tp + fn)) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (f0 * (tn + fp) + f1 * (tp + fn)) / n END,
  n::BIGINT FROM f"""


CLASSIFICATION_METRICS_SQL = classification_metrics_sql()
