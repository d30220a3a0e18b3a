"""Ranking, run summary, amount distributions and explanation audits of scored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry import config
from paysentry.functions.explain import explanation
from paysentry.functions.money import cents

TOP_ANOMALY_COLUMNS = (
    "transaction_id",
    "customer_id",
    "amount_eur",
    "transaction_hour",
    "country",
    "merchant_category",
    "anomaly_score",
    "explanation",
    "is_synthetic_anomaly",
)


def top_anomalies(scored: DataFrame, k: int = config.TOP_ANOMALIES_K) -> DataFrame:
    """The k highest-scoring flagged rows, unrounded, in rank order (a bounded top-k)."""
    order = [F.col("anomaly_score").desc_nulls_last(), F.col("transaction_id").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in TOP_ANOMALY_COLUMNS if c not in ("anomaly_score", "transaction_id")]
    return scored.where(F.col("is_model_anomaly") == 1).select(*TOP_ANOMALY_COLUMNS).orderBy(*order).limit(k)


def run_summary(scored: DataFrame) -> DataFrame:
    """Rows scored and rows flagged (0 and 0 on an empty table)."""
    return scored.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_model_anomaly") == 1).alias("flagged_rows"),
    )


def _predicted_class(flag: str = "is_model_anomaly") -> Column:
    return F.when(F.col(flag) == 1, F.lit(config.CLASS_ANOMALY)).otherwise(F.lit(config.CLASS_NORMAL))


def score_vs_amount(scored: DataFrame) -> DataFrame:
    """Every row with an amount: predicted class label, amount and score."""
    return scored.where(F.col("amount_eur").isNotNull()).select(
        _predicted_class().alias("predicted_class"), "amount_eur", "anomaly_score"
    )


def score_vs_amount_sample(
    scored: DataFrame,
    normal_fraction: float = 0.05,
    anomaly_fraction: float = 1.0,
    seed: int = config.SEED,
) -> DataFrame:
    """A seeded, class-stratified Bernoulli sample of :func:`score_vs_amount`.

    Each row's draw is a hash of the seed, the row's stored values and its number among equal
    rows. So copies are drawn independently, and the subset is the same for any
    partitioning (``sampleBy`` draws per partition).
    """
    rows = scored.where(F.col("amount_eur").isNotNull())
    values = F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns])
    fraction = F.when(F.col("is_model_anomaly") == 1, F.lit(anomaly_fraction)).otherwise(F.lit(normal_fraction))
    # Counting equal rows before they are shuffled keeps a much repeated one from filling a task.
    counted = rows.groupBy(
        values.alias("_values"), fraction.alias("_fraction"), _predicted_class().alias("predicted_class"), "amount_eur", "anomaly_score"
    ).agg(F.count("*").alias("_copies"))
    drawn = F.filter(
        F.sequence(F.lit(1), F.col("_copies")),
        lambda copy: F.pmod(F.xxhash64("_values", copy), F.lit(1 << 53)) / F.lit(float(1 << 53)) < F.col("_fraction"),
    )
    return counted.select(F.explode(drawn), "*").select("predicted_class", "amount_eur", "anomaly_score")


def amount_histogram(scored: DataFrame, bins: int = config.HISTOGRAM_BINS) -> DataFrame:
    """``bins`` equal-width amount bins per predicted class over each class's own range.

    Bin membership is computed exactly in cents: b = (x - lo) * bins div (hi - lo),
    capped at the last bin so the maximum falls inside it. A class with a single
    amount uses lo - 0.5 and hi + 0.5. Per-class ranges (one row per class) are
    joined to the rows by broadcast; the counts are a map-side-combined aggregate,
    left-joined to every (class, bin) so empty bins appear with count 0.
    """
    rows = scored.where(F.col("amount_eur").isNotNull()).select(
        "is_model_anomaly", "amount_eur", cents("amount_eur").alias("_c")
    )
    same = F.col("_lo") == F.col("_hi")
    ranges = (
        rows.groupBy("is_model_anomaly")
        .agg(
            F.min("_c").alias("_lo"),
            F.max("_c").alias("_hi"),
            F.min("amount_eur").alias("_lo_eur"),
            F.max("amount_eur").alias("_hi_eur"),
        )
        .withColumns(
            {
                "_lo_eur": F.when(same, F.col("_lo_eur") - 0.5).otherwise(F.col("_lo_eur")),
                "_hi_eur": F.when(same, F.col("_hi_eur") + 0.5).otherwise(F.col("_hi_eur")),
                "_lo": F.when(same, F.col("_lo") - 50).otherwise(F.col("_lo")),
                "_hi": F.when(same, F.col("_hi") + 50).otherwise(F.col("_hi")),
            }
        )
    )
    span = F.col("_hi") - F.col("_lo")
    binned = rows.join(F.broadcast(ranges.select("is_model_anomaly", "_lo", "_hi")), "is_model_anomaly").withColumn(
        "bin",
        F.least(F.lit(bins - 1), F.call_function("div", (F.col("_c") - F.col("_lo")) * bins, span)).cast("int"),
    )
    counts = binned.groupBy("is_model_anomaly", "bin").agg(F.count(F.lit(1)).alias("transaction_count"))
    lo, width = F.col("_lo_eur"), F.col("_hi_eur") - F.col("_lo_eur")
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))).select(
        "is_model_anomaly",
        "bin",
        (lo + F.col("bin") * width / bins).alias("lower_edge"),
        (lo + (F.col("bin") + 1) * width / bins).alias("upper_edge"),
    )
    return (
        grid.join(counts, ["is_model_anomaly", "bin"], "left")
        .select(
            F.col("is_model_anomaly").cast("int"),
            F.col("bin").cast("int"),
            F.col("lower_edge").cast("double"),
            F.col("upper_edge").cast("double"),
            F.coalesce(F.col("transaction_count"), F.lit(0)).cast("long").alias("transaction_count"),
        )
    )


def explanation_mismatches(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Rows whose stored explanation differs from what the rules give (NULL counts as different)."""
    return (
        scored.withColumn("expected_explanation", explanation(threshold))
        .where(~F.col("explanation").eqNullSafe(F.col("expected_explanation")))
        .select("transaction_id", "is_model_anomaly", "explanation", "expected_explanation")
    )


# --- Reference SQL (DuckDB) -------------------------------------------------------

TOP_ANOMALIES_SQL = """
SELECT transaction_id, customer_id, amount_eur, transaction_hour, country, merchant_category,
       anomaly_score, explanation, is_synthetic_anomaly
FROM scored_payments WHERE is_model_anomaly = 1
ORDER BY anomaly_score DESC NULLS LAST, transaction_id ASC NULLS FIRST, customer_id ASC NULLS FIRST,
         amount_eur ASC NULLS FIRST, transaction_hour ASC NULLS FIRST, country ASC NULLS FIRST,
         merchant_category ASC NULLS FIRST, explanation ASC NULLS FIRST, is_synthetic_anomaly ASC NULLS FIRST
LIMIT 25"""

RUN_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE is_model_anomaly = 1)::BIGINT AS flagged_rows
FROM scored_payments"""

SCORE_VS_AMOUNT_SQL = """
SELECT CASE WHEN is_model_anomaly = 1 THEN 'Model: anomaly' ELSE 'Model: normal' END AS predicted_class,
       amount_eur, anomaly_score
FROM scored_payments WHERE amount_eur IS NOT NULL"""

AMOUNT_HISTOGRAM_SQL = """
WITH r AS (
  SELECT is_model_anomaly, amount_eur AS a, CAST(round(amount_eur * 100) AS BIGINT) AS c
  FROM scored_payments WHERE amount_eur IS NOT NULL
), g0 AS (
  SELECT is_model_anomaly, min(c) AS lo, max(c) AS hi, min(a) AS lo_a, max(a) AS hi_a
  FROM r GROUP BY is_model_anomaly
), g AS (
  SELECT is_model_anomaly,
         CASE WHEN lo = hi THEN lo - 50 ELSE lo END AS lo,
         CASE WHEN lo = hi THEN hi + 50 ELSE hi END AS hi,
         CASE WHEN lo = hi THEN lo_a - 0.5 ELSE lo_a END AS lo_a,
         CASE WHEN lo = hi THEN hi_a + 0.5 ELSE hi_a END AS hi_a
  FROM g0
), counts AS (
  SELECT r.is_model_anomaly, least(39, (r.c - g.lo) * 40 // (g.hi - g.lo)) AS bin, count(*) AS n
  FROM r JOIN g USING (is_model_anomaly) GROUP BY 1, 2
)
SELECT g.is_model_anomaly, b.bin::INTEGER AS bin,
       g.lo_a + b.bin * (g.hi_a - g.lo_a) / 40 AS lower_edge,
       g.lo_a + (b.bin + 1) * (g.hi_a - g.lo_a) / 40 AS upper_edge,
       coalesce(counts.n, 0)::BIGINT AS transaction_count
FROM g CROSS JOIN range(40) b(bin)
LEFT JOIN counts ON counts.is_model_anomaly = g.is_model_anomaly AND counts.bin = b.bin"""

EXPLANATION_MISMATCHES_SQL = """
WITH t AS (SELECT quantile_cont(amount_eur, 0.97) AS t FROM scored_payments),
e AS (
  SELECT s.*,
    CASE WHEN is_model_anomaly = 1 THEN coalesce(nullif(concat_ws('; ',
           CASE WHEN amount_eur > t.t THEN 'unusually high amount' END,
           CASE WHEN is_night_transaction = 1 THEN 'transaction at uncommon hour' END,
           CASE WHEN is_foreign_country = 1 THEN 'foreign country transaction' END,
           CASE WHEN is_unusual_category = 1 THEN 'unusual merchant category' END), ''),
           'unusual combination of transaction features')
         ELSE '' END AS expected_explanation
  FROM scored_payments s, t
)
SELECT transaction_id, is_model_anomaly, explanation, expected_explanation
FROM e WHERE explanation IS DISTINCT FROM expected_explanation"""
