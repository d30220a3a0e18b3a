"""Jobs over the raw feed ``payments`` with the stored forests ``forest_models`` / ``forest_nodes``.

Scoring a row walks it through every tree, so jobs that need the scores more than
once (a cut-off, then a count above it) score once and cut the lineage by
writing a Parquet table in the shared folder, which later passes read by column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry import config
from paysentry.functions import features as fx
from paysentry.functions.explain import explanation, explanation_sql
from paysentry.functions.quantile import approx_quantile, exact_quantiles
from paysentry.operators import drift, evaluation, feed, quality
from paysentry.operators.dedup import CURRENT_PAYMENTS_SQL
from paysentry.operators.dedup import current_payments as _current
from paysentry.operators.attribution import with_contributions
from paysentry.operators.forest import Forest, isolation_score_column, load_forest
from paysentry.operators.scoring import (
    cutoff_ctes,
    featured,
    isolation_scores_sql,
    model_inputs_present,
    scored_table,
    with_isolation_scores,
    with_labels,
)
from paysentry.schema import PLAIN_COLUMNS, RAW_COLUMNS
from paysentry.session import materialize
from paysentry.sources import tables


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and cut its lineage."""
    return materialize(df, "stage", **PLAIN_COLUMNS)


def model(spark: SparkSession, data_dir: str, model_id: int) -> tuple[Forest, dict]:
    return load_forest(spark, tables.forest_models(spark, data_dir), tables.forest_nodes(spark, data_dir), model_id)


def one_row(spark: SparkSession, values: dict, ddl: str) -> DataFrame:
    """A one-row frame of driver-side scalars with a fixed schema."""
    return spark.createDataFrame([tuple(values.values())], ddl)


# --- Features ------------------------------------------------------------------


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = tables.payments(spark, data_dir)
    return featured(p).select(
        "transaction_id",
        "received_at",
        "amount_eur",
        "transaction_hour",
        "country",
        "merchant_category",
        "amount_log",
        "is_night_transaction",
        "is_foreign_country",
        "is_unusual_category",
    )


def amount_log_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    p = tables.payments(spark, data_dir)
    return p.select("transaction_id", "received_at", "amount_eur", fx.amount_log().alias("amount_log"))


def night_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    p = tables.payments(spark, data_dir)
    return p.select("transaction_id", "received_at", "transaction_hour", fx.night_flag().alias("is_night_transaction"))


def foreign_country_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    p = tables.payments(spark, data_dir)
    return p.select("transaction_id", "received_at", "country", fx.foreign_flag().alias("is_foreign_country"))


def unusual_category_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    p = tables.payments(spark, data_dir)
    return p.select(
        "transaction_id", "received_at", "merchant_category", fx.unusual_category_flag().alias("is_unusual_category")
    )


def current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(tables.payments(spark, data_dir))


def raw_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_quality_counts(tables.payments(spark, data_dir))


# --- Thresholds ----------------------------------------------------------------


def amount_threshold_value(df: DataFrame, q: float = config.HIGH_AMOUNT_QUANTILE) -> tuple[int, float | None]:
    n, (t,) = exact_quantiles(df, "amount_eur", [q])
    return n, t


def amount_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    n, t = amount_threshold_value(tables.payments(spark, data_dir))
    return one_row(spark, {"amount_rows": n, "amount_threshold": t}, "amount_rows BIGINT, amount_threshold DOUBLE")


# Reference SQL: count and linearly interpolated 0.97 quantile of the non-null amounts.
AMOUNT_THRESHOLD_SQL = """
SELECT count(amount_eur)::BIGINT AS amount_rows, quantile_cont(amount_eur, 0.97) AS amount_threshold
FROM payments
"""


def approx_amount_threshold(spark: SparkSession, data_dir: str, rank_error: float = 0.001) -> DataFrame:
    """0.97 amount quantile from a sketch: one pass, rank error at most rank_error * n."""
    accuracy = int(10 / rank_error)
    return tables.payments(spark, data_dir).agg(
        F.count("amount_eur").alias("amount_rows"),
        F.percentile_approx("amount_eur", config.HIGH_AMOUNT_QUANTILE, accuracy).alias("amount_threshold_estimate"),
    )


def approx_unique_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Row count and a HyperLogLog++ estimate of distinct customers (relative sd ``rsd``)."""
    return tables.payments(spark, data_dir).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct("customer_id", rsd).alias("unique_customers_estimate"),
    )


# --- Scores of a stored model --------------------------------------------------


def _scored_payments_rows(spark: SparkSession, data_dir: str, forest: Forest) -> DataFrame:
    return with_isolation_scores(featured(tables.payments(spark, data_dir)), forest)


def isolation_scores(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    forest, _ = model(spark, data_dir, model_id)
    return _scored_payments_rows(spark, data_dir, forest).select(
        "transaction_id", "received_at", "mean_path_length", "isolation_score"
    )


def centred_anomaly_scores(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    forest, meta = model(spark, data_dir, model_id)
    rows = with_labels(_scored_payments_rows(spark, data_dir, forest), meta["score_offset"])
    return rows.select("transaction_id", "received_at", "anomaly_score")


def contamination_labels(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    forest, meta = model(spark, data_dir, model_id)
    rows = with_labels(_scored_payments_rows(spark, data_dir, forest), meta["score_offset"])
    return rows.select("transaction_id", "received_at", "anomaly_score", "model_prediction", "is_model_anomaly")


def flag_explanations(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    forest, meta = model(spark, data_dir, model_id)
    _, t = amount_threshold_value(tables.payments(spark, data_dir))
    rows = with_labels(_scored_payments_rows(spark, data_dir, forest), meta["score_offset"])
    return rows.withColumn("explanation", explanation(t)).select(
        "transaction_id", "received_at", "amount_eur", "is_model_anomaly", "explanation"
    )


def cut_off_of(scores: DataFrame, contaminations: Sequence[float], score: str = "isolation_score"):
    """(n, [cut-off per contamination]): interpolated (1 - c) quantiles of the non-null scores."""
    n, cuts = exact_quantiles(scores, score, [1.0 - float(c) for c in contaminations])
    return n, cuts


def contamination_cutoff(spark: SparkSession, data_dir: str, model_id: int = 1, contamination: float | None = None) -> DataFrame:
    forest, meta = model(spark, data_dir, model_id)
    c = float(meta["contamination"] if contamination is None else contamination)
    scores = checkpointed(_scored_payments_rows(spark, data_dir, forest).select("isolation_score"))
    n, (cut,) = cut_off_of(scores, [c])
    flagged = scores.where(F.col("isolation_score") > F.lit(cut)).count() if cut is not None else 0
    return one_row(
        spark,
        {"model_id": model_id, "contamination": c, "scored_rows": n, "cut_off": cut, "flagged_rows": flagged},
        "model_id BIGINT, contamination DOUBLE, scored_rows BIGINT, cut_off DOUBLE, flagged_rows BIGINT",
    )


def approx_score_cutoff(spark: SparkSession, data_dir: str, model_id: int = 1, rank_error: float = 0.001) -> DataFrame:
    forest, meta = model(spark, data_dir, model_id)
    complete = featured(tables.payments(spark, data_dir)).where(model_inputs_present())
    scores = checkpointed(with_isolation_scores(complete, forest).select("isolation_score"))
    n, est = approx_quantile(scores, "isolation_score", 1.0 - float(meta["contamination"]), rank_error)
    flagged = scores.where(F.col("isolation_score") > F.lit(est)).count() if est is not None else 0
    return one_row(
        spark,
        {"model_id": model_id, "scored_rows": n, "cut_off_estimate": est, "flagged_rows": flagged},
        "model_id BIGINT, scored_rows BIGINT, cut_off_estimate DOUBLE, flagged_rows BIGINT",
    )


# --- Current rows scored with a stored model -----------------------------------


# The long reference text takes no part in scoring, so it stays out of the shuffle.
SCORING_COLUMNS = (*RAW_COLUMNS, "booked_at", "received_at")


def _current_scored(spark: SparkSession, data_dir: str, forest: Forest) -> DataFrame:
    return with_isolation_scores(featured(_current(tables.payments(spark, data_dir), SCORING_COLUMNS)), forest)


def score_current(
    spark: SparkSession, data_dir: str, model_id: int = 1, payments_dir: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Current rows scored with a stored model and explained: the 15-column scored table.

    ``payments_dir`` names another folder to take the payments from. ``keep`` names
    times of the payment (``booked_at``, ``received_at``) to add after the 15 columns.
    """
    forest, meta = model(spark, data_dir, model_id)
    rows = checkpointed(_current_scored(spark, payments_dir or data_dir, forest).select(*RAW_COLUMNS, "isolation_score", *keep))
    _, t = amount_threshold_value(rows)
    # Deriving the features again costs less than storing them.
    return scored_table(with_labels(featured(rows), meta["score_offset"]), t, keep)


def recalibrated_scores(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    forest, meta = model(spark, data_dir, model_id)
    rows = checkpointed(_current_scored(spark, data_dir, forest).select("transaction_id", "isolation_score"))
    _, (cut,) = cut_off_of(rows, [float(meta["contamination"])])
    return with_labels(rows, cut).select(
        "transaction_id", "isolation_score", "anomaly_score", "model_prediction", "is_model_anomaly"
    )


SWEEP_CONTAMINATIONS = (0.01, 0.02, 0.03, 0.05, 0.10)


def contamination_sweep(
    spark: SparkSession, data_dir: str, model_id: int = 1, contaminations: Sequence[float] = SWEEP_CONTAMINATIONS
) -> DataFrame:
    forest, _ = model(spark, data_dir, model_id)
    complete = featured(_current(tables.payments(spark, data_dir), SCORING_COLUMNS)).where(model_inputs_present())
    rows = checkpointed(with_isolation_scores(complete, forest).select("isolation_score", "is_synthetic_anomaly"))
    _, cuts = cut_off_of(rows, contaminations)
    return evaluation.sweep_quality(rows, list(zip(contaminations, cuts)))


def model_agreement(spark: SparkSession, data_dir: str, model_a: int = 1, model_b: int = 2) -> DataFrame:
    fa, ma = model(spark, data_dir, model_a)
    fb, mb = model(spark, data_dir, model_b)
    rows = featured(_current(tables.payments(spark, data_dir), SCORING_COLUMNS))
    rows = with_isolation_scores(rows, fa, prefix="a_")
    rows = with_isolation_scores(rows, fb, prefix="b_")
    rows = rows.withColumns(
        {
            "_flag_a": F.when(F.col("a_isolation_score") - F.lit(ma["score_offset"]) > 0, 1).otherwise(0),
            "_flag_b": F.when(F.col("b_isolation_score") - F.lit(mb["score_offset"]) > 0, 1).otherwise(0),
        }
    )
    return evaluation.flag_agreement(rows, "_flag_a", "_flag_b").select(
        F.col("flag_model_a").cast("int"), F.col("flag_model_b").cast("int"), "transaction_count", "labelled_anomalies"
    )


def classification_metrics_given_model(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    forest, meta = model(spark, data_dir, model_id)
    rows = with_labels(_current_scored(spark, data_dir, forest), meta["score_offset"])
    return evaluation.classification_metrics(rows)


# Scores this close to the cut-off count as equal to it.
SCORE_TOLERANCE = 1e-9


def flag_counterfactuals(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """For every flagged current payment, its score with one raw column made typical at a time.

    Typical are the median amount, the most frequent hour (the smallest on ties), the
    home country and a category without special risk. ``clearing_inputs`` lists the
    columns that would each have cleared the payment; it may be empty.
    """
    forest, meta = model(spark, data_dir, model_id)
    rows = checkpointed(
        _current_scored(spark, data_dir, forest).select("transaction_id", "amount_eur", *forest.feature_order, "isolation_score")
    )
    _, (amount,) = exact_quantiles(rows, "amount_eur", [0.5])
    hours = rows.where(F.col("transaction_hour").isNotNull()).groupBy("transaction_hour").count()
    top = hours.orderBy(F.desc("count"), "transaction_hour").first()
    hour = top["transaction_hour"] if top else None
    typical = {
        "amount_eur": {"amount_log": F.log1p(F.lit(amount).cast("double"))},
        "transaction_hour": {"transaction_hour": F.lit(hour), "is_night_transaction": F.lit(int(hour in config.NIGHT_HOURS))},
        "country": {"is_foreign_country": F.lit(0)},
        "merchant_category": {"is_unusual_category": F.lit(0)},
    }
    names = ("typical_amount_score", "typical_hour_score", "typical_country_score", "typical_category_score")
    limit = F.lit(float(meta["score_offset"]))
    flagged = rows.where(F.col("isolation_score") - limit > SCORE_TOLERANCE)
    scores = [
        isolation_score_column(spark, forest, [changed.get(c, F.col(c)).cast("double") for c in forest.feature_order])
        for changed in typical.values()
    ]
    rescored = flagged.select(
        "transaction_id", "isolation_score", *[s["isolation_score"].alias(n) for s, n in zip(scores, names, strict=True)]
    )
    clearing = [F.when(F.col(n) - limit <= SCORE_TOLERANCE, F.lit(c)) for c, n in zip(typical, names, strict=True)]
    return rescored.withColumn("clearing_inputs", F.array_compact(F.array(*clearing)))


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and model input of the current payments, how far values have moved since the first month."""
    return drift.input_drift(featured(_current(tables.payments(spark, data_dir), SCORING_COLUMNS)))


# --- Feed views by booking day ---------------------------------------------------


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.late_arrival_profile(tables.payments(spark, data_dir))


def daily_anomaly_rate(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Flagged share per booking day of the current payments under a stored model."""
    forest, meta = model(spark, data_dir, model_id)
    return feed.daily_anomaly_rate(with_labels(_current_scored(spark, data_dir, forest), meta["score_offset"]))


# --- Reference SQL over the current rows (DuckDB) ----------------------------------

_CURRENT_ROWS = f"({CURRENT_PAYMENTS_SQL})"

# Model 1's trees on the current rows, with a cut-off recomputed on those rows.
RECALIBRATED_SCORES_SQL = f"""
WITH x AS (SELECT * FROM ({isolation_scores_sql(1, _CURRENT_ROWS)}) AS y),
s AS (SELECT isolation_score AS v FROM x WHERE isolation_score IS NOT NULL),
{cutoff_ctes(1)}
SELECT x.transaction_id, x.isolation_score, x.isolation_score - cut.cut_off AS anomaly_score,
       CASE WHEN x.isolation_score - cut.cut_off > 0 THEN -1 ELSE 1 END AS model_prediction,
       CASE WHEN x.isolation_score - cut.cut_off > 0 THEN 1 ELSE 0 END AS is_model_anomaly
FROM x CROSS JOIN cut"""


def _centred_current(model_id: int) -> str:
    return f"""SELECT transaction_id,
       isolation_score - (SELECT score_offset FROM forest_models WHERE model_id = {int(model_id)}) AS sc
FROM ({isolation_scores_sql(model_id, _CURRENT_ROWS)}) AS y"""


# Flag pairs of models 1 and 2 on the current rows, with labelled anomalies per pair.
MODEL_AGREEMENT_SQL = f"""
WITH cur AS ({CURRENT_PAYMENTS_SQL}),
a AS ({_centred_current(1)}),
b AS ({_centred_current(2)})
SELECT CASE WHEN a.sc > 0 THEN 1 ELSE 0 END AS flag_model_a, CASE WHEN b.sc > 0 THEN 1 ELSE 0 END AS flag_model_b,
       count(*)::BIGINT AS transaction_count, count_if(cur.is_synthetic_anomaly = 1)::BIGINT AS labelled_anomalies
FROM cur
JOIN a ON a.transaction_id IS NOT DISTINCT FROM cur.transaction_id
JOIN b ON b.transaction_id IS NOT DISTINCT FROM cur.transaction_id
GROUP BY 1, 2"""

# The classification report of model 1's flags on the current rows.
CLASSIFICATION_METRICS_GIVEN_MODEL_SQL = evaluation.classification_metrics_sql(
    f"""(
SELECT cur.is_synthetic_anomaly, CASE WHEN a.sc > 0 THEN 1 ELSE 0 END AS is_model_anomaly
FROM ({CURRENT_PAYMENTS_SQL}) AS cur
JOIN ({_centred_current(1)}) AS a ON a.transaction_id IS NOT DISTINCT FROM cur.transaction_id
)"""
)

# The 15-column scored table of model 1 on the current rows; the amount threshold
# is the interpolated 0.97 quantile of the current rows' amounts.
SCORE_PAYMENTS_GIVEN_MODEL_SQL = f"""
WITH cur AS ({CURRENT_PAYMENTS_SQL}),
a AS ({_centred_current(1)}),
t AS (SELECT quantile_cont(amount_eur, 0.97) AS t FROM cur),
x AS (
  SELECT cur.transaction_id, customer_id, amount_eur, transaction_hour, country, merchant_category,
         is_synthetic_anomaly, {fx.AMOUNT_LOG_SQL_EXPR}, {fx.NIGHT_SQL_EXPR}, {fx.FOREIGN_SQL_EXPR},
         {fx.UNUSUAL_SQL_EXPR},
         CASE WHEN a.sc > 0 THEN -1 ELSE 1 END AS model_prediction,
         CASE WHEN a.sc > 0 THEN 1 ELSE 0 END AS is_model_anomaly,
         a.sc AS anomaly_score
  FROM cur JOIN a ON a.transaction_id IS NOT DISTINCT FROM cur.transaction_id
)
SELECT x.*, {explanation_sql("t.t")} AS explanation
FROM x CROSS JOIN t"""


# --- Contributions of the inputs ---------------------------------------------------


def score_contributions(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Path length of every current payment with complete inputs, and what each input adds to it."""
    forest, _ = model(spark, data_dir, model_id)
    rows = featured(_current(tables.payments(spark, data_dir), (*RAW_COLUMNS, "received_at"))).where(model_inputs_present())
    inputs = [f"{f}_contribution" for f in forest.feature_order]
    return with_contributions(rows, forest).select("transaction_id", "expected_path_length", "mean_path_length", *inputs)
