"""Jobs that fit a new forest on the raw feed and score with it."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry import config
from paysentry.functions.quantile import exact_quantiles
from paysentry.operators import analysis, evaluation
from paysentry.operators.dedup import current_payments, current_payments_then_and_now
from paysentry.operators.forest import IsolationForest, IsolationForestModel, isolation_score_column, row_key
from paysentry.operators.scoring import featured, model_inputs_present, scored_table, with_isolation_scores, with_labels
from paysentry.plans.model_jobs import SCORING_COLUMNS, checkpointed
from paysentry.plans.model_jobs import model as stored_model
from paysentry.schema import FEATURE_COLUMNS, RAW_COLUMNS
from paysentry.session import run_dir
from paysentry.sources import csv_io, tables


@dataclass
class FitResult:
    model: IsolationForestModel
    scored: DataFrame


def fit_model(
    rows: DataFrame,
    n_trees: int = config.N_TREES,
    max_samples: int = config.MAX_SAMPLE_SIZE,
    contamination: float = config.CONTAMINATION,
    seed: int = config.SEED,
    keep: Sequence[str] | None = None,
) -> tuple[IsolationForestModel, DataFrame]:
    """Fit on the featured ``rows`` (NULL inputs left out) and store the cut-off in the model.

    Returns the model and ``rows`` with isolation scores, checkpointed once so
    the cut-off and every later use read the same scores. ``keep`` names the
    columns of ``rows`` to store beside the score; by default all of them.
    """
    (model,), scored = fit_models(rows, [seed], n_trees, max_samples, contamination, keep)
    return model, scored.withColumnRenamed("isolation_score_0", "isolation_score")


def fit_models(
    rows: DataFrame,
    seeds: Sequence[int],
    n_trees: int = config.N_TREES,
    max_samples: int = config.MAX_SAMPLE_SIZE,
    contamination: float = config.CONTAMINATION,
    keep: Sequence[str] | None = None,
) -> tuple[list[IsolationForestModel], DataFrame]:
    """Like ``fit_model`` for each of ``seeds``, with one pass over ``rows`` for all scores.

    The scores of the first seed's model are in ``isolation_score_0``, and so on.
    """
    n_train = rows.where(model_inputs_present()).count()
    # Each fit already uses every core, so the seeds run one after another.
    models = [IsolationForest(n_trees, max_samples, contamination, s).fit(rows, training_count=n_train) for s in seeds]
    scores = {f"isolation_score_{i}": isolation_score_column(rows.sparkSession, m.forest) for i, m in enumerate(models)}
    columns = rows.columns if keep is None else keep
    scored = checkpointed(rows.select(*columns, *(s["isolation_score"].alias(name) for name, s in scores.items())))
    for model, name in zip(models, scores, strict=True):
        _, (model.score_offset,) = exact_quantiles(scored, name, [1.0 - contamination])
    return models, scored


def fit_and_score(
    raw: DataFrame,
    n_trees: int = config.N_TREES,
    max_samples: int = config.MAX_SAMPLE_SIZE,
    contamination: float = config.CONTAMINATION,
    seed: int = config.SEED,
) -> FitResult:
    """Fit on ``raw`` rows, score them, centre on the cut-off and explain: the 15-column table."""
    rows = checkpointed(featured(raw).select(*RAW_COLUMNS, *FEATURE_COLUMNS))
    model, _ = fit_model(rows, n_trees, max_samples, contamination, seed, keep=())
    _, (threshold,) = exact_quantiles(rows, "amount_eur", [config.HIGH_AMOUNT_QUANTILE])
    # Scoring again costs less than storing all columns once more beside the scores.
    scored = with_isolation_scores(rows, model.forest)
    return FitResult(model, scored_table(with_labels(scored, model.score_offset), threshold))


def store_model(spark: SparkSession, model, out: str) -> None:
    """Write a fitted model as model 1 of ``out``, in the tables that the scoring jobs read."""
    model.model_row(spark).write.mode("overwrite").parquet(f"{out}/forest_models.parquet")
    nodes = model.nodes_frame(spark)
    nodes.select(F.lit(1).cast("long").alias("model_id"), *nodes.columns).write.mode("overwrite").parquet(
        f"{out}/forest_nodes.parquet"
    )


def fit_isolation_forest(spark: SparkSession, data_dir: str, n_trees: int = config.N_TREES, seed: int = config.SEED) -> DataFrame:
    """Fit on every payments row with complete inputs; store model and trees; return the node table.

    Copies of a row are numbered, so that trees draw them independently.
    """
    feed = tables.payments(spark, data_dir).select(*RAW_COLUMNS, "received_at")
    # Sorted by hash first, most rows are told apart by one number.
    copies = Window.partitionBy("_row_hash", *feed.columns).orderBy("transaction_id")
    hashed = feed.withColumn("_row_hash", F.xxhash64(*feed.columns))
    rows = featured(hashed.withColumn("copy", F.row_number().over(copies)).drop("_row_hash"))
    model, _ = fit_model(checkpointed(rows), n_trees=n_trees, seed=seed, keep=())
    out = run_dir(spark, "forest")
    store_model(spark, model, out)
    return spark.read.parquet(f"{out}/forest_nodes.parquet").drop("model_id")


def fit_and_score_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The end-to-end run on the current payments: fit, score, explain, write, export, evaluate.

    Writes under ``out_dir`` (a fresh folder in the shared folder by default): the
    model and its trees, the scored table, the scored CSV export (part files in
    order, highest score first), the top-anomaly CSV, the run summary and the classification report.
    Returns the scored table as written.
    """
    out = out_dir or run_dir(spark, "fit_and_score")
    result = fit_and_score(current_payments(tables.payments(spark, data_dir), (*RAW_COLUMNS, "received_at")))
    store_model(spark, result.model, out)
    result.scored.write.mode("overwrite").parquet(f"{out}/scored_payments.parquet")
    scored = spark.read.parquet(f"{out}/scored_payments.parquet")
    outputs = [
        lambda: csv_io.export_scored_csv(scored, f"{out}/scored_payments_csv", single_file=False),
        lambda: csv_io.write_csv(analysis.top_anomalies(scored), f"{out}/top_anomalies_csv"),
        lambda: analysis.run_summary(scored).write.mode("overwrite").parquet(f"{out}/run_summary.parquet"),
        lambda: evaluation.classification_metrics(scored).write.mode("overwrite").parquet(
            f"{out}/classification_report.parquet"
        ),
    ]
    # The four outputs read the written table independently, so they run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        for done in [pool.submit(write) for write in outputs]:
            done.result()
    return scored


SEEDS = (1, 2, 3, 4, 5)


def seed_stability_evaluation(spark: SparkSession, data_dir: str, seeds: Sequence[int] = SEEDS) -> DataFrame:
    """Refit on the current payments under each seed and report anomaly-class quality per seed."""
    rows = checkpointed(featured(current_payments(tables.payments(spark, data_dir), (*RAW_COLUMNS, "received_at"))).select(*RAW_COLUMNS, *FEATURE_COLUMNS))
    models, scored = fit_models(rows, seeds, keep=["is_synthetic_anomaly"])

    def evaluate(place: int, seed: int) -> DataFrame:
        labelled = with_labels(scored, models[place].score_offset, f"isolation_score_{place}")
        q = evaluation.anomaly_quality(labelled).select(
            F.lit(int(seed)).cast("long").alias("seed"), "flagged_rows", "precision", "recall", "f1_score"
        )
        return checkpointed(q)

    parts = [evaluate(place, seed) for place, seed in enumerate(seeds)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


WALK_FORWARD_SCHEMA = (
    "test_month DATE, training_rows BIGINT, scored_rows BIGINT, labelled_anomalies BIGINT, flagged_rows BIGINT, "
    "precision DOUBLE, recall DOUBLE, f1_score DOUBLE, ranking_quality DOUBLE"
)


def walk_forward_evaluation(spark: SparkSession, data_dir: str, seed: int = config.SEED) -> DataFrame:
    """Fit on each month of current payments, then score and evaluate the month after it.

    Payments without a booking time or with a missing model input are left out. Months
    whose preceding month has no rows are not evaluated.
    """
    current = featured(current_payments(tables.payments(spark, data_dir), (*RAW_COLUMNS, "booked_at", "received_at")))
    rows = checkpointed(
        current.where(F.col("booked_at").isNotNull() & model_inputs_present()).select(
            row_key(seed, [*RAW_COLUMNS, *FEATURE_COLUMNS]).alias("row_key"),
            *config.FEATURE_ORDER,
            "is_synthetic_anomaly",
            F.trunc(F.to_date("booked_at"), "month").alias("month"),
        )
    )
    sizes = {r["month"]: r["count"] for r in rows.groupBy("month").count().collect()}
    results: list[tuple] = []
    earlier: dict[date, IsolationForestModel] = {}
    # Each fit already uses every core, so the months run one after another.
    for month in sorted(sizes):
        before, after = (month - timedelta(days=1)).replace(day=1), (month + timedelta(days=31)).replace(day=1)
        own = rows.where(F.col("month") == F.lit(month))
        scores = {}
        if after in sizes:
            earlier[month] = IsolationForest(seed=seed).fit(own, sizes[month], F.col("row_key"))
            scores["own_score"] = earlier[month]
        if before in sizes:
            scores["isolation_score"] = earlier[before]
        if not scores:
            continue
        # One pass gives the scores for this month's cut-off and those of the model before it.
        columns = [isolation_score_column(spark, m.forest)["isolation_score"].alias(name) for name, m in scores.items()]
        scored = checkpointed(own.select("is_synthetic_anomaly", *columns))
        if after in sizes:
            _, (earlier[month].score_offset,) = exact_quantiles(scored, "own_score", [1.0 - config.CONTAMINATION])
        if before not in sizes:
            continue
        found = evaluation.anomaly_quality(with_labels(scored, earlier[before].score_offset)).first()
        labelled = scored.where(F.col("is_synthetic_anomaly") == 1).count()
        ranking = evaluation.ranking_quality(scored).first()["ranking_quality"]
        quality = (found["flagged_rows"], found["precision"], found["recall"], found["f1_score"], ranking)
        results.append((month, sizes[before], sizes[month], labelled, *quality))
    return spark.createDataFrame(results, WALK_FORWARD_SCHEMA)


PROMOTION_SCHEMA = (
    "model_id BIGINT, evaluated_rows BIGINT, labelled_anomalies BIGINT, flagged_rows BIGINT, "
    "precision DOUBLE, recall DOUBLE, ranking_quality DOUBLE, is_promoted BOOLEAN"
)

# Scores this close to a cut-off are not flagged.
_TOLERANCE = 1e-9


def refit_and_promote(
    spark: SparkSession, data_dir: str, known_until: datetime = datetime(2026, 3, 1), seed: int = config.SEED, out_dir: str | None = None
) -> DataFrame:
    """Refit on the payments known at ``known_until``, and compare with the stored models on those booked later.

    Writes under ``out_dir`` the stored models and trees with the refit added, in the tables that the
    scoring jobs read, and ``promoted_model`` with the id of the model that ranks later payments best.
    """
    out = out_dir or run_dir(spark, "refit_and_promote")
    payments = tables.payments(spark, data_dir)
    until = F.lit(known_until).cast("timestamp_ntz")

    # A payment is learnt from as it was known then, and judged as it is known now.
    is_later = F.col("booked_at") >= until
    versions = featured(current_payments_then_and_now(payments, until, SCORING_COLUMNS))
    used = versions.where(F.when(is_later, F.col("is_current")).otherwise(F.col("was_current")) & F.col("booked_at").isNotNull() & model_inputs_present())
    rows = checkpointed(used.select(*RAW_COLUMNS, *FEATURE_COLUMNS, is_later.alias("is_later")))
    refit, _ = fit_model(rows.where(~F.col("is_later")).drop("is_later"), seed=seed, keep=())
    models, nodes = tables.forest_models(spark, data_dir), tables.forest_nodes(spark, data_dir)
    ids = sorted(r["model_id"] for r in models.select("model_id").collect())
    own = max(ids, default=0) + 1
    added = refit.nodes_frame(spark).withColumn("model_id", F.lit(own).cast("long"))
    models.unionByName(refit.model_row(spark, own)).write.mode("overwrite").parquet(f"{out}/forest_models.parquet")
    nodes.unionByName(added).write.mode("overwrite").parquet(f"{out}/forest_nodes.parquet")

    later = rows.where("is_later").drop("is_later")
    results = []
    for model_id in [*ids, own]:  # each scoring run already uses every core
        forest, meta = stored_model(spark, out, model_id)
        scored = checkpointed(with_isolation_scores(later, forest).select("isolation_score", "is_synthetic_anomaly"))
        found = evaluation.anomaly_quality(with_labels(scored, meta["score_offset"] + _TOLERANCE)).first()
        rows, labelled = scored.agg(F.count("*"), F.count_if(F.col("is_synthetic_anomaly") == 1)).first()
        ranking = evaluation.ranking_quality(scored).first()["ranking_quality"]
        results.append((model_id, rows, labelled, found["flagged_rows"], found["precision"], found["recall"], ranking))
    best = max(results, key=lambda r: (r[-1] is not None, r[-1] or 0.0, -r[0]))[0]
    spark.createDataFrame([(best,)], "model_id BIGINT").write.mode("overwrite").parquet(f"{out}/promoted_model")
    return spark.createDataFrame([(*r, r[0] == best) for r in results], PROMOTION_SCHEMA)
