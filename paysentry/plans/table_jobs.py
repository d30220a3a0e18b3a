"""Loading, exporting, merging and suite jobs around the scored table.

Every job writes under a folder it is given, or a fresh folder inside the shared
folder named by ``spark.checkpoint.dir``; "replace" means Spark's overwrite of the
job's own dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paysentry import config
from paysentry.operators import analysis, quality, reports
from paysentry.operators.dedup import current_payments
from paysentry.functions.explain import explanation
from paysentry.functions.quantile import grouped_exact_quantile
from paysentry.operators.scoring import featured, with_isolation_scores, with_labels
from paysentry.plans.model_jobs import SCORING_COLUMNS, model, score_current
from paysentry.plans.refresh_jobs import on_days
from paysentry.schema import PLAIN_COLUMNS, SCORED, SCORED_COLUMNS
from paysentry.session import run_dir
from paysentry.sources import csv_io, tables


class ConstraintViolation(RuntimeError):
    """Raised by a strict load when a declared constraint is broken."""


def bind_scored(df: DataFrame) -> DataFrame:
    """Bind the first 15 columns of ``df`` by position to the scored schema."""
    cols = df.columns[: len(SCORED.fields)]
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(cols, SCORED.fields)])


def load_scored(export: DataFrame, table_path: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Store the scored export at ``table_path`` (replacing any previous table).

    Returns (stored table, constraint-violation counts). Rows breaking a
    constraint are kept; in strict mode any violation fails the load before
    anything is written.
    """
    rows = bind_scored(export)
    violations = quality.constraint_violations(rows)
    if strict:
        broken = violations.where(F.col("violating_rows") > 0).collect()
        if broken:
            raise ConstraintViolation(", ".join(f"{r['constraint_name']}={r['violating_rows']}" for r in broken))
    rows.write.mode("overwrite").parquet(table_path)
    spark = export.sparkSession
    stored = spark.read.schema(SCORED).parquet(table_path)
    return stored, quality.constraint_violations(stored)


def load_scored_csv(spark: SparkSession, csv_path: str, table_path: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load a delimited scored export (header line skipped, columns bound by position) into a table."""
    return load_scored(csv_io.read_csv(spark, csv_path), table_path, strict)


def load_scored_table(spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    out = out_dir or run_dir(spark, "scored_table")
    stored, violations = load_scored(tables.scored_payments(spark, data_dir), f"{out}/scored_payments", strict)
    violations.write.mode("overwrite").parquet(f"{out}/constraint_violations")
    return stored


def export_scored_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every scored row to one CSV file, highest score first; return the file read back."""
    out = out_dir or run_dir(spark, "scored_csv")
    csv_io.export_scored_csv(tables.scored_payments(spark, data_dir), f"{out}/scored_payments_csv")
    return csv_io.read_csv(spark, f"{out}/scored_payments_csv")


def export_top_anomalies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the 25 highest-scoring flagged rows to one CSV file in rank order; return it read back."""
    out = out_dir or run_dir(spark, "top_anomalies_csv")
    top = analysis.top_anomalies(tables.scored_payments(spark, data_dir))
    csv_io.write_csv(top, f"{out}/top_anomalies_csv")
    schema = StructType([SCORED[c] for c in analysis.TOP_ANOMALY_COLUMNS])
    return csv_io.read_csv(spark, f"{out}/top_anomalies_csv", schema)


_SUITE_SCHEMA = StructType([StructField("name", StringType()), StructField("result_rows", LongType())])


# Short results in a set order, written as one file. Others may grow with the table and
# become part files, which follow the result's order if it has one.
SINGLE_FILE_RESULTS = frozenset({"dq_category_rate", "dq_country_rate"} | set(reports.REPORTS))


def run_suite(scored: DataFrame, suite: dict, out_dir: str, name_column: str, parallel_jobs: int = 4) -> DataFrame:
    """Run every job of ``suite`` over ``scored``; write each result as its own CSV dataset.

    Each job scans only the columns it needs, so ``scored`` should be a stored table.
    Results keep their column order, and empty ones are written too. Returns
    (name, result_rows).
    """
    spark = scored.sparkSession

    def run(name: str) -> tuple[str, int]:
        path = f"{out_dir}/{name}"
        csv_io.write_csv(suite[name](scored), path, single_file=name in SINGLE_FILE_RESULTS)
        return name, spark.read.option("header", True).csv(path).count()

    # Independent results run as concurrent Spark jobs; each is already parallel.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        counts = list(pool.map(run, list(suite)))
    return spark.createDataFrame(counts, _SUITE_SCHEMA).withColumnRenamed("name", name_column)


def data_quality_suite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "data_quality_suite")
    return run_suite(tables.scored_payments(spark, data_dir), quality.CHECKS, out, "check_name")


def reporting_suite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "reporting_suite")
    return run_suite(tables.scored_payments(spark, data_dir), reports.REPORTS, out, "report_name")


def merge_new_keys(existing: DataFrame, batch: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Keyed insert: all existing rows, plus batch rows whose key is not present yet.

    Existing rows are never updated, so repeating the merge with the same batch
    changes nothing.
    """
    return existing.select(*SCORED_COLUMNS).unionByName(new_keys(existing, batch, key))


def new_keys(existing: DataFrame, batch: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Scored rows of ``batch`` whose key does not occur in ``existing``."""
    return batch.select(*SCORED_COLUMNS).join(existing.select(key), key, "left_anti").select(*SCORED_COLUMNS)


def append_scored_batch(spark: SparkSession, data_dir: str, model_id: int = 1, out_dir: str | None = None) -> DataFrame:
    """Score the current payments and add those with new ids to the scored table.

    Only new rows are written, to ``scored_payments_added`` under ``out_dir``; the
    existing table stays as it is. Returns both together. A repeated run with the same
    ``out_dir`` adds nothing.
    """
    added = f"{out_dir or run_dir(spark, 'append_scored_batch')}/scored_payments_added"
    table = existing = tables.scored_payments(spark, data_dir).select(*SCORED_COLUMNS)
    if _exists(spark, added):
        table = existing.unionByName(spark.read.schema(SCORED).parquet(added))
    new_keys(table, score_current(spark, data_dir, model_id)).write.mode("append").options(**PLAIN_COLUMNS).parquet(added)
    return existing.unionByName(spark.read.schema(SCORED).parquet(added))


def score_payments_given_model(spark: SparkSession, data_dir: str, model_id: int = 1, out_dir: str | None = None) -> DataFrame:
    """Score the current payments with a stored model and write the keyed 15-column table."""
    out = out_dir or run_dir(spark, "score_payments")
    score_current(spark, data_dir, model_id).write.mode("overwrite").options(**PLAIN_COLUMNS).parquet(f"{out}/scored_payments")
    return spark.read.schema(SCORED).parquet(f"{out}/scored_payments")


def quarantine_invalid_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write quarantined rows (with reasons) and the valid rows, as a payments table for the scoring jobs."""
    out = out_dir or run_dir(spark, "quarantine")
    payments = tables.payments(spark, data_dir)
    quality.quarantine_invalid_payments(payments).write.mode("overwrite").parquet(f"{out}/quarantine")
    quality.valid_payments(payments).write.mode("overwrite").options(**PLAIN_COLUMNS).parquet(f"{out}/payments.parquet")
    return spark.read.parquet(f"{out}/quarantine")


def score_valid_payments(spark: SparkSession, data_dir: str, model_id: int = 1, out_dir: str | None = None) -> DataFrame:
    """Validate the feed, set invalid rows aside with their reasons, and score the valid ones.

    An id whose latest version is invalid is scored on its latest valid version. Writes
    ``quarantine``, ``payments.parquet`` (the valid rows), ``scored_payments`` and
    ``row_counts`` under ``out_dir``; returns the scored table.
    """
    out = out_dir or run_dir(spark, "score_valid_payments")
    quarantined = quarantine_invalid_payments(spark, data_dir, out)
    scored = score_current(spark, data_dir, model_id, payments_dir=out)
    scored.write.mode("overwrite").options(**PLAIN_COLUMNS).parquet(f"{out}/scored_payments")
    scored = spark.read.schema(SCORED).parquet(f"{out}/scored_payments")
    counted = {
        "feed": tables.payments(spark, data_dir),
        "valid": tables.payments(spark, out),
        "quarantined": quarantined,
        "scored": scored,
    }
    counts = spark.createDataFrame([(name, rows.count()) for name, rows in counted.items()], "step STRING, row_count BIGINT")
    counts.write.mode("overwrite").parquet(f"{out}/row_counts")
    return scored


def write_clustered(rows: DataFrame, path: str, slices: int = 8) -> None:
    """Write ``rows`` as ``slices ** 2`` files, each with few booking days and few customers.

    Booking days are cut into ``slices`` spans with about as many rows each, and every span into
    ranges of customers by Spark's range partitioning, which also splits a very large customer.
    """
    days = rows.groupBy("booking_date").count().orderBy("booking_date").collect()  # one for each calendar day
    total, before, last_days = sum(r["count"] for r in days), 0, []
    for row in days:
        before += row["count"]
        if before * slices >= total * (len(last_days) + 1) and row["booking_date"] is not None:
            last_days.append(row["booking_date"])
    span = sum(((F.col("booking_date") > F.lit(day)).cast("int") for day in last_days), F.lit(0))
    order = [F.coalesce(span, F.lit(0)), F.col("customer_id"), F.col("transaction_id")]
    rows.repartitionByRange(slices**2, *order).sortWithinPartitions("customer_id", "booking_date").write.mode("overwrite").parquet(path)


def file_ranges(table: DataFrame) -> DataFrame:
    """Rows, booking days and customers that each file of a stored table covers."""
    return table.groupBy(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_id")).agg(
        F.count("*").alias("row_count"),
        F.min("booking_date").alias("first_date"),
        F.max("booking_date").alias("last_date"),
        F.min("customer_id").alias("first_customer"),
        F.max("customer_id").alias("last_customer"),
    )


def clustered_scored_table(spark: SparkSession, data_dir: str, model_id: int = 1, out_dir: str | None = None) -> DataFrame:
    """Score the feed and store the table so that a day or a customer is found in few of its 64 files.

    The table is ``scored_payments`` under ``out_dir``. Returns what each file covers.
    """
    path = f"{out_dir or run_dir(spark, 'clustered_scored_table')}/scored_payments"
    scored = score_current(spark, data_dir, model_id, keep=["booked_at"]).where(F.col("transaction_id").isNotNull())
    write_clustered(scored.select(*SCORED_COLUMNS, F.to_date("booked_at").alias("booking_date")), path)
    return file_ranges(spark.read.parquet(path))


# --- Scoring one booking day at a time --------------------------------------------

STAGING = "_staged_scores"
STAGING_DONE = "_staged_scores_done"


def daily_partitioned_scoring(
    spark: SparkSession,
    data_dir: str,
    model_id: int = 1,
    out_dir: str | None = None,
    stop_after_days: int | None = None,
    days_per_job: int = 31,
    redo_days: Sequence[date | None] = (),
) -> DataFrame:
    """Score the current payments into a table partitioned by booking date, resumably.

    1. Current rows are scored once and staged, partitioned by booking date; a
       marker records that the staging is complete, so a restart reuses it.
    2. Each day's amount threshold (0.97 quantile of that day's rows) comes from
       one grouped aggregate over the staged amounts.
    3. Days are written in batches of ``days_per_job`` booking days, oldest
       first, one Spark job per batch: a job reads only its days' staged
       partitions (partition pruning), joins each row to its day's threshold
       (a broadcast table of at most ``days_per_job`` rows, so no shuffle) and
       replaces exactly those days' partitions (dynamic partition overwrite).
       The output committer moves a day's files into place only when its job
       commits, so the committed partitions are the record of finished days; a
       restarted run writes only the days still missing, and a run stopped
       inside a batch loses that batch's work only. ``stop_after_days`` ends
       the run early, as an interrupted run would.

    ``redo_days`` names booking days to score again from the feed as it is now; their
    partitions are replaced, finished or not; None is the day without booking times. Name
    both days of a payment that moved from one to another. A day that has lost all its
    payments keeps its old rows; a table that must drop them is kept by ``refresh_jobs``.
    """
    out = out_dir or run_dir(spark, "daily_scoring")
    staging = f"{out}/{STAGING}"
    staged_before = _exists(spark, f"{out}/{STAGING_DONE}")
    if redo_days or not staged_before:
        forest, meta = model(spark, data_dir, model_id)
        rows = featured(current_payments(tables.payments(spark, data_dir), SCORING_COLUMNS)).withColumn(
            "booking_date", F.to_date("booked_at")
        )
        if staged_before:
            rows = rows.where(on_days(redo_days))
        scored = with_labels(with_isolation_scores(rows, forest), meta["score_offset"])
        # A day's rows go to few tasks, so the number of files does not grow with the tasks.
        staged_rows = scored.select(*[c for c in SCORED_COLUMNS if c != "explanation"], "booking_date")
        staged_rows.hint("rebalance", "booking_date").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic" if staged_before else "static"
        ).partitionBy("booking_date").parquet(staging)
        spark.createDataFrame([(staging,)], "path STRING").write.mode("overwrite").parquet(f"{out}/{STAGING_DONE}")
    staged = spark.read.parquet(staging)
    thresholds = {
        _day_key(r["booking_date"]): r["quantile"]
        for r in grouped_exact_quantile(staged, "booking_date", "amount_eur", config.HIGH_AMOUNT_QUANTILE).collect()
    }
    days = [r["booking_date"] for r in staged.select("booking_date").distinct().collect()]
    days.sort(key=lambda d: (d is not None, d))
    finished = _finished_days(spark, out) - {_day_key(d) for d in redo_days}
    todo = [d for d in days if _day_key(d) not in finished]
    if stop_after_days is not None:
        todo = todo[:stop_after_days]
    for start in range(0, len(todo), days_per_job):
        batch = todo[start : start + days_per_job]
        cuts = spark.createDataFrame(
            [(d, thresholds.get(_day_key(d))) for d in batch], "cut_day DATE, day_threshold DOUBLE"
        )
        rows = staged.where(on_days(batch)).join(
            F.broadcast(cuts), F.col("booking_date").eqNullSafe(F.col("cut_day")), "inner"
        )
        rows.select(
            *[
                explanation(F.col("day_threshold")).alias(c) if c == "explanation" else F.col(c)
                for c in SCORED_COLUMNS
            ],
            "booking_date",
        ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("booking_date").parquet(
            f"{out}/scored"
        )
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCORED.fields) + ", booking_date DATE"
    return spark.read.schema(schema).parquet(f"{out}/scored")


def _day_key(d) -> str:
    return "null" if d is None else d.isoformat()


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(1).collect()
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise


def _finished_days(spark: SparkSession, out: str) -> set[str]:
    """Days whose partition has been committed."""
    if not _exists(spark, f"{out}/scored"):
        return set()
    days = spark.read.parquet(f"{out}/scored").select(F.col("booking_date").cast("date")).distinct()
    return {_day_key(row["booking_date"]) for row in days.collect()}
