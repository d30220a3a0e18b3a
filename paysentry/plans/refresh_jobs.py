"""Keep a day-partitioned scored table up to date as payments arrive late or are corrected.

The table is a folder of finished day partitions and a log. Each entry of the log names the
folder that holds a booking day from that version on, or none for a day that has lost all
its payments. A refresh writes the changed days into a new folder and then appends its
entries, so readers see whole days, old or new, and a stopped refresh leaves the table as it
was. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry import config
from paysentry.functions.explain import explanation
from paysentry.functions.quantile import grouped_exact_quantile
from paysentry.operators.dedup import current_payments
from paysentry.operators.scoring import featured, with_isolation_scores, with_labels
from paysentry.plans.model_jobs import SCORING_COLUMNS, model
from paysentry.schema import RAW_COLUMNS, SCORED, SCORED_COLUMNS
from paysentry.session import materialize, run_dir
from paysentry.sources import tables
from paysentry.sources.tables import path_exists

_LOG = "version LONG, booking_date DATE, folder STRING"
_DAY_TABLE = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCORED.fields) + ", booking_date DATE"

# Scores this close to the cut-off may fall on either side of it.
_TOLERANCE = 1e-9


def on_days(days: Sequence[date | None]) -> Column:
    """Rows of the booking days, None being the day of payments without a booking time."""
    named = F.col("booking_date").isin([d for d in days if d is not None])
    return named | F.col("booking_date").isNull() if None in days else named


class DayTable:
    """A scored table by booking day, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def log(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.path}/log"):
            return self.spark.createDataFrame([], _LOG)
        return self.spark.read.schema(_LOG).parquet(f"{self.path}/log")

    def folders(self) -> dict[date | None, str]:
        """The folder of each booking day that has rows, at most one for every calendar day."""
        latest = self.log().groupBy("booking_date").agg(F.max_by("folder", "version").alias("folder"))
        return {r["booking_date"]: r["folder"] for r in latest.collect() if r["folder"] is not None}

    def read(self) -> DataFrame:
        """All scored rows with their booking_date."""
        days: dict[str, list[date | None]] = {}
        for day, folder in self.folders().items():
            days.setdefault(folder, []).append(day)
        rows = self.spark.createDataFrame([], _DAY_TABLE)
        for folder, own in days.items():  # Spark prunes the folder's other partitions
            rows = rows.unionByName(self.spark.read.schema(_DAY_TABLE).parquet(f"{self.path}/{folder}").where(on_days(own)))
        return rows

    def replace(self, days: Sequence[date | None], rows: DataFrame) -> None:
        """Let ``rows`` be all rows of ``days`` from now on; days without any leave the table."""
        version = (self.log().agg(F.max("version")).first()[0] or 0) + 1
        folder = f"days/{run_dir(self.spark, 'days').rsplit('/', 1)[-1]}"
        rows.hint("rebalance", "booking_date").write.partitionBy("booking_date").parquet(f"{self.path}/{folder}")
        stored = self.spark.read.schema(_DAY_TABLE).parquet(f"{self.path}/{folder}").select("booking_date").distinct()
        filled = {r["booking_date"] for r in stored.collect()}
        entries = [(version, day, folder if day in filled else None) for day in days]
        # One file, so that all days change together.
        self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")


def changed_days(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Booking days on which two versions of a keyed table differ, with what changed.

    A payment that moved to another day is removed from one and added to the other.
    """
    values = F.struct(*[c for c in RAW_COLUMNS if c != "transaction_id"])
    none = F.lit(None)
    old = stored.select("booking_date", "transaction_id", values.alias("before"), (F.col("anomaly_score") > _TOLERANCE).alias("flagged"))
    new = current.select("booking_date", "transaction_id", values.alias("after"))
    pairs = (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy("booking_date", "transaction_id")
        .agg(F.first("before", True).alias("before"), F.first("after", True).alias("after"), F.max("flagged").alias("flagged"))
    )
    was, stays = F.col("before").isNotNull(), F.col("after").isNotNull()
    counts = {
        "rows_before": was,
        "rows_after": stays,
        "added_rows": ~was,
        "removed_rows": ~stays,
        "corrected_rows": was & stays & ~F.col("before").eqNullSafe(F.col("after")),
        "flagged_before": F.coalesce("flagged", F.lit(False)),
    }
    days = pairs.groupBy("booking_date").agg(*[F.count_if(test).alias(name) for name, test in counts.items()])
    return days.where("added_rows + removed_rows + corrected_rows > 0")


def scored_days(rows: DataFrame, forest, score_offset: float) -> DataFrame:
    """Score current payments of whole booking days; each day explains high amounts by its own threshold."""
    columns = [c for c in SCORED_COLUMNS if c != "explanation"]
    scored = materialize(with_labels(with_isolation_scores(rows, forest), score_offset).select(*columns, "booking_date"), "day_scores")
    cuts = grouped_exact_quantile(scored, "booking_date", "amount_eur", config.HIGH_AMOUNT_QUANTILE)
    cuts = cuts.select(F.col("booking_date").alias("_day"), "quantile")
    joined = scored.join(F.broadcast(cuts), F.col("booking_date").eqNullSafe(F.col("_day")), "left")  # a row for each day
    return joined.withColumn("explanation", explanation(F.col("quantile"))).select(*SCORED_COLUMNS, "booking_date")


def refresh(table: DayTable, payments: DataFrame, forest, score_offset: float) -> DataFrame:
    """Bring ``table`` up to date with the feed: score the booking days that changed, and only these.

    An empty table gets all days. Returns a row for each changed day: its rows and flagged rows
    before and after, and the rows added, removed and corrected. Running it again changes nothing.
    """
    current = materialize(
        featured(current_payments(payments, SCORING_COLUMNS)).withColumn("booking_date", F.to_date("booked_at")), "current"
    )
    changes = materialize(changed_days(table.read(), current), "changed_days")
    days = [r["booking_date"] for r in changes.select("booking_date").collect()]
    if days:
        table.replace(days, scored_days(current.where(on_days(days)), forest, score_offset))
    flagged = table.read().where(on_days(days)).groupBy(F.col("booking_date").alias("_day"))
    flagged = flagged.agg(F.count_if(F.col("anomaly_score") > _TOLERANCE).alias("flagged"))
    return changes.join(flagged, F.col("booking_date").eqNullSafe(F.col("_day")), "left").select(
        *changes.columns, F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged_after")
    )


def refresh_changed_days(
    spark: SparkSession, data_dir: str, model_id: int = 1, known_until: datetime = datetime(2026, 3, 15), out_dir: str | None = None
) -> DataFrame:
    """Score the payments received before ``known_until``, then take in all others.

    The table is kept in ``scored_days`` under ``out_dir``; one that is there already is only refreshed.
    """
    table = DayTable(spark, f"{out_dir or run_dir(spark, 'refresh_changed_days')}/scored_days")
    forest, meta = model(spark, data_dir, model_id)
    payments = tables.payments(spark, data_dir)
    if not table.folders():
        refresh(table, payments.where(F.col("received_at") < F.lit(known_until).cast("timestamp_ntz")), forest, meta["score_offset"])
    return refresh(table, payments, forest, meta["score_offset"])
