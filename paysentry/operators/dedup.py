"""Reduce a payment feed to one row per transaction id.

The feed carries exact copies, re-sends and corrections of the same id. The current
version of an id is its latest-received row; the first delivery is its
earliest-received row. Remaining ties go to the row that is smallest column by
column in table order, NULL first, so the choice never depends on partitioning.
Ids are spread thinly (a handful of rows each), so one shuffle by id suffices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paysentry.schema import PAYMENT_COLUMNS


def _versions(df: DataFrame, latest: bool, key: str = "transaction_id") -> WindowSpec:
    """The rows of each id, best first; they need column ``_key_hash``."""
    received = F.col("received_at").desc_nulls_last() if latest else F.col("received_at").asc_nulls_first()
    tie_break = [F.col(c).asc_nulls_first() for c in df.columns if c not in (key, "received_at")]
    return Window.partitionBy("_key_hash", key).orderBy(received, *tie_break)


def _pick_one_per_id(df: DataFrame, latest: bool, key: str = "transaction_id") -> DataFrame:
    # Ids often share their first characters; sorted by hash first, most are told apart by one number.
    ranked = df.withColumn("_key_hash", F.xxhash64(key)).withColumn("_pick", F.row_number().over(_versions(df, latest, key)))
    return ranked.where(F.col("_pick") == 1).drop("_pick", "_key_hash")


def current_payments(payments: DataFrame, columns: Sequence[str] = PAYMENT_COLUMNS) -> DataFrame:
    """One row per transaction_id: the latest received version, all columns unchanged.

    ``columns`` may name the first columns of the table only, besides ``received_at``:
    versions that tie on them are equal in the result, so the others need no shuffle.
    """
    return _pick_one_per_id(payments.select(*columns), latest=True)


def current_payments_then_and_now(payments: DataFrame, until: Column, columns: Sequence[str] = PAYMENT_COLUMNS) -> DataFrame:
    """The rows of ``current_payments`` for the whole feed and for what was received before ``until``, in one pass.

    They are marked in ``is_current`` and ``was_current``; a row may be both.
    """
    df = payments.select(*columns)
    w = _versions(df, latest=True)
    known = F.coalesce(F.col("received_at") < until, F.lit(False))
    marked = df.withColumns({"_key_hash": F.xxhash64("transaction_id"), "_known": known}).withColumns(
        {
            "is_current": F.lag("_known").over(w).isNull(),
            # Later arrivals come first, so the first known row follows them or nothing.
            "was_current": F.col("_known") & ~F.coalesce(F.lag("_known").over(w), F.lit(False)),
        }
    )
    return marked.where("is_current or was_current").drop("_key_hash", "_known")


def first_received_payments(payments: DataFrame) -> DataFrame:
    """One row per transaction_id: the earliest received delivery."""
    return _pick_one_per_id(payments.select(*PAYMENT_COLUMNS), latest=False)


def upsert_current(current: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge a later arrival batch into a current table by the same rule (later received wins)."""
    return current_payments(current.select(*PAYMENT_COLUMNS).unionByName(arrivals.select(*PAYMENT_COLUMNS)))


def _pick_one_per_id_sql(received_order: str) -> str:
    columns = ", ".join(PAYMENT_COLUMNS)
    tie_break = ", ".join(f"{c} ASC NULLS FIRST" for c in PAYMENT_COLUMNS if c not in ("transaction_id", "received_at"))
    return f"""
SELECT {columns}
FROM (
    SELECT {columns},
           ROW_NUMBER() OVER (
               PARTITION BY transaction_id ORDER BY received_at {received_order}, {tie_break}
           ) AS pick
    FROM payments
) AS ranked
WHERE pick = 1
"""


# The current version of each id: latest received, then the smallest row.
CURRENT_PAYMENTS_SQL = _pick_one_per_id_sql("DESC NULLS LAST")

# The first delivery of each id: earliest received, then the smallest row.
FIRST_RECEIVED_PAYMENTS_SQL = _pick_one_per_id_sql("ASC NULLS FIRST")
