"""Jobs over the payment feed that look at each customer's payments together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentry.operators import customers, levels
from paysentry.operators.dedup import current_payments
from paysentry.schema import RAW_COLUMNS
from paysentry.sources import tables


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely double charges: nearly the same amount again within ten minutes."""
    return customers.repeated_charges(current_payments(tables.payments(spark, data_dir), (*RAW_COLUMNS, "booked_at", "received_at")))


def customer_history_at_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment with its customer's history as known when it arrived."""
    return customers.history_at_payment(tables.payments(spark, data_dir))


def spending_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a customer began to spend at another level, for a week at least."""
    return levels.spending_level_changes(current_payments(tables.payments(spark, data_dir), (*RAW_COLUMNS, "booked_at", "received_at")))
