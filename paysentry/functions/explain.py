"""Plain-language reasons for flagged payments, as one native expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysentry import config


def explanation(
    threshold: Column | float | None,
    flag: str = "is_model_anomaly",
    amount: str = "amount_eur",
) -> Column:
    """Ordered reasons joined by '; ' for flagged rows, the fallback when none holds, '' otherwise.

    ``threshold`` is the high-amount cut-off; a NULL threshold or amount never
    gives the amount reason.
    """
    t = threshold if isinstance(threshold, Column) else F.lit(threshold).cast("double")
    reasons = F.concat_ws(
        config.REASON_SEPARATOR,
        F.when(F.col(amount) > t, F.lit(config.REASON_HIGH_AMOUNT)),
        F.when(F.col("is_night_transaction") == 1, F.lit(config.REASON_NIGHT)),
        F.when(F.col("is_foreign_country") == 1, F.lit(config.REASON_FOREIGN)),
        F.when(F.col("is_unusual_category") == 1, F.lit(config.REASON_CATEGORY)),
    )
    return (
        F.when(
            F.col(flag) == 1,
            F.when(reasons == "", F.lit(config.REASON_FALLBACK)).otherwise(reasons),
        )
        .otherwise(F.lit(""))
        .cast("string")
    )


def explanation_sql(threshold: str) -> str:
    """Reference SQL for the explanation, given a SQL expression for the high-amount threshold."""
    return f"""CASE WHEN is_model_anomaly = 1 THEN coalesce(nullif(concat_ws('; ',
         CASE WHEN amount_eur > {threshold} THEN 'unusually high amount' END,
         CASE WHEN is_night_transaction = 1 THEN 'transaction at uncommon hour' END,
         CASE WHEN is_foreign_country = 1 THEN 'foreign country transaction' END,
         CASE WHEN is_unusual_category = 1 THEN 'unusual merchant category' END), ''),
       'unusual combination of transaction features') ELSE '' END"""
