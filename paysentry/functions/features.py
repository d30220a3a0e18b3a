"""The four model features as built-in column expressions.

All four run inside whole-stage code generation; none needs Python. Codes are
compared exactly: no trimming or case folding, so ``'de'`` is foreign.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry import config


def amount_log(amount: str = "amount_eur") -> Column:
    """ln(1 + amount); NULL when the amount is NULL or at most -1."""
    a = F.col(amount)
    return F.when(a > -1, F.log1p(a)).cast("double")


def night_flag(hour: str = "transaction_hour", night_hours: Sequence[int] = config.NIGHT_HOURS) -> Column:
    """1 for the night hours, else 0; NULL and out-of-range hours give 0."""
    return F.coalesce(F.col(hour).isin(list(night_hours)), F.lit(False)).cast("int")


def foreign_flag(country: str = "country", home_country: str = config.HOME_COUNTRY) -> Column:
    """0 only for exactly the home country, else 1 (NULL and '' included)."""
    return (~F.col(country).eqNullSafe(F.lit(home_country))).cast("int")


def unusual_category_flag(
    category: str = "merchant_category", categories: Sequence[str] = config.UNUSUAL_CATEGORIES
) -> Column:
    """1 for the high-risk categories, else 0; NULL gives 0."""
    return F.coalesce(F.col(category).isin(list(categories)), F.lit(False)).cast("int")


def add_features(
    df: DataFrame,
    home_country: str = config.HOME_COUNTRY,
    night_hours: Sequence[int] = config.NIGHT_HOURS,
    unusual_categories: Sequence[str] = config.UNUSUAL_CATEGORIES,
) -> DataFrame:
    """Append amount_log, is_night_transaction, is_foreign_country, is_unusual_category."""
    return df.withColumns(
        {
            "amount_log": amount_log(),
            "is_night_transaction": night_flag(night_hours=night_hours),
            "is_foreign_country": foreign_flag(home_country=home_country),
            "is_unusual_category": unusual_category_flag(categories=unusual_categories),
        }
    )


# Reference SQL over the raw payments table, one output row per stored row.
AMOUNT_LOG_SQL_EXPR = "CASE WHEN amount_eur > -1 THEN ln(1 + amount_eur) END AS amount_log"
NIGHT_SQL_EXPR = "CASE WHEN transaction_hour IN (0, 1, 2, 3, 4, 23) THEN 1 ELSE 0 END AS is_night_transaction"
FOREIGN_SQL_EXPR = "CASE WHEN country IS NOT DISTINCT FROM 'DE' THEN 0 ELSE 1 END AS is_foreign_country"
UNUSUAL_SQL_EXPR = (
    "CASE WHEN merchant_category IN ('luxury_goods', 'cash_withdrawal', 'unknown_merchant', 'electronics') "
    "THEN 1 ELSE 0 END AS is_unusual_category"
)

TRANSACTION_FEATURES_SQL = f"""
SELECT transaction_id, received_at, amount_eur, transaction_hour, country, merchant_category,
       {AMOUNT_LOG_SQL_EXPR}, {NIGHT_SQL_EXPR}, {FOREIGN_SQL_EXPR}, {UNUSUAL_SQL_EXPR}
FROM payments
"""
AMOUNT_LOG_FEATURE_SQL = f"SELECT transaction_id, received_at, amount_eur, {AMOUNT_LOG_SQL_EXPR} FROM payments"
NIGHT_FLAG_SQL = f"SELECT transaction_id, received_at, transaction_hour, {NIGHT_SQL_EXPR} FROM payments"
FOREIGN_COUNTRY_FLAG_SQL = f"SELECT transaction_id, received_at, country, {FOREIGN_SQL_EXPR} FROM payments"
UNUSUAL_CATEGORY_FLAG_SQL = f"SELECT transaction_id, received_at, merchant_category, {UNUSUAL_SQL_EXPR} FROM payments"
