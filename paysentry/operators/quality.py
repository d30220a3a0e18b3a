"""Data-quality checks on the scored table and on the raw feed.

A check that finds rows returns them; it never fails the job. Text codes are
compared exactly: '' is missing, ' ' is not. Checks that list rows are narrow
filters (no shuffle); counting checks are single aggregates.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry import config
from paysentry.operators.reports import group_summary
from paysentry.schema import NOT_NULL_COLUMNS, PAYMENT_COLUMNS


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _invalid_amount(c: str = "amount_eur", max_amount: float = config.MAX_VALID_AMOUNT) -> Column:
    return (F.col(c) <= 0) | (F.col(c) > max_amount)


def _invalid_hour(c: str = "transaction_hour") -> Column:
    return (F.col(c) < config.MIN_HOUR) | (F.col(c) > config.MAX_HOUR)


def dq_overview(scored: DataFrame) -> DataFrame:
    """Rows and distinct non-null customers."""
    return scored.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def _missing_sum(cond: Column) -> Column:
    # SUM(CASE ...) semantics: NULL over an empty table.
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def dq_missing_values(scored: DataFrame) -> DataFrame:
    """Missing values in the six required raw columns (NULL or '' for text, NULL for numbers)."""
    return scored.agg(
        _missing_sum(_blank("transaction_id")).alias("missing_transaction_id"),
        _missing_sum(_blank("customer_id")).alias("missing_customer_id"),
        _missing_sum(F.col("amount_eur").isNull()).alias("missing_amount_eur"),
        _missing_sum(F.col("transaction_hour").isNull()).alias("missing_transaction_hour"),
        _missing_sum(_blank("country")).alias("missing_country"),
        _missing_sum(_blank("merchant_category")).alias("missing_merchant_category"),
    )


def dq_duplicate_ids(scored: DataFrame) -> DataFrame:
    """Ids occurring more than once, with their counts."""
    return (
        scored.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def dq_invalid_amounts(scored: DataFrame, max_amount: float = config.MAX_VALID_AMOUNT) -> DataFrame:
    """Rows with amount <= 0 or above ``max_amount``, largest first."""
    return (
        scored.where(_invalid_amount(max_amount=max_amount))
        .select("transaction_id", "customer_id", "amount_eur", "country", "merchant_category")
        .orderBy(F.col("amount_eur").desc(), F.col("transaction_id").asc_nulls_first())
    )


def dq_invalid_hours(scored: DataFrame) -> DataFrame:
    """Rows whose hour lies outside 0 to 23 (NULL hours are not listed)."""
    return scored.where(_invalid_hour()).select("transaction_id", "customer_id", "transaction_hour")


def _rate_by(scored: DataFrame, key: str) -> DataFrame:
    return (
        group_summary(scored, [key])
        .select(key, "transaction_count", "model_anomalies", "anomaly_rate_percent")
        .orderBy(F.col("anomaly_rate_percent").desc_nulls_last(), F.col(key).asc_nulls_first())
    )


def dq_category_rate(scored: DataFrame) -> DataFrame:
    """Anomaly rate per merchant category, highest first."""
    return _rate_by(scored, "merchant_category")


def dq_country_rate(scored: DataFrame) -> DataFrame:
    """Anomaly rate per country, highest first."""
    return _rate_by(scored, "country")


def dq_unexplained(scored: DataFrame) -> DataFrame:
    """Flagged rows with a NULL or '' explanation."""
    return scored.where((F.col("is_model_anomaly") == 1) & _blank("explanation")).select(
        "transaction_id",
        "customer_id",
        "amount_eur",
        "country",
        "merchant_category",
        "anomaly_score",
        "explanation",
    )


def _lacks(phrase: str) -> Column:
    return ~F.col("explanation").ilike(f"%{phrase}%")


def dq_inconsistent_explanations(scored: DataFrame) -> DataFrame:
    """Flagged, explained rows where a set feature flag's phrase is missing (ASCII case ignored)."""
    lacking = (
        ((F.col("is_night_transaction") == 1) & _lacks(config.PHRASE_NIGHT))
        | ((F.col("is_foreign_country") == 1) & _lacks(config.PHRASE_FOREIGN))
        | ((F.col("is_unusual_category") == 1) & _lacks(config.PHRASE_CATEGORY))
    )
    return scored.where((F.col("is_model_anomaly") == 1) & ~_blank("explanation") & lacking).select(
        "transaction_id", "is_night_transaction", "is_foreign_country", "is_unusual_category", "explanation"
    )


CHECKS = {
    "dq_overview": dq_overview,
    "dq_missing_values": dq_missing_values,
    "dq_duplicate_ids": dq_duplicate_ids,
    "dq_invalid_amounts": dq_invalid_amounts,
    "dq_invalid_hours": dq_invalid_hours,
    "dq_category_rate": dq_category_rate,
    "dq_country_rate": dq_country_rate,
    "dq_unexplained": dq_unexplained,
    "dq_inconsistent_explanations": dq_inconsistent_explanations,
}


def constraint_violations(scored: DataFrame) -> DataFrame:
    """Rows violating each declared constraint: the key, then twelve NOT NULL columns.

    One aggregate computes all thirteen counts; ``stack`` turns them into rows.
    """
    counts = scored.agg(
        (F.count(F.lit(1)) - F.count_distinct("transaction_id")).alias("primary_key:transaction_id"),
        *[F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in NOT_NULL_COLUMNS],
    )
    names = counts.columns
    pairs = ", ".join(f"'{n}', coalesce(`{n}`, 0L)" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (constraint_name, violating_rows)")


def raw_quality_counts(payments: DataFrame) -> DataFrame:
    """One row of raw-feed quality counts: rows, distinct ids, exact repeats, missing and invalid values.

    Rows are grouped by id, a 128-bit hash of all their values and the rules they
    break, so the shuffle carries no text. Every count is a weighted sum over the groups.
    """
    rules = {
        "missing_transaction_id": _blank("transaction_id"),
        "missing_customer_id": _blank("customer_id"),
        "missing_amount_eur": F.col("amount_eur").isNull(),
        "missing_transaction_hour": F.col("transaction_hour").isNull(),
        "missing_country": _blank("country"),
        "missing_merchant_category": _blank("merchant_category"),
        "invalid_amounts": _invalid_amount(),
        "invalid_hours": _invalid_hour(),
    }
    # Hashes pass over NULLs, so where they stand is hashed too.
    values = [*PAYMENT_COLUMNS, *[F.col(c).isNull() for c in PAYMENT_COLUMNS]]
    broken = sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules.values())), F.lit(0))
    groups = payments.groupBy(
        "transaction_id",
        F.xxhash64(*values).alias("_first"),
        F.xxhash64(F.lit(1), *values).alias("_second"),
        broken.alias("_broken"),
    ).agg(F.count(F.lit(1)).alias("_n"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    return groups.agg(
        total(F.col("_n")).alias("total_rows"),
        F.count_distinct("transaction_id").alias("distinct_ids"),
        total(F.col("_n") - 1).alias("exact_repeat_rows"),
        *[
            total(F.when(F.col("_broken").bitwiseAND(1 << i) != 0, F.col("_n"))).alias(name)
            for i, name in enumerate(rules)
        ],
    )


# Reason codes of the quarantine, in the order they are listed.
QUARANTINE_RULES = (
    ("missing_transaction_id", lambda: _blank("transaction_id")),
    ("missing_customer_id", lambda: _blank("customer_id")),
    ("missing_amount", lambda: F.col("amount_eur").isNull()),
    ("missing_hour", lambda: F.col("transaction_hour").isNull()),
    ("missing_country", lambda: _blank("country")),
    ("missing_category", lambda: _blank("merchant_category")),
    ("invalid_amount", lambda: _invalid_amount()),
    ("invalid_hour", lambda: _invalid_hour()),
)


def with_quarantine_reasons(payments: DataFrame) -> DataFrame:
    """Append ``reasons``: the codes of every broken rule, in rule order (empty when valid)."""
    codes = [F.when(rule(), F.lit(code)) for code, rule in QUARANTINE_RULES]
    return payments.withColumn("reasons", F.array_compact(F.array(*codes)))


def breaks_a_rule() -> Column:
    """Whether ``reasons`` would name a rule, told without building the list."""
    return F.coalesce(reduce(or_, (rule() for _, rule in QUARANTINE_RULES)), F.lit(False))


def quarantine_invalid_payments(payments: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, with their reasons."""
    return (
        with_quarantine_reasons(payments.where(breaks_a_rule()))
        .select(
            "transaction_id",
            "customer_id",
            "amount_eur",
            "transaction_hour",
            "country",
            "merchant_category",
            "received_at",
            "reasons",
        )
    )


def valid_payments(payments: DataFrame) -> DataFrame:
    """Rows breaking no rule: the scoring input after quarantine."""
    return payments.where(~breaks_a_rule())


# --- Reference SQL (DuckDB) -------------------------------------------------------

DQ_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS total_transactions, count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM scored_payments"""

DQ_DUPLICATE_IDS_SQL = """
SELECT transaction_id, count(*)::BIGINT AS duplicate_count
FROM scored_payments GROUP BY transaction_id HAVING count(*) > 1"""

DQ_INVALID_AMOUNTS_SQL = """
SELECT transaction_id, customer_id, amount_eur, country, merchant_category
FROM scored_payments WHERE amount_eur <= 0 OR amount_eur > 100000
ORDER BY amount_eur DESC, transaction_id ASC NULLS FIRST"""

DQ_INVALID_HOURS_SQL = """
SELECT transaction_id, customer_id, transaction_hour
FROM scored_payments WHERE transaction_hour < 0 OR transaction_hour > 23"""


def _rate_sql(key: str) -> str:
    return f"""
SELECT {key}, count(*)::BIGINT AS transaction_count, sum(is_model_anomaly)::BIGINT AS model_anomalies,
       ((20000 * sum(is_model_anomaly) + count(*)) // (2 * count(*))) / 100.0 AS anomaly_rate_percent
FROM scored_payments GROUP BY {key}
ORDER BY anomaly_rate_percent DESC NULLS LAST, {key} ASC NULLS FIRST"""


DQ_CATEGORY_RATE_SQL = _rate_sql("merchant_category")
DQ_COUNTRY_RATE_SQL = _rate_sql("country")

DQ_UNEXPLAINED_SQL = """
SELECT transaction_id, customer_id, amount_eur, country, merchant_category, anomaly_score, explanation
FROM scored_payments
WHERE is_model_anomaly = 1 AND (explanation IS NULL OR explanation = '')"""

CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    ["SELECT 'primary_key:transaction_id' AS constraint_name, "
     "(count(*) - count(DISTINCT transaction_id))::BIGINT "
     "AS violating_rows FROM scored_payments"]
    + [f"SELECT 'not_null:{c}', count(*) FILTER (WHERE {c} IS NULL)::BIGINT FROM scored_payments"
       for c in NOT_NULL_COLUMNS]
)

RAW_QUALITY_COUNTS_SQL = """
SELECT count(*)::BIGINT AS total_rows,
       count(DISTINCT transaction_id)::BIGINT AS distinct_ids,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)))::BIGINT AS exact_repeat_rows,
       count(*) FILTER (WHERE transaction_id IS NULL OR transaction_id = '')::BIGINT AS missing_transaction_id,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id = '')::BIGINT AS missing_customer_id,
       count(*) FILTER (WHERE amount_eur IS NULL)::BIGINT AS missing_amount_eur,
       count(*) FILTER (WHERE transaction_hour IS NULL)::BIGINT AS missing_transaction_hour,
       count(*) FILTER (WHERE country IS NULL OR country = '')::BIGINT AS missing_country,
       count(*) FILTER (WHERE merchant_category IS NULL OR merchant_category = '')::BIGINT AS missing_merchant_category,
       count(*) FILTER (WHERE amount_eur <= 0 OR amount_eur > 100000)::BIGINT AS invalid_amounts,
       count(*) FILTER (WHERE transaction_hour < 0 OR transaction_hour > 23)::BIGINT AS invalid_hours
FROM payments"""

QUARANTINE_INVALID_PAYMENTS_SQL = """
SELECT * FROM (
  SELECT transaction_id, customer_id, amount_eur, transaction_hour, country, merchant_category, received_at,
         list_filter([
           CASE WHEN transaction_id IS NULL OR transaction_id = '' THEN 'missing_transaction_id' END,
           CASE WHEN customer_id IS NULL OR customer_id = '' THEN 'missing_customer_id' END,
           CASE WHEN amount_eur IS NULL THEN 'missing_amount' END,
           CASE WHEN transaction_hour IS NULL THEN 'missing_hour' END,
           CASE WHEN country IS NULL OR country = '' THEN 'missing_country' END,
           CASE WHEN merchant_category IS NULL OR merchant_category = '' THEN 'missing_category' END,
           CASE WHEN amount_eur <= 0 OR amount_eur > 100000 THEN 'invalid_amount' END,
           CASE WHEN transaction_hour < 0 OR transaction_hour > 23 THEN 'invalid_hour' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM payments) q
WHERE len(reasons) > 0"""
