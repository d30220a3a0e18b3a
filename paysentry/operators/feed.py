"""Feed-level views by booking day: arrival delays and the flagged share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.functions.money import rate_percent

# Upper bounds of the arrival-delay buckets, in seconds.
DELAY_BUCKETS = (("within_5_minutes", 300), ("within_1_hour", 3600), ("within_1_day", 86400))


def late_arrival_profile(payments: DataFrame) -> DataFrame:
    """Per booking date: rows by delay between booking and arrival (to the microsecond).

    A row counts in the first bucket whose bound its delay does not pass;
    ``later`` holds delays above a day and ``before_booking`` rows received
    before they were booked. Rows with NULL booked_at form the NULL date.
    ``max_delay_hours`` is the largest delay, in hours.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("booked_at"), F.col("received_at"))
    rows = payments.select(F.to_date("booked_at").alias("booking_date"), delay.alias("_d"))
    aggs = [F.count(F.lit(1)).alias("transaction_count"), F.count_if(F.col("_d") < 0).alias("before_booking")]
    lower = 0
    for name, bound in DELAY_BUCKETS:
        upper = bound * 1_000_000
        aggs.append(F.count_if((F.col("_d") >= lower) & (F.col("_d") <= upper)).alias(name))
        lower = upper + 1
    aggs.append(F.count_if(F.col("_d") >= lower).alias("later"))
    aggs.append((F.max("_d") / F.lit(3.6e9)).alias("max_delay_hours"))
    return rows.groupBy("booking_date").agg(*aggs)


def daily_anomaly_rate(labelled: DataFrame) -> DataFrame:
    """Per booking date of labelled rows: rows, flagged rows and anomaly rate (exact, half up)."""
    return (
        labelled.groupBy(F.to_date("booked_at").alias("booking_date"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_if(F.col("is_model_anomaly") == 1).alias("model_anomalies"),
        )
        .withColumn("anomaly_rate_percent", rate_percent("model_anomalies", "transaction_count"))
    )


# --- Reference SQL (DuckDB) -------------------------------------------------------

LATE_ARRIVAL_PROFILE_SQL = """
WITH d AS (
  SELECT CAST(booked_at AS DATE) AS booking_date, date_diff('microsecond', booked_at, received_at) AS us
  FROM payments
)
SELECT booking_date,
       count(*)::BIGINT AS transaction_count,
       count(*) FILTER (WHERE us < 0)::BIGINT AS before_booking,
       count(*) FILTER (WHERE us BETWEEN 0 AND 300000000)::BIGINT AS within_5_minutes,
       count(*) FILTER (WHERE us BETWEEN 300000001 AND 3600000000)::BIGINT AS within_1_hour,
       count(*) FILTER (WHERE us BETWEEN 3600000001 AND 86400000000)::BIGINT AS within_1_day,
       count(*) FILTER (WHERE us >= 86400000001)::BIGINT AS later,
       max(us) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY booking_date"""
