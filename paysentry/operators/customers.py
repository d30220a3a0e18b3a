"""What a customer's other payments say about one of them: repeated charges and known history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.operators.dedup import CURRENT_PAYMENTS_SQL, FIRST_RECEIVED_PAYMENTS_SQL
from paysentry.schema import PAYMENT_COLUMNS
from paysentry.session import materialize

# An amount as it is written, digit for digit.
_WRITTEN = "decimal(28,8)"


def _has_customer() -> Column:
    return F.col("customer_id").isNotNull() & (F.col("customer_id") != "")


def repeated_charges(current: DataFrame, minutes: int = 10, percent: int = 99) -> DataFrame:
    """Charges that repeat an earlier one of the same customer, with the last one they repeat.

    Two charges match when they lie at most ``minutes`` apart and the smaller amount is at
    least ``percent`` of the larger. ``current`` holds one row per transaction_id; rows without
    customer, booking time or positive amount take no part.

    A band join: customer, hour and a coarse step of the amount make up the join key, so that
    a customer with a large share of all rows is spread over many tasks. An earlier charge near
    the end of its hour or step is sent to the next one too.
    """
    charges = current.where(_has_customer() & F.col("booked_at").isNotNull() & (F.col("amount_eur") > 0)).select(
        "transaction_id", "customer_id", "amount_eur", "booked_at", F.col("amount_eur").cast(_WRITTEN).alias("_amount")
    )
    apart = F.expr(f"INTERVAL {int(minutes)} MINUTES")
    # Steps are wider than the band, and the margin of 1% exceeds any rounding of the logarithm.
    band = F.log(F.lit(100 / percent)) + 0.01
    step = lambda shift: F.floor(F.log("amount_eur") / (4 * band) + shift)
    hour = lambda time: F.date_trunc("hour", time).cast("timestamp_ntz")
    later = charges.select("*", hour(F.col("booked_at")).alias("_hour"), step(0).alias("_step"))
    earlier = charges.select(
        F.col("customer_id"),
        F.col("_amount").alias("_earlier_amount"),
        F.struct("booked_at", "transaction_id", "amount_eur").alias("_earlier"),
        F.explode(F.array_distinct(F.array(hour(F.col("booked_at")), hour(F.col("booked_at") + apart)))).alias("_hour"),
    )
    earlier = earlier.withColumn("amount_eur", F.col("_earlier.amount_eur")).select(
        "*", F.explode(F.array_distinct(F.array(step(-0.25), step(0), step(0.25)))).alias("_step")
    ).drop("amount_eur")
    follows = F.struct("_earlier.booked_at", "_earlier.transaction_id") < F.struct("booked_at", "transaction_id")
    close = F.col("booked_at") <= F.col("_earlier.booked_at") + apart
    alike = F.least("_amount", "_earlier_amount") * 100 >= F.greatest("_amount", "_earlier_amount") * percent
    key = ["customer_id", "_hour", "_step"]
    own = ["transaction_id", "amount_eur", "booked_at"]
    # Grouping by the join key as well keeps the joined rows where they are.
    found = later.join(earlier, key).where(follows & close & alike).groupBy(*key, *own).agg(F.max("_earlier").alias("_earlier"))
    return found.select(
        "transaction_id",
        "customer_id",
        "amount_eur",
        "booked_at",
        F.col("_earlier.transaction_id").alias("earlier_transaction_id"),
        F.col("_earlier.amount_eur").alias("earlier_amount_eur"),
        F.col("_earlier.booked_at").alias("earlier_booked_at"),
    )


# Current payments within 10 minutes and 1% of an earlier one of the same customer.
REPEATED_CHARGES_SQL = f"""
WITH c AS (
  SELECT transaction_id, customer_id, amount_eur, booked_at, CAST(CAST(amount_eur AS VARCHAR) AS DECIMAL(28, 8)) AS a
  FROM ({CURRENT_PAYMENTS_SQL}) AS p
  WHERE customer_id <> '' AND booked_at IS NOT NULL AND amount_eur > 0
)
SELECT l.transaction_id, l.customer_id, l.amount_eur, l.booked_at, e.transaction_id AS earlier_transaction_id,
       e.amount_eur AS earlier_amount_eur, e.booked_at AS earlier_booked_at
FROM c AS l
JOIN c AS e ON e.customer_id = l.customer_id AND l.booked_at <= e.booked_at + INTERVAL 10 MINUTE
  AND (e.booked_at < l.booked_at OR (e.booked_at = l.booked_at AND e.transaction_id < l.transaction_id))
  AND least(l.a, e.a) * 100 >= greatest(l.a, e.a) * 99
QUALIFY row_number() OVER (PARTITION BY l.transaction_id ORDER BY e.booked_at DESC, e.transaction_id DESC) = 1"""


# Last column that a payment's history needs, and all before it in table order.
_COMPARED = PAYMENT_COLUMNS[: PAYMENT_COLUMNS.index("country") + 1]


def payment_versions(payments: DataFrame) -> DataFrame:
    """Each version of a payment that was ever current: from ``received_at`` on, until ``replaced_at``.

    Of versions received at the same instant the smallest counts, column by column, NULL first.
    Those that tie up to the country are equal in the result, so later columns need no shuffle.
    """
    rest = [F.col(c).asc_nulls_first() for c in _COMPARED if c != "transaction_id"]
    ordered = Window.partitionBy("transaction_id").orderBy("received_at", *rest)
    by_arrival = Window.partitionBy("transaction_id").orderBy("received_at")
    before = F.lag("received_at").over(ordered)
    return (
        payments.select(*_COMPARED, "received_at")
        .withColumn("_before", before)
        .where(F.col("_before").isNull() | (F.col("_before") < F.col("received_at")))
        .withColumns({"replaced_at": F.lead("received_at").over(by_arrival), "is_first": F.col("_before").isNull()})
        .drop("_before")
    )


_DAY = 86_400_000_000  # microseconds


def _changes(versions: DataFrame) -> DataFrame:
    """What each version adds to its customer's known payments on arrival, and takes out when replaced.

    ``first`` holds the payment itself where it first arrives.
    """
    amount = F.col("amount_eur").cast(_WRITTEN)

    def change(sign: int, time: str, is_first: Column) -> Column:
        day = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date"))
        minutes = (F.hour(time) * 60 + F.minute(time)).cast("long")
        micros = minutes * 60_000_000 + (F.extract(F.lit("SECOND"), F.col(time)) * 1_000_000).cast("long")
        return F.struct(
            day.alias("day"),
            (day * F.lit(_DAY) + micros).alias("at"),
            F.lit(sign).cast("long").alias("payments"),
            F.when(amount.isNotNull(), sign).otherwise(0).cast("long").alias("amounts"),
            F.coalesce(amount * sign, F.lit(0)).cast("decimal(38,8)").alias("sum"),
            F.lit(sign).cast("long").alias("same_country"),
            F.when(is_first, F.struct("transaction_id", "amount_eur", F.col("received_at").alias("known_at"))).alias("first"),
        )

    both = F.array(change(1, "received_at", F.col("is_first")), change(-1, "replaced_at", F.lit(False)))
    return versions.select("customer_id", "country", F.inline(both)).where("at is not null")


def _carried(changes: DataFrame) -> DataFrame:
    """The totals of all days before a day with changes, as one more change just before that day.

    There is one row for each country of the day; the totals of all countries stand in the first of them only.
    """
    sums = ("payments", "amounts", "sum")
    days = changes.groupBy("customer_id", "country", "day").agg(*[F.sum(c).cast(changes.schema[c].dataType).alias(c) for c in sums])
    customer = Window.partitionBy("customer_id")
    earlier = lambda c, w: F.coalesce(F.sum(c).over(w.orderBy("day").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    again = F.lag("day").over(customer.orderBy("day", "country")) == F.col("day")
    totals = days.withColumn("_again", F.coalesce(again, F.lit(False))).withColumns({f"_{c}": earlier(c, customer) for c in sums})
    totals = totals.withColumn("same_country", earlier("payments", Window.partitionBy("customer_id", "country")))
    return totals.select(
        "customer_id",
        "country",
        "day",
        (F.col("day") * F.lit(_DAY) - 1).alias("at"),
        *[F.when(F.col("_again"), 0).otherwise(F.col(f"_{c}")).cast(changes.schema[c].dataType).alias(c) for c in sums],
        "same_country",
        F.lit(None).cast(changes.schema["first"].dataType).alias("first"),
    )


def history_at_payment(payments: DataFrame) -> DataFrame:
    """What was known of each payment's customer at the instant the payment first arrived.

    A point-in-time join without comparing pairs: every version adds to its customer's totals
    when it arrives and is taken out when a later one replaces it. The totals just before a
    payment's arrival are its history, so nothing received later can change them.

    A customer's days are added up apart from each other, each with the totals carried over from the
    days before, so that a customer with a large share of all rows is spread over many tasks.
    """
    versions = materialize(
        payment_versions(payments).select(
            "transaction_id", "customer_id", "amount_eur", "received_at", "replaced_at", "is_first", "country"
        ),
        "payment_versions",
    )
    changes = _changes(versions.where(_has_customer()))
    day = Window.partitionBy("customer_id", "day")
    before = lambda c, w: F.sum(c).over(w.orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    known = changes.unionByName(_carried(changes)).withColumns({f"_{c}": before(c, day) for c in ("payments", "amounts", "sum")})
    known = known.withColumn("_same_country", before("same_country", Window.partitionBy("customer_id", "day", "country")))
    found = known.where("first is not null").select(
        "first.transaction_id",
        "customer_id",
        "first.amount_eur",
        "first.known_at",
        F.coalesce("_payments", F.lit(0)).cast("long").alias("known_payments"),
        (F.col("_sum").cast("double") / F.nullif(F.col("_amounts"), F.lit(0))).alias("known_average_amount"),
        F.coalesce("_same_country", F.lit(0)).cast("long").alias("known_same_country"),
    )
    unknown = versions.where(F.col("is_first") & ~_has_customer()).select(
        "transaction_id",
        "customer_id",
        "amount_eur",
        F.col("received_at").alias("known_at"),
        F.lit(0).cast("long").alias("known_payments"),
        F.lit(None).cast("double").alias("known_average_amount"),
        F.lit(0).cast("long").alias("known_same_country"),
    )
    return found.unionByName(unknown)


# For each payment's first version: its customer's payments in the versions current just before it arrived.
HISTORY_AT_PAYMENT_SQL = f"""
WITH f AS ({FIRST_RECEIVED_PAYMENTS_SQL}),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id, received_at
    ORDER BY {", ".join(f"{c} NULLS FIRST" for c in PAYMENT_COLUMNS if c not in ("transaction_id", "received_at"))}
  ) AS pick FROM payments
),
v AS (
  SELECT *, lead(received_at) OVER (PARTITION BY transaction_id ORDER BY received_at) AS replaced_at FROM r WHERE pick = 1
)
SELECT f.transaction_id, any_value(f.customer_id) AS customer_id, any_value(f.amount_eur) AS amount_eur,
       any_value(f.received_at) AS known_at, count(v.transaction_id) AS known_payments,
       avg(v.amount_eur) AS known_average_amount,
       count(v.transaction_id) FILTER (v.country IS NOT DISTINCT FROM f.country) AS known_same_country
FROM f LEFT JOIN v ON v.customer_id = f.customer_id AND f.customer_id <> '' AND v.received_at < f.received_at
  AND (v.replaced_at IS NULL OR v.replaced_at >= f.received_at)
GROUP BY f.transaction_id"""
