"""Groups of payments that the model flags unusually often, in any combination of columns.

A level-wise search: a group can only hold many flagged rows if each of its values does. So the
flagged rows alone tell which groups qualify, at most ``100 / least_percent`` for each
combination of columns, and every broader group of one that qualifies is among them.
All rows are then read once to count these few groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.session import materialize

GROUP_COLUMNS = ("customer_id", "country", "merchant_category", "transaction_hour")


def _groups(columns: Sequence[str], values: dict[str, Column]) -> Column:
    """All groups that a row belongs to: its non-null values in every combination of the columns."""
    found = []
    for size in range(1, len(columns) + 1):
        for chosen in combinations(columns, size):
            group = F.struct(*[(values[c] if c in chosen else F.lit(None)).alias(c) for c in columns])
            whole = F.lit(True)
            for c in chosen:
                whole = whole & values[c].isNotNull()
            found.append(F.when(whole, group))
    return F.array_compact(F.array(*found))


def flag_hotspots(scored: DataFrame, columns: Sequence[str] = GROUP_COLUMNS, least_percent: int = 1, least_lift: int = 3) -> DataFrame:
    """Groups with at least ``least_percent`` of all flagged rows and ``least_lift`` times the overall rate.

    A group is given by values of one or more of ``columns``, NULL where it sets none. It is
    listed only if its rate also exceeds that of every group with fewer of these values.
    """
    rows = materialize(scored.select(*columns, "is_model_anomaly"), "hotspot_rows")
    flag = F.col("is_model_anomaly") == 1
    total, flagged = rows.agg(F.count("*"), F.count_if(flag)).first()
    many = F.col("flagged_rows") * 100 >= flagged * least_percent
    values = {}
    for c in columns:
        counts = rows.where(flag & F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias("flagged_rows"))
        frequent = [r[c] for r in counts.where(many).collect()]
        values[c] = F.when(F.col(c).isin(frequent), F.col(c)) if frequent else F.lit(None).cast(rows.schema[c].dataType)
    inside = rows.select(F.explode(_groups(columns, values)).alias("group"), "is_model_anomaly")
    wanted = inside.where(flag).groupBy("group").agg(F.count("*").alias("flagged_rows")).where(many).select("group")
    found = materialize(
        inside.join(F.broadcast(wanted), "group")  # a few hundred groups in each combination at most
        .groupBy("group")
        .agg(F.count("*").alias("row_count"), F.count_if(flag).alias("flagged_rows")),
        "hotspots",
    )
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    broader = found.select(F.col("group").alias("broader"), F.col("row_count").alias("n"), F.col("flagged_rows").alias("f"))
    own = {c: F.col(f"group.{c}") for c in columns}
    beaten = (
        found.select("*", F.explode(_groups(columns, own)).alias("broader"))
        .where(F.col("broader") != F.col("group"))
        .join(broader, "broader")
        .where(exact("flagged_rows") * exact("n") <= exact("f") * exact("row_count"))
    )
    hot = found.where(exact("flagged_rows") * total >= exact("row_count") * (least_lift * flagged))
    rate = (F.col("flagged_rows") / F.col("row_count")) / (F.lit(flagged) / F.nullif(F.lit(total), F.lit(0)))
    return hot.join(beaten.select("group"), "group", "left_anti").select("group.*", "row_count", "flagged_rows", rate.alias("lift"))


# Groups of one to four values with 1% of the flagged rows, three times the overall rate and more than any broader group.
FLAG_HOTSPOTS_SQL = """
WITH t AS (SELECT count(*) AS n, count(*) FILTER (is_model_anomaly = 1) AS f FROM scored_payments),
g AS (
  SELECT customer_id, country, merchant_category, transaction_hour,
         GROUPING(customer_id) AS a, GROUPING(country) AS b, GROUPING(merchant_category) AS c, GROUPING(transaction_hour) AS d,
         count(*) AS n, count(*) FILTER (is_model_anomaly = 1) AS f
  FROM scored_payments GROUP BY CUBE (customer_id, country, merchant_category, transaction_hour)
),
k AS (
  SELECT * FROM g WHERE a + b + c + d < 4 AND (a = 1 OR customer_id IS NOT NULL) AND (b = 1 OR country IS NOT NULL)
    AND (c = 1 OR merchant_category IS NOT NULL) AND (d = 1 OR transaction_hour IS NOT NULL)
),
h AS (SELECT k.* FROM k, t WHERE k.f >= 1 AND k.f * 100 >= t.f AND k.f * t.n >= 3 * t.f * k.n)
SELECT h.customer_id, h.country, h.merchant_category, h.transaction_hour, h.n AS row_count, h.f AS flagged_rows,
       (h.f / h.n) / (t.f / t.n) AS lift
FROM h, t
WHERE NOT EXISTS (
  SELECT 1 FROM k WHERE k.a + k.b + k.c + k.d > h.a + h.b + h.c + h.d
    AND (k.a = 1 OR k.customer_id = h.customer_id) AND (k.b = 1 OR k.country = h.country)
    AND (k.c = 1 OR k.merchant_category = h.merchant_category) AND (k.d = 1 OR k.transaction_hour = h.transaction_hour)
    AND h.f * k.n <= k.f * h.n
)"""
