"""Exact money and rate arithmetic on integer cents.

Amounts are stored as doubles held to the cent. Summing doubles drifts, and
rounding a binary mean half-way can go either way, so sums are taken as 64-bit
cents and every rounded ratio is computed with integer division:
round_half_up(a / b) = sign(a) * ((2|a| + b) div 2b) for b > 0. Only the final
value is converted to a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str) -> Column:
    """Amount in whole cents as a BIGINT; NULL stays NULL."""
    return F.round(_col(amount) * 100).cast("long")


def half_up_div(num: Column | str, den: Column | str) -> Column:
    """num / den rounded half away from zero to an integer; NULL when den is 0 or NULL."""
    n = _col(num).cast("long")
    d = F.nullif(_col(den).cast("long"), F.lit(0))
    q = F.call_function("div", 2 * F.abs(n) + d, 2 * d)
    return F.when(n < 0, -q).otherwise(q)


def half_up_div_wide(num: Column | str, den: Column | str) -> Column:
    """As :func:`half_up_div` for numerators that may pass 2**62 (DECIMAL(38, 0) maths)."""
    n = _col(num).cast("decimal(38,0)")
    d = F.nullif(_col(den).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    q = F.call_function("div", 2 * F.abs(n) + F.abs(d), 2 * F.abs(d))
    negative = (n < 0) != (d < 0)
    return F.when(negative, -q).otherwise(q)


def from_cents(c: Column | str) -> Column:
    """Cents back to euros as a DOUBLE."""
    return (_col(c) / F.lit(100)).cast("double")


def mean_money(total_cents: Column | str, n: Column | str) -> Column:
    """Mean amount in euros, exact and rounded half away from zero to the cent."""
    return from_cents(half_up_div(total_cents, n))


def rate_percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole, exact and rounded half away from zero to 2 decimals."""
    return (half_up_div(_col(part).cast("long") * 10000, whole) / F.lit(100)).cast("double")


def ratio_2dp(num: Column | str, den: Column | str) -> Column:
    """num / den rounded half away from zero to 2 decimals, with wide intermediates."""
    return (half_up_div_wide(_col(num).cast("decimal(38,0)") * 100, den) / F.lit(100)).cast("double")
