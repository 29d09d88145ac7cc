"""Salary arithmetic in exact decimals."""

from decimal import Decimal

from pyspark.sql import Column, functions as F

from jobmart.config import NET_FACTOR


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def midpoint(lo, hi) -> Column:
    """Middle of a salary range, truncated toward zero; a lone bound stands for both.

    The bounds are added as bigint, so two large ints cannot overflow.  NULL when
    both bounds are NULL.
    """
    a = F.coalesce(_c(lo), _c(hi)).cast("bigint")
    b = F.coalesce(_c(hi), _c(lo)).cast("bigint")
    # A decimal cast to bigint drops the fraction, i.e. truncates toward zero.
    return ((a + b).cast("decimal(20,0)") / F.lit(2)).cast("bigint")


def net_pay(mid, rub_rate, gross_flag, factor: Decimal = NET_FACTOR) -> Column:
    """Pay in roubles after tax: midpoint times the rate, times `factor` unless the
    salary is stated net (flag 0).  An unknown flag counts as gross.  Exact decimal."""
    gross = _c(mid).cast("decimal(20,0)") * _c(rub_rate)
    f = F.lit(factor)
    return F.when(_c(gross_flag) == 0, gross).otherwise(gross * f).cast("decimal(38,4)")


def reciprocal_rate(rate_dec, scale: int = 2, int_digits: int = 3) -> Column:
    """Roubles per unit from units per rouble: 1 / rate rounded half away from zero.

    NULL when the rate is NULL or zero, or when the result needs more than
    `int_digits` integer digits (the stored column would overflow).
    """
    r = _c(rate_dec)
    # A one-digit numerator leaves room for 19 decimal places in the quotient.
    q = F.try_divide(F.lit(Decimal(1)).cast("decimal(1,0)"), r.cast("decimal(38,18)"))
    rounded = F.round(q, scale)
    limit = F.lit(Decimal(10) ** int_digits)
    ok = (r != 0) & (F.abs(rounded) < limit)
    return F.when(ok, rounded.cast(f"decimal({int_digits + scale},{scale})"))


def round_half_away(x, scale: int = 0) -> Column:
    """Round a decimal half away from zero (SQL `round`, not banker's rounding)."""
    return F.round(_c(x), scale)


def exact_rounded_mean(total, count, scale: int) -> Column:
    """Mean of values whose exact sum is `total` (a decimal with `scale` places),
    rounded half away from zero to a whole number, with no intermediate rounding.

    Spark's decimal division keeps only a few places, which could round a value
    just under .5 up; this corrects the candidate by exact comparisons.
    NULL when count is 0.
    """
    s = (_c(total) * F.lit(10**scale)).cast("decimal(38,0)")
    n = _c(count).cast("decimal(38,0)")
    d = n * F.lit(10**scale).cast("decimal(38,0)")
    cand = F.round(_c(total) / _c(count).cast("decimal(20,0)"), 0).cast("decimal(38,0)")
    two_s = F.abs(s) * 2
    mag = F.abs(cand)
    # Correct |cand| so that (2|c|-1)·d <= 2|s| < (2|c|+1)·d, then restore the sign.
    mag = F.when(two_s < (mag * 2 - 1) * d, mag - 1).when(two_s >= (mag * 2 + 1) * d, mag + 1).otherwise(mag)
    signed = F.when(s < 0, -mag).otherwise(mag)
    return F.when(n > 0, signed.cast("bigint"))
