"""Column expressions shared by the reports.

Two rounding rules are in use, on purpose:

* SQL-style reports round the *exact* quotient half away from zero. The quotient is never
  formed as a double or a rounded decimal: ``half_up_ratio`` works on the integer or
  decimal numerator and the count, so the result is exact at any table size.
* Data-frame-style reports round a double half to even the way array libraries do:
  multiply by 10**d, round to the nearest integer (ties to even) and divide again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk bands of a delay probability: right-closed intervals (0, 0.3], (0.3, 0.6], (0.6, 1].
RISK_BANDS = [("Low", 0.0, 0.3), ("Medium", 0.3, 0.6), ("High", 0.6, 1.0)]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(
    num: str | Column, den: str | Column, digits: int = 1, scale: int = 1, num_scale: int = 0
) -> Column:
    """``scale * num / den`` rounded half away from zero to ``digits`` places, as a double.

    ``num`` is an integer (``num_scale`` 0) or a decimal with ``num_scale`` places and
    ``den`` a positive integer. With
    ``m = scale * 10**digits`` the value is ``sign(num) * ((2m|num| + den) div 2den) / 10**digits``,
    evaluated on decimals and an integral division, so no intermediate rounding happens.
    Null when ``num`` is null or ``den`` is null or zero.
    """
    n, d = _col(num), _col(den)
    m = scale * 10 ** digits
    n_dec = n.cast(f"decimal(38,{num_scale})")
    d_dec = d.cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n_dec) * F.lit(2 * m) + d_dec, d_dec * F.lit(2))
    value = F.signum(n_dec) * q.cast("double") / F.lit(float(10 ** digits))
    return F.when(d.isNotNull() & (d > 0) & n.isNotNull(), value)


def delay_rate_pct_exact(delayed: str | Column, total: str | Column) -> Column:
    """``100 * delayed / total`` rounded half away from zero to one decimal."""
    return half_up_ratio(delayed, total, digits=1, scale=100)


def half_even(x: str | Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` places: ``rint(x * 10**d) / 10**d``.

    The product is taken in floating point first, which is what array libraries do and
    what makes 0.35 round to 0.4 (0.35 * 10 is exactly 3.5 as a double).
    """
    f = float(10 ** digits)
    return F.rint(_col(x) * F.lit(f)) / F.lit(f)


def month_label(date_col: str | Column) -> Column:
    """The ``yyyy-MM`` label of a date (null stays null)."""
    return F.date_format(_col(date_col), "yyyy-MM")


def risk_band(prob: str | Column) -> Column:
    """Low for (0, 0.3], Medium for (0.3, 0.6], High for (0.6, 1]; null outside, so at 0."""
    p = _col(prob)
    out = None
    for label, lo, hi in RISK_BANDS:
        cond = (p > F.lit(lo)) & (p <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
