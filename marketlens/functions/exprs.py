"""Column expressions with the exact semantics the reports need.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.

* Money is decimal and never passes through double.  ``round`` on a decimal in Spark rounds
  half away from zero, which is what the reports want.
* Ratios (shares, means, growth) are computed with :func:`half_up_ratio`, which works on
  unscaled integers and is exact; plain decimal division would first round the quotient to a
  few places and could then round a second time in the wrong direction.
* Timestamps are zone-less (``timestamp_ntz``).  Months and elapsed times are computed without
  passing through the session time zone, so daylight-saving gaps do not shift anything.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month of a zone-less timestamp, as ``timestamp_ntz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month").cast("timestamp_ntz")


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` text of a timestamp's month."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM")


def elapsed_days(later: Column, earlier: Column) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later`` (not calendar-day boundaries)."""
    return F.extract(F.lit("DAY"), later - earlier)


def elapsed_seconds(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` with microsecond fraction, as decimal(20,6)."""
    return (later - earlier).cast("decimal(20,6)")


def round_half_up(c: Column, digits: int) -> Column:
    """Round a decimal half away from zero."""
    return F.round(c, digits)


def _unscaled(c: Column, scale: int) -> Column:
    return (c.cast(f"decimal(38,{scale})") * F.lit(Decimal(10) ** scale)).cast("decimal(38,0)")


def half_up_ratio(
    num: Column, den: Column, digits: int, scale: int = 2, precision: int = 20
) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places, exactly.

    ``num`` and ``den`` are integral or decimal columns with at most ``scale`` decimals.  Both
    are turned into unscaled integers ``n`` and ``d``; the result is
    ``sign * ((2|n| 10^digits + |d|) div 2|d|) / 10^digits``.  The result is NULL when ``den`` is
    0 or NULL, and has type ``decimal(precision, digits)``.
    """
    n = _unscaled(num, scale)
    d = _unscaled(den, scale)
    a = F.abs(n) * F.lit(Decimal(2 * 10**digits)) + F.abs(d)
    b = F.abs(d) * F.lit(Decimal(2))
    q = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed / F.lit(Decimal(10) ** digits)).cast(f"decimal({precision},{digits})")
    return F.when(d != 0, value)


def not_like(c: Column, pattern: str) -> Column:
    """SQL ``NOT LIKE``: ``%`` is any run of characters and ``_`` any one character."""
    return ~c.like(pattern)


_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")


def pretty_size(size: Column) -> Column:
    """Human-readable size: bytes below 10240, else the largest 1024-based unit that keeps the
    number at ten or more, rounded half away from zero (``10240`` is ``10 kB``)."""
    expr = None
    for k in range(len(_UNITS) - 1, -1, -1):
        scaled = F.round(size.cast("decimal(38,0)") / F.lit(Decimal(1024) ** k), 0).cast("bigint")
        text = F.concat(scaled.cast("string"), F.lit(" " + _UNITS[k]))
        if expr is None:
            expr = F.when(F.abs(size) >= F.lit(10 * 1024**k), text)
        elif k == 0:
            expr = expr.otherwise(text)
        else:
            expr = expr.when(F.abs(size) >= F.lit(10 * 1024**k), text)
    return expr
