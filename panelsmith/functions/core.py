"""Scalar and aggregate column expressions.

Every function returns a ``Column`` built from Spark built-ins, so plans keep
whole-stage code generation and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; Spark would otherwise sort NaN above every number."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def valid_price(c) -> Column:
    """True when a close is usable: not NULL, not NaN and strictly positive."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def clip(c, low: float, high: float) -> Column:
    """Clamp to [low, high]; NULL stays NULL (``least``/``greatest`` would not)."""
    c = _col(c)
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)


def business_day_offset(d, n: int) -> Column:
    """The date ``n`` weekdays before ``d``, ignoring holidays.

    Goes back ``7*(n div 5) + n mod 5`` calendar days and two more when the
    weekday of ``d`` (Monday = 0) is below ``n mod 5``.  A weekend date counts
    as the following Monday.
    """
    d = _col(d)
    weekday = F.weekday(d)
    monday_based = F.when(weekday >= 5, F.date_add(d, 7 - weekday)).otherwise(d)
    wd = F.weekday(monday_based)
    back = 7 * (n // 5) + n % 5
    return F.date_sub(monday_based, F.lit(back) + F.when(wd < (n % 5), 2).otherwise(0))


def weekday_key(d) -> Column:
    """A number that orders dates and grows by three per weekday, so the ``n``
    weekdays before a weekday are the range ``3 * n`` below its key; the two days
    of a weekend lie between Friday and Monday."""
    d = _col(d)
    weekday = F.weekday(d)
    week = F.floor(F.datediff(d, F.lit("1969-12-29").cast("date")) / 7)
    return (15 * week + F.when(weekday < 5, 3 * weekday).otherwise(8 + weekday)).cast("int")


def safe_corr(a, b) -> Column:
    """Pearson correlation that is NULL, not an error, on a constant series."""
    a, b = _col(a), _col(b)
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))


def signed_pos(c) -> Column:
    """Positive edge weight of a signed graph: max(c, 0)."""
    c = _col(c)
    return F.when(c > 0, c).otherwise(F.lit(0.0))


def signed_neg(c) -> Column:
    """Negative edge weight of a signed graph: max(-c, 0)."""
    c = _col(c)
    return F.when(c < 0, -c).otherwise(F.lit(0.0))


def _clip_corr(c) -> Column:
    return clip(c, -1.0, 1.0)


def ticker_distance(c) -> Column:
    """Correlation distance sqrt(2(1 - c)) in [0, 2], c clipped to [-1, 1]."""
    return F.sqrt(F.lit(2.0) * (F.lit(1.0) - _clip_corr(c)))


def cluster_distance(c) -> Column:
    """Half-scale correlation distance sqrt((1 - c)/2) in [0, 1], c clipped to [-1, 1]."""
    return F.sqrt((F.lit(1.0) - _clip_corr(c)) / F.lit(2.0))


def format_range_key(start, end) -> Column:
    """Range key ``yyyyMMdd_to_yyyyMMdd``."""
    return F.concat(F.date_format(_col(start), "yyyyMMdd"), F.lit("_to_"), F.date_format(_col(end), "yyyyMMdd"))


def parse_range_key(key) -> Column:
    """Struct (start, end) of a range key; both NULL unless the key is exactly
    eight digits, ``_to_``, eight digits and both are real calendar dates."""
    key = _col(key)
    ok = key.rlike(r"^[0-9]{8}_to_[0-9]{8}$")
    start_txt = F.substring(key, 1, 8)
    end_txt = F.substring(key, 13, 8)
    start = F.try_to_date(start_txt, "yyyyMMdd")
    end = F.try_to_date(end_txt, "yyyyMMdd")
    # Re-formatting rejects anything that did not parse to the same day.
    valid = (ok & (F.date_format(start, "yyyyMMdd") == start_txt)
             & (F.date_format(end, "yyyyMMdd") == end_txt))
    valid = F.coalesce(valid, F.lit(False))
    return F.struct(F.when(valid, start).alias("start"), F.when(valid, end).alias("end"))
