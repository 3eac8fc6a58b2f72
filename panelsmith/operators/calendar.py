"""Trading calendars derived from a panel, and lookback window maps over them.

A calendar has one row per trading day, so everything here is bounded by the
number of days in the data (about 6,300 for 25 years), never by the number of
tickers.  Windows over the calendar (no partition key) are therefore cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.functions import business_day_offset


def trading_calendar(panel: DataFrame) -> DataFrame:
    """(date, position, first_date, last_date) over the distinct dates of ``panel``."""
    dates = panel.select("date").distinct()
    w = Window.orderBy("date")
    whole = Window.partitionBy()
    return dates.select(
        "date",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.min("date").over(whole).alias("first_date"),
        F.max("date").over(whole).alias("last_date"),
    )


def business_day_starts(calendar: DataFrame, n: int) -> DataFrame:
    """(date, n, start_date): the date ``n`` weekdays before each calendar date."""
    return calendar.select("date", F.lit(n).cast("int").alias("n"),
                           business_day_offset("date", n).alias("start_date"))


def window_map(calendar: DataFrame, lookback: int = 60, min_position: int | None = None) -> DataFrame:
    """Membership of calendar dates in each as-of date's trailing window.

    As-of dates are calendar dates at 0-based position >= ``min_position``
    (default ``lookback``).  The window of ``t`` holds the calendar dates in
    from ``lookback`` weekdays before ``t`` up to ``t``, so holidays shorten it.  Output columns: as_of, date,
    idx (0-based place in the window), n_dates, window_start.

    Size is about (days x window length): bounded by the calendar, so it is
    safe to broadcast into the panel join.
    """
    if min_position is None:
        min_position = lookback
    asof = calendar.filter(F.col("position") >= min_position).select(F.col("date").alias("as_of"))
    days = asof.select("as_of", F.explode(F.sequence(business_day_offset("as_of", lookback), F.col("as_of"))).alias("date"))
    member = days.join(calendar.select("date"), "date")
    w = Window.partitionBy("as_of").orderBy("date")
    whole = Window.partitionBy("as_of")
    return member.select(
        "as_of", "date",
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        F.count("*").over(whole).cast("int").alias("n_dates"),
        F.min("date").over(whole).alias("window_start"),
    )
