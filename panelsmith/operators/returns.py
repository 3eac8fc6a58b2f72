"""Daily returns of every ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.functions import valid_price


def daily_returns(curated: DataFrame, *others: str) -> DataFrame:
    """(ticker, date, close, simple_return, log_return[, others]) per curated row.

    The previous close is the ticker's previous curated row, whatever the gap.
    A close that is NULL, NaN or <= 0 is missing and gives NULL returns on its
    own row and the next.  Partitioned by ticker, ordered by date.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    close = F.when(valid_price("close"), F.col("close"))
    prev = F.lag(close).over(w)
    return curated.select(
        "ticker", "date", close.alias("close"),
        (close / prev - 1).alias("simple_return"),
        F.log(close / prev).alias("log_return"),
        *others,
    )


def panel_returns(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per usable panel row, the log and simple return over the previous
    *calendar* date.  Returns are NULL when the ticker has no row on the
    previous calendar date; such a ticker is incomplete in every window that
    holds both dates, so nothing downstream reads that return.
    Columns: ticker, date, close, y (log return), raw (simple return)."""
    w = Window.partitionBy("ticker").orderBy("position")
    p = panel.select("ticker", "date", "close").join(calendar.select("date", "position"), "date")
    prev_close = F.lag("close").over(w)
    prev_pos = F.lag("position").over(w)
    adjacent = prev_pos == F.col("position") - 1
    return p.select(
        "ticker", "date", "close",
        F.when(adjacent, F.log(F.col("close") / prev_close)).alias("y"),
        F.when(adjacent, F.col("close") / prev_close - 1).alias("raw"),
    )


def point_in_time_returns(prices: DataFrame, wait_days: int = 2) -> DataFrame:
    """(ticker, date, known_return, final_return): each day's simple return as it was
    known ``wait_days`` later, beside the one from today's newest versions.

    ``prices`` is the feed itself (ticker, date, lastupdated, close), one row per version.
    A version counts for day t if it was delivered by t + ``wait_days``.  Each version
    becomes an event on the first day that may use it as an earlier close; the newest
    version of the latest earlier date is then a running maximum over a ticker's events,
    so late and restated rows need no join.  A return is NULL where either close is
    missing, and ``known_return`` also where t or every earlier date was unknown.
    """
    versions = prices.groupBy("ticker", "date", "lastupdated").agg(
        F.first(F.when(valid_price("close"), F.col("close").cast("double"))).alias("close"))
    delivered = F.to_date("lastupdated")
    version = F.struct("lastupdated", "close")
    days = versions.groupBy("ticker", "date").agg(
        F.max(version).alias("newest"),
        F.max(F.when(delivered <= F.date_add("date", wait_days), version)).alias("known"))
    by_date = Window.partitionBy("ticker").orderBy("date")
    days = days.withColumn("final_return", F.col("newest.close") / F.lag("newest.close").over(by_date) - 1)
    usable_from = F.greatest(F.date_add("date", 1), F.date_sub(delivered, wait_days))
    events = versions.select("ticker", usable_from.alias("day"), F.struct("date", "lastupdated", "close").alias("earlier"))
    asked = days.select("ticker", F.col("date").alias("day"), "date", F.col("known.close").alias("close"), "final_return")
    so_far = Window.partitionBy("ticker").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.unionByName(events, allowMissingColumns=True).withColumn("earlier", F.max("earlier").over(so_far))
    known = (F.col("close") / F.col("earlier.close") - 1).alias("known_return")
    return both.filter("date is not null").select("ticker", "date", known, "final_return")
