"""The market index: daily closes and the log return used as the market factor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.functions import valid_price


def market_returns(index_prices: DataFrame) -> DataFrame:
    """(date, adj_close, log_return): ``ln(adj_close / previous row's adj_close)``.

    NULL on the first row and when either close is NULL or <= 0.  A date absent
    from the table is not filled; the next row's return spans the gap.  The
    index has one row per trading day, so this window over the whole table is
    bounded by the calendar, not by the panel.
    """
    w = Window.orderBy("date")
    prev = F.lag("adj_close").over(w)
    return index_prices.select(
        "date",
        F.col("adj_close").cast("double").alias("adj_close"),
        F.when(valid_price("adj_close") & valid_price(prev), F.log(F.col("adj_close") / prev)).alias("log_return"),
    )
