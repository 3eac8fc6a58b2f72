"""Trailing windows, the per-ticker market model and residual returns.

For an as-of date ``t`` the window holds the panel dates in ``[t - 84, t]``
(60 business days back) and only the tickers priced on every one of them.
The market factor ``x`` is the index log return, carried forward inside the
window over days the index lacks.  Per (t, ticker) an OLS fit of the ticker's
log return ``y`` on ``x`` uses every window return except ``t``'s; the as-of
day's residual is out of sample.

Plan shape: the window map (bounded by the calendar) is broadcast into the
panel, giving one row per (as_of, date, ticker); that fan-out is shuffled once
on ``as_of`` and every later aggregate, window and grouped kernel reuses the
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.operators.calendar import trading_calendar, window_map
from panelsmith.operators.returns import panel_returns


def window_market(wmap: DataFrame, market: DataFrame) -> DataFrame:
    """Adds ``x`` to the window map: the market log return on each window
    date, or that of the latest earlier window date when missing."""
    w = (Window.partitionBy("as_of").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    m = wmap.join(market.select("date", F.col("log_return").alias("_x")), "date", "left")
    return m.withColumn("x", F.last("_x", ignorenulls=True).over(w)).drop("_x")


def window_rows(panel: DataFrame, market: DataFrame, lookback: int = 60,
                calendar: DataFrame | None = None, as_of_dates: DataFrame | None = None) -> DataFrame:
    """One row per (as_of, date, ticker) of every complete window.

    Columns: as_of, date, ticker, idx, n_dates, window_start, close, x, y, raw.
    ``as_of_dates`` (a frame with an ``as_of`` column) restricts the windows
    built; the restriction is applied to the small window map, before the
    panel is touched.
    """
    if calendar is None:
        calendar = trading_calendar(panel)
    wmap = window_map(calendar, lookback)
    if as_of_dates is not None:
        wmap = wmap.join(as_of_dates.select("as_of").distinct(), "as_of", "left_semi")
    wmap = window_market(wmap, market)
    rets = panel_returns(panel, calendar)
    rows = rets.join(F.broadcast(wmap), "date").repartition("as_of")
    whole = Window.partitionBy("as_of", "ticker")
    rows = rows.withColumn("_n", F.count("*").over(whole))
    return rows.filter(F.col("_n") == F.col("n_dates")).drop("_n")


def _fitted() -> F.Column:
    """Rows whose return enters the fit: not the window's first date (no return
    inside the window) and not the as-of date itself."""
    return (F.col("idx") >= 1) & (F.col("idx") <= F.col("n_dates") - 2)


def market_model_from_rows(rows: DataFrame) -> DataFrame:
    """(as_of, ticker, alpha, beta, n_obs, y_t, x_t, raw_t) from window rows:
    one aggregation per (as_of, ticker) that reuses the ``as_of`` partitioning."""
    fit = _fitted()
    y = F.when(fit, F.col("y"))
    last = F.col("idx") == F.col("n_dates") - 1
    return rows.groupBy("as_of", "ticker").agg(
        F.regr_intercept(y, F.col("x")).alias("alpha"),
        F.regr_slope(y, F.col("x")).alias("beta"),
        F.regr_count(y, F.col("x")).cast("int").alias("n_obs"),
        F.max(F.when(last, F.col("y"))).alias("y_t"),
        F.max(F.when(last, F.col("x"))).alias("x_t"),
        F.max(F.when(last, F.col("raw"))).alias("raw_t"),
    )


def market_model(panel: DataFrame, market: DataFrame, lookback: int = 60) -> DataFrame:
    """(as_of, ticker, alpha, beta, n_obs) of every complete window."""
    mm = market_model_from_rows(window_rows(panel, market, lookback))
    return mm.select("as_of", "ticker", "alpha", "beta", "n_obs")


def residuals_from_model(mm: DataFrame) -> DataFrame:
    """(date, ticker, residual_return, raw_return) from fitted window models."""
    return mm.select(
        F.col("as_of").alias("date"), "ticker",
        (F.col("y_t") - F.col("alpha") - F.col("beta") * F.col("x_t")).alias("residual_return"),
        F.col("raw_t").alias("raw_return"),
    )


def out_of_sample_residuals(panel: DataFrame, market: DataFrame, lookback: int = 60,
                            rows: DataFrame | None = None) -> DataFrame:
    """(date, ticker, residual_return, raw_return): the as-of day's residual
    from the fit on the preceding window, and the day's simple return."""
    if rows is None:
        rows = window_rows(panel, market, lookback)
    mm = market_model_from_rows(rows)
    return mm.select(
        F.col("as_of").alias("date"), "ticker",
        (F.col("y_t") - F.col("alpha") - F.col("beta") * F.col("x_t")).alias("residual_return"),
        F.col("raw_t").alias("raw_return"),
    )


def in_sample_residuals_from_rows(rows: DataFrame, include_last: bool = False) -> DataFrame:
    """(as_of, date, ticker, residual) on the fitted days of each window.

    With ``include_last`` the fit and the residuals also cover the as-of day
    (the sampling variant).  Fit statistics are window aggregates over
    (as_of, ticker), so the rows never leave their ``as_of`` partition.
    """
    if include_last:
        fit = F.col("idx") >= 1
    else:
        fit = _fitted()
    y = F.when(fit, F.col("y"))
    whole = Window.partitionBy("as_of", "ticker")
    a = F.regr_intercept(y, F.col("x")).over(whole)
    b = F.regr_slope(y, F.col("x")).over(whole)
    out = rows.select("as_of", "date", "ticker", "x", "y", fit.alias("_fit"),
                      a.alias("alpha"), b.alias("beta"))
    return out.filter("_fit").select(
        "as_of", "date", "ticker",
        (F.col("y") - F.col("alpha") - F.col("beta") * F.col("x")).alias("residual"))
