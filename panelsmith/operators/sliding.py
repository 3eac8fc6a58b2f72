"""The trailing-window market model without copying rows into windows.

Each ticker's rows are partitioned by ticker once and the window sums of
the OLS fit are range frames over a weekday count: the window of ``t`` starts
``lookback`` weekdays before it, the fitted returns are that frame up to ``t - 1``
minus its first row (the window's first date has no return inside the
window), and the ticker is complete when its row count over the window
equals the calendar's.  Data moves once (one shuffle by ticker) whatever the
lookback, instead of one copy per window.

The market factor of a window date is the index return there, or that of
the latest earlier window date.  A global carry-forward over the calendar
gives the same value except for the first days of a window whose first date
itself has no index value; those few (as-of, date) pairs are found on the
calendar and their contribution is taken back out exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.functions import weekday_key
from panelsmith.operators.calendar import trading_calendar, window_map
from panelsmith.operators.returns import panel_returns


def market_on_calendar(calendar: DataFrame, market: DataFrame) -> DataFrame:
    """(date, x_raw, xf, src): the index return on each calendar date, the
    latest non-missing one up to it and the date it comes from.  Calendar-sized."""
    m = calendar.select("date").join(market.select("date", F.col("log_return").alias("x_raw")), "date", "left")
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select("date", "x_raw", F.last("x_raw", ignorenulls=True).over(upto).alias("xf"),
                    F.last(F.when(F.col("x_raw").isNotNull(), F.col("date")), ignorenulls=True).over(upto).alias("src"))


def window_bounds(calendar: DataFrame, lookback: int) -> DataFrame:
    """(date, n_dates, window_start) for every as-of date."""
    wmap = window_map(calendar, lookback)
    return wmap.filter(F.col("idx") == 0).select(F.col("as_of").alias("date"), "n_dates", "window_start")


def complete_windows(panel: DataFrame, lookback: int) -> DataFrame:
    """(as_of, ticker, window_start, n_dates): the tickers with a row on every date of
    each trailing window, found by counting a ticker's rows over the window's span."""
    span = Window.partitionBy("ticker").orderBy("_dn").rangeBetween(-3 * lookback, 0)
    counted = panel.select("ticker", "date", weekday_key("date").alias("_dn")).select(
        "ticker", "date", F.count("*").over(span).alias("_cnt"), F.first("date").over(span).alias("_first_date"))
    bounds = window_bounds(trading_calendar(panel), lookback)
    whole = (F.col("_cnt") == F.col("n_dates")) & (F.col("_first_date") == F.col("window_start"))
    return counted.join(F.broadcast(bounds), "date").filter(whole).select(
        F.col("date").alias("as_of"), "ticker", "window_start", "n_dates")


def _prefix_pairs(calendar: DataFrame, mk: DataFrame, lookback: int) -> DataFrame:
    """(as_of, date): fitted dates whose carried-forward market value comes
    from before the window; only windows whose first date lacks an index
    value have any."""
    bounds = window_bounds(calendar, lookback)
    affected = bounds.join(mk.select(F.col("date").alias("window_start"), "x_raw"), "window_start").filter(
        F.col("x_raw").isNull()).select(F.col("date").alias("as_of"), "window_start")
    wmap = window_map(calendar, lookback).join(affected.select("as_of"), "as_of", "left_semi")
    pairs = wmap.join(mk, "date").filter(
        (F.col("idx") >= 1) & (F.col("idx") <= F.col("n_dates") - 2)
        & (F.col("src").isNull() | (F.col("src") < F.col("window_start"))))
    return pairs.select("as_of", "date")


def sliding_market_model(panel: DataFrame, market: DataFrame, lookback: int = 60,
                         calendar: DataFrame | None = None) -> DataFrame:
    """(as_of, ticker, alpha, beta, n_obs, y_t, x_t, raw_t) for every complete
    window, equal to the per-window fit of the fan-out plan."""
    if calendar is None:
        calendar = trading_calendar(panel)
    mk = market_on_calendar(calendar, market)
    bounds = window_bounds(calendar, lookback)
    rets = panel_returns(panel, calendar).join(mk.select("date", "xf", "src"), "date", "left")
    rets = rets.withColumn("_dn", weekday_key("date"))
    ok = F.col("y").isNotNull() & F.col("xf").isNotNull()
    parts = {
        "n": F.when(ok, 1.0).otherwise(0.0),
        "sx": F.when(ok, F.col("xf")).otherwise(0.0),
        "sy": F.when(ok, F.col("y")).otherwise(0.0),
        "sxx": F.when(ok, F.col("xf") * F.col("xf")).otherwise(0.0),
        "sxy": F.when(ok, F.col("xf") * F.col("y")).otherwise(0.0),
    }
    rets = rets.select("*", *[v.alias(f"_{k}") for k, v in parts.items()])
    by_ticker = Window.partitionBy("ticker").orderBy("_dn")
    whole = by_ticker.rangeBetween(-3 * lookback, 0)
    before = by_ticker.rangeBetween(-3 * lookback, -1)
    cols = [F.count("*").over(whole).alias("_cnt")]
    for k in parts:
        cols.append((F.sum(f"_{k}").over(before) - F.first(f"_{k}").over(before)).alias(f"w_{k}"))
    cols.append(F.first("date").over(whole).alias("_first_date"))
    fitted = rets.select("ticker", "date", "y", "raw", "xf", "src", *cols)
    fitted = fitted.join(F.broadcast(bounds), "date").filter(
        (F.col("_cnt") == F.col("n_dates")) & (F.col("_first_date") == F.col("window_start")))
    # Take back what the global carry-forward added on the first days of a
    # window whose first date has no index value (x is missing there).
    pairs = _prefix_pairs(calendar, mk, lookback)
    corr_rows = pairs.join(rets.select("ticker", "date", *[f"_{k}" for k in parts]), "date")
    corr = corr_rows.groupBy(F.col("as_of").alias("date"), "ticker").agg(
        *[F.sum(f"_{k}").alias(f"c_{k}") for k in parts])
    fitted = fitted.join(corr, ["date", "ticker"], "left")
    s = {k: F.col(f"w_{k}") - F.coalesce(F.col(f"c_{k}"), F.lit(0.0)) for k in parts}
    var = s["n"] * s["sxx"] - s["sx"] * s["sx"]
    cov = s["n"] * s["sxy"] - s["sx"] * s["sy"]
    flat = var <= 1e-12 * F.greatest(s["n"] * s["sxx"], F.lit(1e-300))
    beta = F.when((s["n"] >= 2) & ~flat, cov / var)
    alpha = F.when(beta.isNotNull(), (s["sy"] - beta * s["sx"]) / s["n"])
    x_t = F.when(F.col("src") >= F.col("window_start"), F.col("xf"))
    return fitted.select(
        F.col("date").alias("as_of"), "ticker", alpha.alias("alpha"), beta.alias("beta"),
        s["n"].cast("int").alias("n_obs"), F.col("y").alias("y_t"), x_t.alias("x_t"), F.col("raw").alias("raw_t"))


def in_sample_residuals(panel: DataFrame, market: DataFrame, lookback: int = 60) -> DataFrame:
    """(as_of, date, ticker, residual) on the fitted days of every complete window.

    A row's window is gathered from its ticker's own rows and unfolded where it is, so
    only the panel and the fitted models are shuffled, never the rows of the windows."""
    calendar = trading_calendar(panel)
    days = market_on_calendar(calendar, market).select("date", "xf", "src")
    rets = panel_returns(panel, calendar).select("ticker", "date", "y").join(days, "date", "left")
    model = sliding_market_model(panel, market, lookback, calendar).select(
        "ticker", F.col("as_of").alias("date"), "alpha", "beta", F.lit(True).alias("_complete"))
    rets = rets.join(model, ["ticker", "date"], "left").withColumn("_dn", weekday_key("date"))
    before = Window.partitionBy("ticker").orderBy("_dn").rangeBetween(-3 * lookback, -1)
    gathered = rets.withColumn("_days", F.collect_list(F.struct("date", "y", "xf", "src")).over(before)).filter("_complete")
    # A window's first date has no return inside it, but its index value may be carried forward.
    fitted = gathered.select(F.col("date").alias("as_of"), "ticker", "alpha", "beta", F.col("_days")[0]["date"].alias("_start"),
                             F.explode(F.slice("_days", 2, F.greatest(F.size("_days") - 1, F.lit(0)))).alias("_day"))
    x = F.when(F.col("_day.src") >= F.col("_start"), F.col("_day.xf"))
    return fitted.select("as_of", F.col("_day.date").alias("date"), "ticker",
                         (F.col("_day.y") - F.col("alpha") - F.col("beta") * x).alias("residual"))
