"""Per-window kernels fed by blocks of consecutive as-of dates.

As-of dates are cut into blocks of ``block`` consecutive dates.  Each block
receives, once, the returns of every ticker over its dates plus one window of
lead-in, and the fitted market model of its windows (alpha, beta per as-of
date and complete ticker, from :mod:`panelsmith.operators.sliding`).  The
kernel slides through the block, forms each window's residual matrix
``y - alpha - beta * x`` and hands it to a per-window function.  A return row
is copied into ``1 + window / block`` groups instead of one copy per window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelsmith.functions import business_day_offset
from panelsmith.operators.calendar import trading_calendar
from panelsmith.operators.returns import panel_returns
from panelsmith.session import ship_code

BLOCK = 20
#: Tickers in a block when their products are formed.
PAIRED = 200
PAIR_KEYS = ("blk", "one", "two")


def window_blocks(panel: DataFrame, market: DataFrame, model: DataFrame, lookback: int = 60,
                  block: int = BLOCK, as_of_dates: DataFrame | None = None,
                  extra: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(returns rows, model rows), both keyed by ``blk``.

    Returns rows: (blk, date, ticker, y, x_raw) over each block's dates with
    lead-in.  Model rows: (blk, as_of, window_start, ticker, alpha, beta[, extra columns]);
    ``extra`` (keyed by ticker) adds per-ticker attributes such as a group.
    The block-to-date map is calendar-sized and broadcast."""
    cal = trading_calendar(panel)
    asof = cal.filter(F.col("position") >= lookback).select(
        F.col("date").alias("as_of"), business_day_offset("date", lookback).alias("window_start"), ((F.col("position") - lookback) / block).cast("int").alias("blk"))
    if as_of_dates is not None:
        asof = asof.join(as_of_dates.select("as_of").distinct(), "as_of", "left_semi")
    spans = asof.groupBy("blk").agg(F.min("window_start").alias("_lo"),
                                    F.max("as_of").alias("_hi"))
    blk_dates = spans.select("blk", F.explode(F.sequence("_lo", "_hi")).alias("date")).join(
        cal.select("date"), "date")
    mk = market.select("date", F.col("log_return").alias("x_raw"))
    rets = panel_returns(panel, cal).select("ticker", "date", "y").join(mk, "date", "left")
    rows = rets.join(F.broadcast(blk_dates), "date")
    m = model.select("as_of", "ticker", "alpha", "beta").join(F.broadcast(asof), "as_of")
    if extra is not None:
        m = m.join(extra, "ticker")
    return rows, m


def ticker_pairs(rows: DataFrame, model_rows: DataFrame, tickers: int) -> tuple[DataFrame, DataFrame]:
    """Both frames of :func:`window_blocks`, dealt to pairs of ticker blocks.

    Tickers are cut into blocks of about ``PAIRED``; the columns ``one`` and ``two`` name a pair
    of blocks (or one block twice) and ``part`` a row's own.  A task then holds the products of
    two blocks, however many ``tickers`` there are in all.
    """
    return dealt(rows, tickers), dealt(model_rows, tickers)


def dealt(frame: DataFrame, tickers: int, size: int = PAIRED) -> DataFrame:
    """``frame`` with each row once per pair of ticker blocks that its ticker is in."""
    blocks = max(1, -(-tickers // size))
    part = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    frame = frame.withColumn("part", part).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return frame.withColumn("one", F.least("part", "_other")).withColumn("two", F.greatest("part", "_other")).drop("_other")


def returns_matrix(rows: pd.DataFrame) -> tuple[np.ndarray, pd.Index, np.ndarray]:
    """(dates, tickers, returns): rising dates, and ``y`` as dates x tickers, NaN where there is
    none.  Of several values the first counts."""
    day, dates = pd.factorize(rows["date"], sort=True)
    column, tickers = pd.factorize(rows["ticker"])
    values = rows["y"].to_numpy(dtype=float)
    known = np.flatnonzero(~np.isnan(values))[::-1]
    matrix = np.full((len(dates), len(tickers)), np.nan)
    matrix[day[known], column[known]] = values[known]
    return np.array(dates, dtype=object), pd.Index(tickers), matrix


def run_windows(rows: DataFrame, model_rows: DataFrame, fn, schema: T.StructType,
                keys: tuple[str, ...] = ("blk",)) -> DataFrame:
    """Apply ``fn(tickers, residuals, model_rows_of_window, returns)`` to every window;
    both matrices are dates x tickers, and ``fn`` returns a pandas frame of the schema's fields after
    ``as_of``.  One group of ``keys`` per task."""
    ship_code()
    names = [f.name for f in schema.fields]

    def kernel(r: pd.DataFrame, m: pd.DataFrame) -> pd.DataFrame:
        if m.empty or r.empty:
            return pd.DataFrame({n: pd.Series([], dtype=object) for n in names}).astype(_dtypes(schema))
        dates, place, y = returns_matrix(r)
        xr = r.groupby("date")["x_raw"].first().reindex(dates)
        outs = []
        for t, g in m.groupby("as_of", sort=True):
            inwin = np.flatnonzero((dates >= g["window_start"].iloc[0]) & (dates <= t))
            if len(inwin) < 3:
                continue
            xw = xr.iloc[inwin].ffill().to_numpy(dtype=float)[1:-1]
            g = g.sort_values("ticker")
            tick = g["ticker"].to_numpy(dtype=object)
            yy = y[np.ix_(inwin[1:-1], place.get_indexer(tick))]
            e = yy - g["alpha"].to_numpy(dtype=float)[None, :] - g["beta"].to_numpy(dtype=float)[None, :] * xw[:, None]
            keep = ~np.isnan(xw)
            out = fn(tick, e[keep], g, yy[keep])
            if out is None or len(out) == 0:
                continue
            out.insert(0, "as_of", t)
            outs.append(out[names])
        if not outs:
            return pd.DataFrame({n: pd.Series([], dtype=object) for n in names}).astype(_dtypes(schema))
        return pd.concat(outs, ignore_index=True)

    # Both sides descend from the same panel: fresh column ids keep the
    # cogroup unambiguous.
    left = rows.select(*[F.col(c).alias(c) for c in rows.columns])
    right = model_rows.select(*[F.col(c).alias(c) for c in model_rows.columns])
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(kernel, schema)


def _dtypes(schema: T.StructType) -> dict:
    m = {T.IntegerType: "int32", T.LongType: "int64", T.DoubleType: "float64", T.BooleanType: "bool"}
    return {f.name: m.get(type(f.dataType), object) for f in schema.fields}
