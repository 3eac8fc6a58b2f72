"""Panel utilities: liquidity screen, period-end resampling, long and wide reshapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.functions import valid_price
from panelsmith.sources.schemas import PRICE_NUMERIC

#: Columns of a wide table that are formed and stored together.
BLOCK_COLUMNS = 1_000


def liquidity_screen(curated: DataFrame, min_marketcap: float = 50.0,
                     min_dollar_volume: float = 250_000.0, min_close: float = 5.0) -> DataFrame:
    """Ticker-days whose vendor three-month medians pass all three thresholds
    (strictly).  A NULL median fails; ``in_universe`` is ignored."""
    keep = ((F.col("marketcap_med3m") > min_marketcap)
            & (F.col("dollar_volume_med3m") > min_dollar_volume)
            & (F.col("closeunadj_med3m") > min_close))
    return curated.filter(keep).select(
        "ticker", "date", "marketcap_med3m", "dollar_volume_med3m", "closeunadj_med3m")


def resample_ffill(curated: DataFrame, column: str = "close", limit_days: int = 5,
                   weekday: str = "Sun") -> DataFrame:
    """Each ticker's value at weekly period ends, carried forward at most
    ``limit_days`` calendar days.

    Period ends are the ``weekday`` dates between the panel's first and last
    date.  A value dated ``d`` can only serve the first period end on or after
    ``d`` (a later one is more than six days away when the limit is below
    seven), so each row maps to at most one period end and one aggregation
    keeps the latest value per (ticker, period end).  No fan-out and no gaps
    to fill by exploding days.
    """
    if limit_days >= 7:
        raise ValueError("limit_days must be below 7 for weekly periods")
    bounds = curated.agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    vals = curated.filter(valid_price(column)).select("ticker", "date", F.col(column).alias("_v"))
    vals = vals.withColumn("week_end", F.next_day(F.date_sub("date", 1), weekday))
    vals = vals.filter(F.datediff("week_end", "date") <= limit_days)
    vals = vals.crossJoin(F.broadcast(bounds)).filter(
        (F.col("week_end") >= F.col("_first")) & (F.col("week_end") <= F.col("_last")))
    return vals.groupBy("ticker", "week_end").agg(
        F.max_by("_v", "date").alias(column))


def month_end_panel(curated: DataFrame, columns: list[str] | None = None, limit_days: int = 5) -> DataFrame:
    """(ticker, month_end, columns): each column's latest value in the last days of a month.

    A value is carried forward at most ``limit_days`` calendar days, each column by itself,
    so a row may mix days.  NULL, NaN and a close that isn't positive are missing.  Only month
    ends between the first and last date of ``curated`` count, and only rows with a value.
    A day can only serve the end of its own month, so one aggregation does all columns.
    """
    if limit_days >= 28:
        raise ValueError("limit_days must be below 28")
    columns = columns or PRICE_NUMERIC
    span = curated.agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    rows = curated.select("ticker", "date", F.last_day("date").alias("month_end"), *columns)
    rows = rows.filter(F.datediff("month_end", "date") <= limit_days)
    known = {c: valid_price(c) if c == "close" else F.col(c).isNotNull() & ~F.isnan(c) for c in columns}
    latest = [F.max_by(c, F.when(known[c], F.col("date"))).alias(c) for c in columns]
    found = rows.groupBy("ticker", "month_end").agg(*latest).filter(F.coalesce(*columns).isNotNull())
    return found.join(F.broadcast(span), F.col("month_end").between(F.col("_first"), F.col("_last"))).drop("_first", "_last")


def unpivot_numeric(curated: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Long (ticker, date, field, value) rows of the numeric columns, dropping
    NULL and NaN cells."""
    fields = fields or PRICE_NUMERIC
    long = curated.select("ticker", "date", *[F.col(c).cast("double") for c in fields]).unpivot(
        ["ticker", "date"], fields, "field", "value")
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def column_blocks(names: list[str], width: int = BLOCK_COLUMNS) -> list[list[str]]:
    """``names`` in binary order, cut into blocks of ``width`` columns."""
    names = sorted(names)
    return [names[i : i + width] for i in range(0, len(names), width)]


def block_of(ticker: str, blocks: list[list[str]]) -> Column:
    """The number of the block that a ticker's column is in."""
    starts = F.array(*[F.lit(b[0]) for b in blocks])
    return (F.size(F.filter(starts, lambda first: first <= F.col(ticker))) - 1).alias("block")


def pivot_block(cells: DataFrame, names: list[str]) -> DataFrame:
    """One row per date and one column per ticker of ``names``; ``cells`` has date, ticker, value."""
    return cells.groupBy("date").pivot("ticker", names).agg(F.first("value"))
