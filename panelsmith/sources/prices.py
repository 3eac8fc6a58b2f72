"""Curation of the raw vendor price feed.

The feed delivers one row per version of a ticker's day, in delivery order,
with exact repeats, restatements, late first deliveries, an unmapped ``N/A``
placeholder symbol, NULLs and NaN.  The curated panel keeps, per
(ticker, date), the newest delivered version of a known ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.functions import nan_to_null, valid_price
from panelsmith.sources.schemas import PRICE_NUMERIC

CURATED_COLUMNS = ["ticker", "date", *PRICE_NUMERIC, "in_universe", "lastupdated", "versions"]


def known_tickers(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Rows whose ticker exactly equals a security-master ticker (no trimming or
    case folding).  A semi join: the security master is a dimension table, so
    adaptive execution broadcasts it when its measured size is small and falls
    back to a shuffled join otherwise."""
    return prices.join(tickers.select("ticker"), "ticker", "left_semi")


def latest_versions(prices: DataFrame) -> DataFrame:
    """Per (ticker, date) the newest delivered version, with the count of
    distinct versions delivered.

    Only the columns present in ``prices`` are carried, so a caller that
    projects first lets the scan read just those columns.  One hash
    aggregation with map-side partial aggregation: exact copies share
    ``lastupdated``, so they collapse before the shuffle and a hot key with
    many copies costs one small set, not its row count.  Rows equal in
    (ticker, date, lastupdated) are copies, so ``max_by`` is deterministic.
    """
    numeric = [c for c in PRICE_NUMERIC if c in prices.columns]
    flags = [c for c in ["in_universe"] if c in prices.columns]
    payload = F.struct(*[F.col(c) for c in [*numeric, *flags, "lastupdated"]])
    agg = prices.groupBy("ticker", "date").agg(
        F.max_by(payload, F.col("lastupdated")).alias("row"),
        F.size(F.collect_set("lastupdated")).alias("versions"),
    )
    return agg.select(
        "ticker", "date",
        *[nan_to_null(F.col(f"row.{c}").cast("double")).alias(c) for c in numeric],
        *[F.col(f"row.{c}").alias(c) for c in flags],
        F.col("row.lastupdated").alias("lastupdated"),
        F.col("versions").cast("int").alias("versions"),
    )


def curated_panel(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Newest version of every known (ticker, date); floats widened to double
    exactly, NaN turned into NULL.  Rows with a missing close stay in."""
    return latest_versions(known_tickers(prices, tickers))


def usable_panel(curated: DataFrame) -> DataFrame:
    """Curated rows in the investable universe (NULL counts as out) with a
    usable close; the input of every residual and clustering job."""
    return curated.filter(F.coalesce(F.col("in_universe"), F.lit(False)) & valid_price("close"))


def split_feed(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Every (ticker, date) of the feed, newest version, with ``reason``:
    NULL for a clean key, ``unknown_ticker`` when the symbol is not in the
    security master, ``missing_close`` when the newest close is NULL, NaN or
    <= 0.  One aggregation over the feed."""
    known = tickers.select("ticker").distinct().withColumn("_known", F.lit(True))
    marked = prices.join(known, "ticker", "left")
    newest = latest_versions_marked(marked)
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_ticker"))
               .when(~valid_price("close"), F.lit("missing_close")))
    return newest.withColumn("reason", reason).select(*CURATED_COLUMNS, "reason")


def latest_versions_marked(marked: DataFrame) -> DataFrame:
    """As :func:`latest_versions`, carrying the ``_known`` flag of the key."""
    payload = F.struct(*[F.col(c) for c in [*PRICE_NUMERIC, "in_universe", "lastupdated"]])
    agg = marked.groupBy("ticker", "date").agg(
        F.max_by(payload, F.col("lastupdated")).alias("row"),
        F.size(F.collect_set("lastupdated")).alias("versions"),
        F.max("_known").alias("_known"),
    )
    return agg.select(
        "ticker", "date",
        *[nan_to_null(F.col(f"row.{c}").cast("double")).alias(c) for c in PRICE_NUMERIC],
        F.col("row.in_universe").alias("in_universe"),
        F.col("row.lastupdated").alias("lastupdated"),
        F.col("versions").cast("int").alias("versions"),
        "_known",
    )
