"""Jobs over the price feed itself: ingest, returns, calendars and panel reshaping."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.functions import valid_price
from panelsmith.operators import panel_tools, returns
from panelsmith.operators.calendar import business_day_starts, trading_calendar as _calendar
from panelsmith.plans import inputs, store
from panelsmith.session import side_by_side
from panelsmith.sources import tables
from panelsmith.sources.prices import known_tickers, split_feed


def price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw feed and store it in one pass, partitioned by status and
    year: ``clean`` is the panel, ``quarantine`` the other keys with their reason."""
    out = store.job_folder(spark, "price_ingest")
    tagged = split_feed(tables.prices(spark, data_dir), tables.tickers(spark, data_dir))
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    tagged = tagged.withColumn("status", status).withColumn("year", F.year("date"))
    store.write_partitioned(tagged, out, ["status", "year"])
    stored = spark.read.schema(tagged.schema).parquet(out)
    result = stored.filter("status = 'clean'").drop("reason", "status", "year")
    store.assert_unique(result, ["ticker", "date"], "curated panel")
    return result


def market_index_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the market table (date, adj_close, log_return) and read it back."""
    out = store.job_folder(spark, "market")
    inputs.market(spark, data_dir).write.mode("overwrite").parquet(f"{out}/market")
    return spark.read.parquet(f"{out}/market")


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calendar(inputs.in_universe(spark, data_dir))


def business_day_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = inputs.usable(spark, data_dir).select("date").distinct()
    return business_day_starts(dates, 60)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.daily_returns(inputs.curated(spark, data_dir))


def point_in_time_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker's daily return as it was known at the time, beside today's restated value."""
    return returns.point_in_time_returns(known_tickers(tables.prices(spark, data_dir), tables.tickers(spark, data_dir)))


def liquidity_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_tools.liquidity_screen(inputs.curated(spark, data_dir))


def resample_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_tools.resample_ffill(inputs.curated(spark, data_dir), "close", limit_days=5, weekday="Sun")


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric column of the price panel at calendar month ends."""
    return panel_tools.month_end_panel(inputs.curated(spark, data_dir))


def unpivot_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_tools.unpivot_numeric(inputs.curated(spark, data_dir))


def wide_export(panel: DataFrame, width: int = panel_tools.BLOCK_COLUMNS) -> DataFrame:
    """One row per date of ``panel`` and one column per ticker with its close, NULL if missing.

    The table is formed and stored in blocks of ``width`` columns, each from its own part of the
    rows, so no aggregation holds more columns than that; only the tickers' names, which the
    result's schema needs, reach the driver.  A block has too few rows to keep a cluster busy, so
    several are formed at once.  ``panel`` is computed once.
    """
    spark = panel.sparkSession
    out = store.job_folder(spark, "wide_panel")
    panel = store.checkpointed(
        panel.select("date", "ticker", F.when(valid_price("close"), F.col("close")).alias("value")), "wide_cells")
    names = [r["ticker"] for r in panel.select("ticker").distinct().collect()]
    if not names:
        return panel.select("date").distinct()
    blocks = panel_tools.column_blocks(names, width)
    cells = panel.select("*", panel_tools.block_of("ticker", blocks))
    store.write_partitioned(cells, f"{out}/cells", ["block"])
    cells = spark.read.schema(cells.schema).parquet(f"{out}/cells")
    parts = [panel_tools.pivot_block(cells.filter(F.col("block") == number), names) for number, names in enumerate(blocks)]
    side_by_side(spark, [partial(part.write.parquet, f"{out}/columns-{number}") for number, part in enumerate(parts)])
    wide = cells.select("date").distinct()
    for number, part in enumerate(parts):
        wide = wide.join(spark.read.schema(part.schema).parquet(f"{out}/columns-{number}"), "date", "left")
    return wide


def pivot_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated closes with one column per ticker."""
    return wide_export(inputs.curated(spark, data_dir))
