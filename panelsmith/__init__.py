"""panelsmith: equity-panel research jobs on Spark.

The library turns a raw daily price feed into a curated panel, removes the
market factor from trailing returns, groups tickers by signed residual
correlation, builds momentum and volatility features per group, forecasts the
groups walk-forward, backtests quartile portfolios and stores correlation
trees for a graph viewer.  Every operator takes and returns Spark DataFrames.
"""

__all__ = ["session"]
