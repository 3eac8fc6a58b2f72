-- include: curated series
SELECT strategy, date, ret FROM strategy_returns
