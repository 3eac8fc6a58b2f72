-- include: curated series
, daily AS (
  SELECT date, CASE WHEN adj_close > 0 AND lag(adj_close) OVER (ORDER BY date) > 0
                    THEN adj_close / lag(adj_close) OVER (ORDER BY date) - 1 END AS m
  FROM index_prices
)
SELECT strategy, count(*) AS n_days,
       CASE WHEN min(m) < max(m) THEN regr_slope(ret, m) END AS beta,
       CASE WHEN min(m) < max(m) THEN 252 * regr_intercept(ret, m) END AS alpha,
       CASE WHEN min(m) < max(m) AND min(ret) < max(ret) THEN corr(ret, m) END AS correlation
FROM strategy_returns JOIN daily USING (date)
WHERE ret IS NOT NULL AND m IS NOT NULL
GROUP BY strategy
