-- include: curated
, ends AS (
  SELECT DISTINCT last_day(date) AS month_end FROM curated
  WHERE last_day(date) BETWEEN (SELECT min(date) FROM curated) AND (SELECT max(date) FROM curated)
),
near AS (
  SELECT c.* REPLACE (CASE WHEN close > 0 THEN close END AS close), e.month_end
  FROM ends e JOIN curated c ON c.date <= e.month_end AND c.date >= e.month_end - INTERVAL 5 DAY
)
SELECT * FROM (
  SELECT DISTINCT ticker, month_end,
         last_value(close IGNORE NULLS) OVER w AS close,
         last_value(closeunadj IGNORE NULLS) OVER w AS closeunadj,
         last_value(volume IGNORE NULLS) OVER w AS volume,
         last_value(dollar_volume IGNORE NULLS) OVER w AS dollar_volume,
         last_value(marketcap IGNORE NULLS) OVER w AS marketcap,
         last_value(marketcap_med3m IGNORE NULLS) OVER w AS marketcap_med3m,
         last_value(dollar_volume_med3m IGNORE NULLS) OVER w AS dollar_volume_med3m,
         last_value(closeunadj_med3m IGNORE NULLS) OVER w AS closeunadj_med3m
  FROM near
  WINDOW w AS (PARTITION BY ticker, month_end ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
) WHERE coalesce(close, closeunadj, volume, dollar_volume, marketcap, marketcap_med3m, dollar_volume_med3m, closeunadj_med3m) IS NOT NULL
