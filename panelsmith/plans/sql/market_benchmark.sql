-- include: curated series
, filled AS (
  SELECT strategy, date,
         last_value(growth IGNORE NULLS) OVER (PARTITION BY strategy ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM curves
), ch AS (
  SELECT strategy, date, g / lag(g) OVER (PARTITION BY strategy ORDER BY date) - 1 AS chg FROM filled
), daily AS (SELECT date, avg(chg) AS mean_change FROM ch GROUP BY date)
SELECT date, mean_change,
       CASE WHEN mean_change IS NOT NULL THEN product(1 + mean_change) OVER (ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS benchmark
FROM daily
