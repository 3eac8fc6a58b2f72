WITH d AS (
  SELECT DISTINCT p.ticker, p.date, p.lastupdated
  FROM prices p WHERE p.ticker IN (SELECT ticker FROM tickers)
), t AS (
  SELECT *, CAST(timezone('UTC', lastupdated) AS DATE) AS delivery_day,
         min(lastupdated) OVER (PARTITION BY ticker, date) AS first_lu
  FROM d
)
SELECT delivery_day, count(*) AS delivered,
       count(*) FILTER (WHERE datediff('day', date, delivery_day) > 2) AS late,
       count(*) FILTER (WHERE lastupdated > first_lu) AS restated,
       CAST(max(datediff('day', date, delivery_day)) AS INTEGER) AS max_lag_days
FROM t GROUP BY delivery_day
