WITH versions AS (
  SELECT DISTINCT ticker, date, lastupdated, CAST(timezone('UTC', lastupdated) AS DATE) AS delivered,
         CASE WHEN close > 0 AND NOT isnan(close) THEN CAST(close AS DOUBLE) END AS c
  FROM prices WHERE ticker IN (SELECT ticker FROM tickers)
),
final AS (
  SELECT ticker, date, c / lag(c) OVER (PARTITION BY ticker ORDER BY date) - 1 AS final_return
  FROM (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY lastupdated DESC) = 1)
),
today AS (
  SELECT ticker, date, c FROM versions WHERE delivered <= date + 2
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY lastupdated DESC) = 1
),
earlier AS (
  SELECT t.ticker, t.date, v.c
  FROM today t JOIN versions v ON v.ticker = t.ticker AND v.date < t.date AND v.delivered <= t.date + 2
  QUALIFY row_number() OVER (PARTITION BY t.ticker, t.date ORDER BY v.date DESC, v.lastupdated DESC) = 1
)
SELECT f.ticker, f.date, t.c / e.c - 1 AS known_return, f.final_return
FROM final f LEFT JOIN today t USING (ticker, date) LEFT JOIN earlier e USING (ticker, date)
