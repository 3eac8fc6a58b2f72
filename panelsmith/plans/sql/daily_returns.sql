-- include: curated
SELECT ticker, date, c AS close,
       c / lag(c) OVER w - 1 AS simple_return,
       ln(c / lag(c) OVER w) AS log_return
FROM (SELECT ticker, date, CASE WHEN close > 0 THEN close END AS c FROM curated)
WINDOW w AS (PARTITION BY ticker ORDER BY date)
