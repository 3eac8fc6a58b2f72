-- include: curated series
, member AS (
  SELECT r.date, s.cluster, r.ticker
  FROM (
    SELECT ticker, date, in_universe, cl / lag(cl) OVER (PARTITION BY ticker ORDER BY date) - 1 AS sr
    FROM (SELECT ticker, date, in_universe, CASE WHEN close > 0 THEN close END AS cl FROM curated)
  ) r JOIN sectors s ON s.ticker = r.ticker
  WHERE coalesce(r.in_universe, false) AND r.sr IS NOT NULL
),
held AS (
  SELECT model || '_Q_' || CAST(signal AS VARCHAR) || '.0' AS strategy, date, cluster
  FROM (
    SELECT b.model, b.date, b.cluster, lag(b.bucket) OVER (PARTITION BY b.model, b.cluster ORDER BY b.date) AS signal
    FROM buckets b
  ) WHERE signal IS NOT NULL
),
position AS (
  SELECT h.strategy, h.date, m.ticker,
         1.0 / (SELECT count(*) FROM held x WHERE x.strategy = h.strategy AND x.date = h.date)
             / count(*) OVER (PARTITION BY h.strategy, h.date, h.cluster) AS weight
  FROM held h JOIN member m ON m.date = h.date AND m.cluster = h.cluster
),
dates AS (
  SELECT strategy, date, lag(date) OVER (PARTITION BY strategy ORDER BY date) AS before
  FROM (SELECT DISTINCT strategy, date FROM strategy_returns)
),
touched AS (
  SELECT strategy, date, ticker FROM position
  UNION
  SELECT d.strategy, d.date, p.ticker FROM dates d JOIN position p ON p.strategy = d.strategy AND p.date = d.before
)
SELECT t.strategy, t.date, t.ticker, coalesce(p.weight, 0) AS weight,
       coalesce(p.weight, 0) - coalesce(b.weight, 0) AS trade
FROM touched t
JOIN dates d ON d.strategy = t.strategy AND d.date = t.date
LEFT JOIN position p ON p.strategy = t.strategy AND p.date = t.date AND p.ticker = t.ticker
LEFT JOIN position b ON b.strategy = t.strategy AND b.date = d.before AND b.ticker = t.ticker
