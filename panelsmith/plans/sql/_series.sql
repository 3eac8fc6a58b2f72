series AS (
  SELECT date, cluster, avg(c) AS "1d_ret", CAST(count(c) AS INTEGER) AS n
  FROM (
    SELECT r.date, s.cluster,
           CASE WHEN r.sr < -0.35 THEN -0.35 WHEN r.sr > 0.35 THEN 0.35 ELSE r.sr END AS c
    FROM (
      SELECT ticker, date, in_universe, cl / lag(cl) OVER (PARTITION BY ticker ORDER BY date) - 1 AS sr
      FROM (SELECT ticker, date, in_universe, CASE WHEN close > 0 THEN close END AS cl FROM curated)
    ) r JOIN sectors s ON s.ticker = r.ticker
    WHERE coalesce(r.in_universe, false)
  ) GROUP BY date, cluster HAVING count(c) > 0
),
indexed AS (
  SELECT *, product(1 + "1d_ret") OVER (PARTITION BY cluster ORDER BY date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ret
  FROM series
),
trailing_rets AS (
  SELECT date, cluster,
         ret / lag(ret, 1) OVER w - 1 AS "1d_ret",
         ret / lag(ret, 5) OVER w - 1 AS "1wk_ret",
         ret / lag(ret, 20) OVER w - 1 AS "1m_ret",
         ret / lag(ret, 60) OVER w - 1 AS "1Q_ret",
         ret / lag(ret, 124) OVER w - 1 AS "6M_ret",
         ret / lag(ret, 252) OVER w - 1 AS "12M_ret"
  FROM indexed WINDOW w AS (PARTITION BY cluster ORDER BY date)
),
preds AS (
  SELECT 'mom5' AS model, date, cluster, "1wk_ret" AS prediction FROM trailing_rets
  UNION ALL
  SELECT 'mom20' AS model, date, cluster, "1m_ret" AS prediction FROM trailing_rets
),
edges AS (
  SELECT model, date, list_sort(list_distinct(quantile_cont(prediction, [0, 0.25, 0.5, 0.75, 1]))) AS e
  FROM preds GROUP BY model, date
),
buckets AS (
  SELECT p.model, p.date, p.cluster, p.prediction,
         CASE WHEN p.prediction IS NOT NULL AND len(e.e) > 1
              THEN CAST(greatest(len(list_filter(e.e, lambda v: v < p.prediction)) - 1, 0) AS INTEGER) END AS bucket
  FROM preds p LEFT JOIN edges e ON e.model = p.model AND e.date = p.date
),
strategy_returns AS (
  SELECT model || '_Q_' || CAST(signal AS VARCHAR) || '.0' AS strategy, date, avg(r) AS ret
  FROM (
    SELECT b.model, b.date, b.cluster, s."1d_ret" AS r,
           lag(b.bucket) OVER (PARTITION BY b.model, b.cluster ORDER BY b.date) AS signal
    FROM buckets b JOIN series s ON s.date = b.date AND s.cluster = b.cluster
  ) WHERE signal IS NOT NULL
  GROUP BY model, date, signal
),
grid AS (
  SELECT g.strategy, g.date, r.ret
  FROM (SELECT s.strategy, d.date FROM (SELECT DISTINCT strategy FROM strategy_returns) s,
                                      (SELECT DISTINCT date FROM series) d) g
  LEFT JOIN strategy_returns r ON r.strategy = g.strategy AND r.date = g.date
),
curves AS (
  SELECT strategy, date, ret,
         CASE WHEN ret IS NOT NULL THEN product(1 + ret) OVER (PARTITION BY strategy ORDER BY date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS growth
  FROM grid
)
