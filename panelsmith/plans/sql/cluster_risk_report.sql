-- include: curated series
, g AS (
  SELECT c.cluster, d.date, s."1d_ret" AS r
  FROM (SELECT DISTINCT cluster FROM series) c CROSS JOIN (SELECT DISTINCT date FROM series) d
  LEFT JOIN series s ON s.cluster = c.cluster AND s.date = d.date
), w AS (
  SELECT *, coalesce(product(1 + r) OVER x, 1.0) AS wealth
  FROM g WINDOW x AS (PARTITION BY cluster ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), w2 AS (
  SELECT *, wealth / greatest(1.0, max(wealth) OVER (PARTITION BY cluster ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS draw FROM w
)
SELECT cluster, pow(coalesce(product(1 + r), 1.0), 252.0 / count(*)) - 1 AS Annual_Return,
       CASE WHEN stddev_samp(r) <> 0 THEN avg(r) / stddev_samp(r) * sqrt(252) END AS Sharpe,
       min(draw) AS MDD
FROM w2 GROUP BY cluster
