-- include: curated series
, dd AS (
  SELECT strategy, date, ret,
         coalesce(product(1 + ret) OVER w, 1.0) AS wealth
  FROM grid WINDOW w AS (PARTITION BY strategy ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), dd2 AS (
  SELECT *, wealth / greatest(1.0, max(wealth) OVER (PARTITION BY strategy ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS draw
  FROM dd
), agg AS (
  SELECT strategy, count(*) AS n, coalesce(product(1 + ret), 1.0) AS prod, avg(ret) AS mean,
         stddev_samp(ret) AS sd, avg(CASE WHEN ret < 0 THEN ret * ret WHEN ret IS NOT NULL THEN 0 END) AS down2,
         min(draw) AS mdd, count(*) FILTER (WHERE ret > 0) AS pos
  FROM dd2 GROUP BY strategy
)
SELECT strategy,
       pow(prod, 252.0 / n) - 1 AS Annual_Return,
       sd * sqrt(252) AS Annual_Volatility,
       sqrt(down2) * sqrt(252) AS DD,
       mdd AS MDD,
       CASE WHEN sd <> 0 THEN mean / sd * sqrt(252) END AS Sharpe,
       CASE WHEN down2 <> 0 THEN 252 * mean / (sqrt(down2) * sqrt(252)) END AS Sortino,
       CASE WHEN mdd <> 0 THEN (pow(prod, 252.0 / n) - 1) / abs(mdd) END AS Calmar,
       CAST(pos AS DOUBLE) / n AS ppct_postive_rets
FROM agg
