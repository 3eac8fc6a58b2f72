-- include: curated windows panel
, sets AS (SELECT date, cluster, list_distinct(list(ticker)) AS m FROM rpanel GROUP BY date, cluster),
grid AS (
  SELECT d.date, c.cluster, s.m
  FROM (SELECT DISTINCT date FROM rpanel) d CROSS JOIN (SELECT DISTINCT cluster FROM rpanel) c
  LEFT JOIN sets s ON s.date = d.date AND s.cluster = c.cluster
), lagged AS (
  SELECT date, cluster, m AS b, lag(m) OVER (PARTITION BY cluster ORDER BY date) AS a,
         row_number() OVER (PARTITION BY cluster ORDER BY date) AS rn
  FROM grid
)
SELECT date, cluster,
       CASE WHEN coalesce(len(a), 0) > 0 AND coalesce(len(b), 0) > 0 THEN
         100.0 * (len(list_distinct(list_concat(a, b))) - len(list_intersect(a, b)))
               / len(list_distinct(list_concat(a, b))) END AS turnover
FROM lagged WHERE rn > 1
