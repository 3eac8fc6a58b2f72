-- include: curated windows panel
, means AS (SELECT date, cluster, avg(residual_return) AS m FROM rpanel GROUP BY date, cluster),
cat AS (SELECT DISTINCT date_range, start_date, end_date FROM range_catalog),
rm AS (SELECT c.date_range, m.date, m.cluster, m.m FROM cat c JOIN means m ON m.date BETWEEN c.start_date AND c.end_date),
pairs AS (
  SELECT a.date_range, a.cluster AS source, b.cluster AS target,
         CASE WHEN regr_sxx(a.m, b.m) > 0 AND regr_syy(a.m, b.m) > 0
              THEN regr_sxy(a.m, b.m) / sqrt(regr_sxx(a.m, b.m) * regr_syy(a.m, b.m)) END AS corr
  FROM rm a JOIN rm b ON a.date_range = b.date_range AND a.date = b.date AND a.cluster < b.cluster
  GROUP BY 1, 2, 3
),
present AS (SELECT DISTINCT date_range, cluster FROM rm)
SELECT p1.date_range, p1.cluster AS source, p2.cluster AS target, pairs.corr
FROM present p1 JOIN present p2 ON p1.date_range = p2.date_range AND p1.cluster < p2.cluster
LEFT JOIN pairs ON pairs.date_range = p1.date_range AND pairs.source = p1.cluster AND pairs.target = p2.cluster
