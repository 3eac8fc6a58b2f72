-- include: curated windows resid
, known AS (
  SELECT r.as_of, r.date, r.ticker, w.y, r.e
  FROM resid r JOIN wrows w USING (as_of, date, ticker)
  WHERE r.e IS NOT NULL
),
moments AS (
  SELECT a.as_of, a.ticker AS source, b.ticker AS target,
         CASE WHEN regr_sxx(a.y, b.y) > 1e-300 AND regr_syy(a.y, b.y) > 1e-300
              THEN regr_sxy(a.y, b.y) / sqrt(regr_sxx(a.y, b.y) * regr_syy(a.y, b.y)) END AS raw,
         CASE WHEN regr_sxx(a.e, b.e) > 1e-300 AND regr_syy(a.e, b.e) > 1e-300
              THEN regr_sxy(a.e, b.e) / sqrt(regr_sxx(a.e, b.e) * regr_syy(a.e, b.e)) END AS resid
  FROM known a JOIN known b ON a.as_of = b.as_of AND a.date = b.date AND a.ticker < b.ticker
  GROUP BY 1, 2, 3
)
SELECT as_of, count(*) AS n_pairs, avg(raw) AS mean_raw, avg(resid) AS mean_resid,
       avg(CAST(raw < 0 AS INTEGER)) AS negative_raw, avg(CAST(resid < 0 AS INTEGER)) AS negative_resid
FROM moments WHERE raw IS NOT NULL AND resid IS NOT NULL
GROUP BY as_of
