resid AS (
  SELECT r.as_of, r.date, r.ticker, r.y - m.alpha - m.beta * r.x AS e
  FROM wrows r JOIN model m USING (as_of, ticker)
  WHERE r.idx BETWEEN 1 AND r.n_dates - 2
),
pair_corr AS (
  SELECT a.as_of, a.ticker AS source, b.ticker AS target,
         CASE WHEN NOT (regr_sxx(a.e, b.e) > 1e-300 AND regr_syy(a.e, b.e) > 1e-300) THEN NULL
              WHEN a.ticker = b.ticker THEN 1.0
              ELSE regr_sxy(a.e, b.e) / sqrt(regr_sxx(a.e, b.e) * regr_syy(a.e, b.e)) END AS corr
  FROM resid a JOIN resid b ON a.as_of = b.as_of AND a.date = b.date AND a.ticker <= b.ticker
  GROUP BY 1, 2, 3
)
