-- include: curated windows
SELECT r.as_of, r.date, r.ticker, r.y - m.alpha - m.beta * r.x AS residual
FROM wrows r JOIN model m USING (as_of, ticker)
WHERE r.idx BETWEEN 1 AND r.n_dates - 2
