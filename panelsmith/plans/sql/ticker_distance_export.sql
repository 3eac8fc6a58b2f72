-- include: curated windows resid
, last_window AS (SELECT * FROM pair_corr WHERE as_of = (SELECT max(as_of) FROM pair_corr) AND corr IS NOT NULL),
both_ways AS (
  SELECT source, target, corr FROM last_window
  UNION ALL
  SELECT target AS source, source AS target, corr FROM last_window WHERE source <> target
)
SELECT source, target, sqrt(2 * (1 - greatest(-1.0, least(1.0, corr)))) AS distance FROM both_ways
