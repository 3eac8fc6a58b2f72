-- include: curated
, bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM curated),
sundays AS (
  SELECT CAST(s AS DATE) AS week_end
  FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) g(s)
  WHERE dayofweek(s) = 0
),
vals AS (SELECT ticker, date, close FROM curated WHERE close > 0)
SELECT ticker, week_end, close FROM (
  SELECT v.ticker, s.week_end, v.close,
         row_number() OVER (PARTITION BY v.ticker, s.week_end ORDER BY v.date DESC) AS rn
  FROM sundays s JOIN vals v ON v.date <= s.week_end AND v.date >= s.week_end - INTERVAL 5 DAY
) WHERE rn = 1
