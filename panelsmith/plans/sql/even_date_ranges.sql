-- include: curated
, span AS (SELECT min(date) AS f, max(date) AS l, datediff('day', min(date), max(date)) AS n
           FROM curated WHERE coalesce(in_universe, false)),
r AS (
  SELECT CAST(i AS INTEGER) AS i, CAST(f + CAST(floor(i * n / 99) AS INTEGER) AS DATE) AS start_date,
         CAST(f + CAST(floor((i + 1) * n / 99) AS INTEGER) AS DATE) AS end_date
  FROM span CROSS JOIN range(99) t(i)
)
SELECT i, strftime(start_date, '%Y%m%d') || '_to_' || strftime(end_date, '%Y%m%d') AS date_range, start_date, end_date
FROM r
