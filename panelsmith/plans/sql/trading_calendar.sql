-- include: curated
SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS position,
       min(date) OVER () AS first_date, max(date) OVER () AS last_date
FROM (SELECT DISTINCT date FROM curated WHERE coalesce(in_universe, false))
