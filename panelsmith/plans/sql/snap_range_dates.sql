-- include: curated
, td AS (SELECT DISTINCT date FROM curated WHERE coalesce(in_universe, false)),
cat AS (SELECT DISTINCT date_range, start_date, end_date FROM range_catalog)
SELECT c.date_range,
       EXISTS (SELECT 1 FROM td WHERE td.date = c.start_date) AS start_available,
       EXISTS (SELECT 1 FROM td WHERE td.date = c.end_date) AS end_available,
       (SELECT min(date) FROM td WHERE td.date >= c.start_date) AS snapped_start,
       (SELECT min(date) FROM td WHERE td.date >= c.end_date) AS snapped_end
FROM cat c
