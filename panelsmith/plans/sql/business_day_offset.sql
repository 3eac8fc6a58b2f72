-- include: curated
SELECT date, 60 AS n,
       CAST(date - INTERVAL (84 + CASE WHEN isodow(date) - 1 < 0 THEN 2 ELSE 0 END) DAY AS DATE) AS start_date
FROM (SELECT DISTINCT date FROM usable)
