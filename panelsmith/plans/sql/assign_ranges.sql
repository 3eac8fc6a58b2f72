-- include: curated
SELECT c.date_range, t.date
FROM (SELECT DISTINCT date_range, start_date, end_date FROM range_catalog) c
JOIN (SELECT DISTINCT date FROM curated WHERE coalesce(in_universe, false)) t
  ON t.date BETWEEN c.start_date AND c.end_date
