SELECT date_range, CAST(row_number() OVER (ORDER BY date_range DESC) AS INTEGER) AS rank
FROM (SELECT DISTINCT date_range FROM range_catalog)
