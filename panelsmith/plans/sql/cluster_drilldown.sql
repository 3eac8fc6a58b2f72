-- include: curated windows panel
, newest AS (SELECT end_date FROM range_catalog ORDER BY date_range DESC LIMIT 1),
d AS (SELECT max(date) AS d FROM (SELECT DISTINCT date FROM rpanel) WHERE date <= (SELECT end_date FROM newest))
SELECT ticker, residual_return, raw_return FROM rpanel WHERE date = (SELECT d FROM d) AND cluster = 3
