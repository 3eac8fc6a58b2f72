-- include: curated
SELECT ticker, date, marketcap_med3m, dollar_volume_med3m, closeunadj_med3m
FROM curated
WHERE marketcap_med3m > 50 AND dollar_volume_med3m > 250000 AND closeunadj_med3m > 5
