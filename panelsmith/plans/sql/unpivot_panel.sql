-- include: curated
SELECT * FROM (
  UNPIVOT (SELECT ticker, date, close, closeunadj, volume, dollar_volume, marketcap,
                  marketcap_med3m, dollar_volume_med3m, closeunadj_med3m FROM curated)
  ON close, closeunadj, volume, dollar_volume, marketcap, marketcap_med3m, dollar_volume_med3m, closeunadj_med3m
  INTO NAME field VALUE value
) WHERE value IS NOT NULL AND NOT isnan(value)
