-- include: curated
SELECT ticker, date, close, closeunadj, volume, marketcap, in_universe, lastupdated FROM curated WHERE close > 0
