curated AS (
  SELECT ticker, date,
         CASE WHEN isnan(CAST(close AS DOUBLE)) THEN NULL ELSE CAST(close AS DOUBLE) END AS close,
         CASE WHEN isnan(CAST(closeunadj AS DOUBLE)) THEN NULL ELSE CAST(closeunadj AS DOUBLE) END AS closeunadj,
         CASE WHEN isnan(CAST(volume AS DOUBLE)) THEN NULL ELSE CAST(volume AS DOUBLE) END AS volume,
         CASE WHEN isnan(CAST(dollar_volume AS DOUBLE)) THEN NULL ELSE CAST(dollar_volume AS DOUBLE) END AS dollar_volume,
         CASE WHEN isnan(CAST(marketcap AS DOUBLE)) THEN NULL ELSE CAST(marketcap AS DOUBLE) END AS marketcap,
         CASE WHEN isnan(CAST(marketcap_med3m AS DOUBLE)) THEN NULL ELSE CAST(marketcap_med3m AS DOUBLE) END AS marketcap_med3m,
         CASE WHEN isnan(CAST(dollar_volume_med3m AS DOUBLE)) THEN NULL ELSE CAST(dollar_volume_med3m AS DOUBLE) END AS dollar_volume_med3m,
         CASE WHEN isnan(CAST(closeunadj_med3m AS DOUBLE)) THEN NULL ELSE CAST(closeunadj_med3m AS DOUBLE) END AS closeunadj_med3m,
         in_universe, lastupdated, versions
  FROM (
    SELECT p.*,
           row_number() OVER (PARTITION BY p.ticker, p.date ORDER BY p.lastupdated DESC) AS rn,
           CAST(count(DISTINCT p.lastupdated) OVER (PARTITION BY p.ticker, p.date) AS INTEGER) AS versions
    FROM prices p
    WHERE p.ticker IN (SELECT ticker FROM tickers)
  ) WHERE rn = 1
),
usable AS (
  SELECT * FROM curated
  WHERE coalesce(in_universe, false) AND close IS NOT NULL AND close > 0
),
calendar AS (
  SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS position
  FROM (SELECT DISTINCT date FROM usable)
),
market AS (
  SELECT date,
         CASE WHEN adj_close > 0 AND lag(adj_close) OVER (ORDER BY date) > 0
              THEN ln(adj_close / lag(adj_close) OVER (ORDER BY date)) END AS log_return
  FROM index_prices
),
sectors AS (
  SELECT t.ticker, CAST(s.cluster AS INTEGER) AS cluster
  FROM tickers t
  JOIN (SELECT sector, dense_rank() OVER (ORDER BY sector) - 1 AS cluster
        FROM (SELECT DISTINCT sector FROM tickers WHERE sector IS NOT NULL)) s
    ON t.sector = s.sector
)
