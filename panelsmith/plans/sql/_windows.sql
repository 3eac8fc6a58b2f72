asof_dates AS (SELECT date AS as_of FROM calendar WHERE position >= 60),
wmap AS (
  SELECT a.as_of, c.date,
         CAST(row_number() OVER (PARTITION BY a.as_of ORDER BY c.date) - 1 AS INTEGER) AS idx,
         CAST(count(*) OVER (PARTITION BY a.as_of) AS INTEGER) AS n_dates,
         min(c.date) OVER (PARTITION BY a.as_of) AS window_start
  FROM asof_dates a JOIN calendar c ON c.date BETWEEN a.as_of - INTERVAL 84 DAY AND a.as_of
),
wmx AS (
  SELECT w.*, last_value(m.log_return IGNORE NULLS) OVER (
           PARTITION BY w.as_of ORDER BY w.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x
  FROM wmap w LEFT JOIN market m ON m.date = w.date
),
rets AS (
  SELECT u.ticker, u.date, u.close,
         CASE WHEN lag(c.position) OVER w = c.position - 1 THEN ln(u.close / lag(u.close) OVER w) END AS y,
         CASE WHEN lag(c.position) OVER w = c.position - 1 THEN u.close / lag(u.close) OVER w - 1 END AS raw
  FROM usable u JOIN calendar c ON c.date = u.date
  WINDOW w AS (PARTITION BY u.ticker ORDER BY u.date)
),
wrows AS (
  SELECT * FROM (
    SELECT w.as_of, w.date, r.ticker, w.idx, w.n_dates, w.window_start, r.close, w.x, r.y, r.raw,
           count(*) OVER (PARTITION BY w.as_of, r.ticker) AS n_have
    FROM wmx w JOIN rets r ON r.date = w.date
  ) WHERE n_have = n_dates
),
model AS (
  SELECT as_of, ticker,
         regr_intercept(CASE WHEN idx BETWEEN 1 AND n_dates - 2 THEN y END, x) AS alpha,
         regr_slope(CASE WHEN idx BETWEEN 1 AND n_dates - 2 THEN y END, x) AS beta,
         CAST(regr_count(CASE WHEN idx BETWEEN 1 AND n_dates - 2 THEN y END, x) AS INTEGER) AS n_obs,
         max(CASE WHEN idx = n_dates - 1 THEN y END) AS y_t,
         max(CASE WHEN idx = n_dates - 1 THEN x END) AS x_t,
         max(CASE WHEN idx = n_dates - 1 THEN raw END) AS raw_t
  FROM wrows GROUP BY as_of, ticker
)
