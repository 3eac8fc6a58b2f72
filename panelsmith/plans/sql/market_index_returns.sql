SELECT date, adj_close,
       CASE WHEN adj_close > 0 AND lag(adj_close) OVER (ORDER BY date) > 0
            THEN ln(adj_close / lag(adj_close) OVER (ORDER BY date)) END AS log_return
FROM index_prices
