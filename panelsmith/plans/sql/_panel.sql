rpanel AS (
  SELECT m.as_of AS date, m.ticker, m.y_t - m.alpha - m.beta * m.x_t AS residual_return,
         m.raw_t AS raw_return, s.cluster
  FROM model m JOIN sectors s ON s.ticker = m.ticker
)
