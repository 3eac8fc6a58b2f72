-- include: curated windows
SELECT as_of AS date, ticker, y_t - alpha - beta * x_t AS residual_return, raw_t AS raw_return FROM model
