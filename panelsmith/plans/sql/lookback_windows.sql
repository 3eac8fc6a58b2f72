-- include: curated windows
SELECT DISTINCT as_of, ticker, window_start, n_dates FROM wrows
