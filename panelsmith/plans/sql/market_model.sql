-- include: curated windows
SELECT as_of, ticker, alpha, beta, n_obs FROM model
