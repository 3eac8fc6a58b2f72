-- include: curated series
SELECT strategy, date, ret, growth FROM curves
WHERE strategy IN ('mom5_Q_0.0', 'mom5_Q_3.0', 'mom20_Q_0.0', 'mom20_Q_3.0')
