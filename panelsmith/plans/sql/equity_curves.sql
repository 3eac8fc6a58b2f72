-- include: curated series
SELECT strategy, date, ret, growth FROM curves
