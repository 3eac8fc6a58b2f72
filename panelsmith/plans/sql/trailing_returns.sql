-- include: curated series
SELECT * FROM trailing_rets
