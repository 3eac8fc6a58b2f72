-- include: curated series
SELECT date, cluster, "1d_ret", n FROM series
