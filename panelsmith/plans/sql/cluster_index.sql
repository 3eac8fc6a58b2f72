-- include: curated series
SELECT date, cluster, ret FROM indexed
