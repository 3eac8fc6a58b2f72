-- include: curated series
SELECT model, date, cluster, prediction, bucket FROM buckets
