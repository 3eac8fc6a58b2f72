-- include: curated windows panel
SELECT date, cluster, list_sort(list_distinct(list(ticker))) AS members,
       CAST(count(DISTINCT ticker) AS INTEGER) AS n_members
FROM rpanel GROUP BY date, cluster
