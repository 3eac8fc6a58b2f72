-- include: curated windows panel
, b AS (SELECT min(date) AS d1, max(date) AS d2 FROM rpanel),
s AS (
  SELECT cluster,
         list_sort(list_distinct(list(ticker) FILTER (WHERE date = (SELECT d1 FROM b)))) AS a,
         list_sort(list_distinct(list(ticker) FILTER (WHERE date = (SELECT d2 FROM b)))) AS bb
  FROM rpanel WHERE date IN ((SELECT d1 FROM b), (SELECT d2 FROM b)) GROUP BY cluster
)
SELECT cluster,
       list_sort(list_filter(coalesce(bb, []), lambda x: NOT list_contains(coalesce(a, []), x))) AS added,
       list_sort(list_filter(coalesce(a, []), lambda x: NOT list_contains(coalesce(bb, []), x))) AS removed,
       coalesce(CAST(len(list_distinct(list_concat(coalesce(a, []), coalesce(bb, [])))) - len(list_intersect(coalesce(a, []), coalesce(bb, []))) AS DOUBLE)
                / nullif(len(list_distinct(list_concat(coalesce(a, []), coalesce(bb, [])))), 0), 0.0) AS turnover
FROM s
