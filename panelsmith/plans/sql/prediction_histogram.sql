-- include: curated series
, b AS (
  SELECT model, min(prediction) AS lo, max(prediction) AS hi, (max(prediction) - min(prediction)) / 1000 AS w
  FROM preds WHERE prediction IS NOT NULL GROUP BY model
), binned AS (
  SELECT p.model,
         CASE WHEN b.w = 0 THEN 0 ELSE least(999, greatest(0, CAST(floor((p.prediction - b.lo) / b.w) AS INTEGER))) END AS bin0,
         p.prediction AS x, b.lo, b.w
  FROM preds p JOIN b ON b.model = p.model WHERE p.prediction IS NOT NULL
), fixed AS (
  SELECT model, CASE WHEN w = 0 THEN 0
                     WHEN x < lo + bin0 * w THEN greatest(bin0 - 1, 0)
                     WHEN x >= lo + (bin0 + 1) * w AND bin0 < 999 THEN bin0 + 1
                     ELSE bin0 END AS bin
  FROM binned
), counts AS (SELECT model, bin, count(*) AS c FROM fixed GROUP BY model, bin)
SELECT b.model, CAST(g.bin AS INTEGER) AS bin, b.lo + g.bin * b.w AS lower, coalesce(c.c, 0) AS count
FROM b CROSS JOIN range(1000) g(bin)
LEFT JOIN counts c ON c.model = b.model AND c.bin = g.bin
