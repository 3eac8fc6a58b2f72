-- include: curated
SELECT * FROM curated WHERE close IS NOT NULL AND close > 0
