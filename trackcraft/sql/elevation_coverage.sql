-- Totals, rows with an elevation, their share, nulls and negatives.
WITH c AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE ele IS NOT NULL AND NOT isnan(ele)) AS with_ele,
         count(*) FILTER (WHERE ele < 0) AS negative_ele
  FROM gps_points
)
SELECT total, with_ele, round(100.0 * with_ele / total * 100) / 100 AS pct_with_ele,
       total - with_ele AS null_ele, round(100.0 * (total - with_ele) / total * 100) / 100 AS pct_null, negative_ele
FROM c
