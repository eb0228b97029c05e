-- Masked elevations (outside [0, 4000] or NaN) take the unrounded mean of their cell's valid values.
WITH m AS (
  SELECT point_id, source_file, time, lat, lon,
         CASE WHEN ele >= 0 AND ele <= 4000 AND NOT isnan(ele) THEN ele END AS ele,
         CAST(round(lat * 10000) AS BIGINT) AS lat_cell, CAST(round(lon * 10000) AS BIGINT) AS lon_cell
  FROM gps_points
), grid AS (SELECT lat_cell, lon_cell, avg(ele) AS ele_mean FROM m WHERE ele IS NOT NULL GROUP BY ALL)
SELECT m.point_id, m.source_file, m.time, m.lat, m.lon, coalesce(m.ele, g.ele_mean) AS ele
FROM m LEFT JOIN grid g USING (lat_cell, lon_cell)
