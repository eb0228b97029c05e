-- Missing elevations take their cell's mean rounded to centimetres.
WITH grid AS (SELECT CAST(round(lat * 10000) AS BIGINT) AS lat_cell, CAST(round(lon * 10000) AS BIGINT) AS lon_cell, avg(ele) AS ele_mean, count(*) AS points FROM gps_points WHERE ele IS NOT NULL AND NOT isnan(ele) GROUP BY ALL)
SELECT p.point_id, p.source_file, p.time, p.lat, p.lon,
       CASE WHEN p.ele IS NULL OR isnan(p.ele) THEN round(g.ele_mean * 100 + sign(g.ele_mean * 100) * greatest(abs(g.ele_mean * 100), 1) * 1e-12) / 100 ELSE p.ele END AS ele
FROM gps_points p LEFT JOIN grid g
  ON g.lat_cell = CAST(round(p.lat * 10000) AS BIGINT) AND g.lon_cell = CAST(round(p.lon * 10000) AS BIGINT)
